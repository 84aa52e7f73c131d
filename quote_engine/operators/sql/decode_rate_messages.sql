-- Typed records of the messages whose value is non-empty UTF-8 JSON holding an object with a string ccy_couple.
WITH m AS (
    SELECT partition, "offset", "timestamp", value,
           CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN try(decode(value)) END AS txt
    FROM rate_messages
),
j AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS js FROM m)
SELECT partition, "offset", "timestamp", json_extract_string(js, '$.ccy_couple') AS ccy_couple,
       CASE WHEN json_type(js, '$.rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(js, '$.rate') AS DOUBLE) END AS rate,
       CASE WHEN json_type(js, '$.change') = 'VARCHAR' THEN json_extract_string(js, '$.change') END AS change
FROM j
WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.ccy_couple') = 'VARCHAR'
