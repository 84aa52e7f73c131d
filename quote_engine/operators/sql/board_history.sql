-- Every accepted message with the change it replaced, its sequence number and how long it stayed on show.
WITH d AS (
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
),
l AS (
    SELECT *, lag(change) OVER w AS prev_change, row_number() OVER w AS k
    FROM d WINDOW w AS (PARTITION BY ccy_couple ORDER BY "timestamp", partition, "offset")
),
acc AS (SELECT * FROM l WHERE k = 1 OR prev_change IS DISTINCT FROM change)
SELECT partition, "offset", ccy_couple, rate, change,
       lag(change) OVER a AS previous_change, row_number() OVER a AS seq,
       "timestamp" AS shown_from, lead("timestamp") OVER a AS shown_to
FROM acc WINDOW a AS (PARTITION BY ccy_couple ORDER BY "timestamp", partition, "offset")
