-- Messages that do not decode, with the first reason that applies.
WITH m AS (
    SELECT partition, "offset", value,
           CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN try(decode(value)) END AS txt
    FROM rate_messages
),
j AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS js FROM m),
r AS (
    SELECT partition, "offset", value,
           CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
                WHEN txt IS NULL THEN 'not_utf8'
                WHEN js IS NULL OR json_type(js) <> 'OBJECT' THEN 'not_json_object'
                WHEN coalesce(json_type(js, '$.ccy_couple'), '') <> 'VARCHAR' THEN 'no_pair' END AS reason
    FROM j
)
SELECT * FROM r WHERE reason IS NOT NULL
