-- Pairs whose board entry and stored change-table row differ, or that appear on one side only.
WITH b AS (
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
acc AS (SELECT * FROM l WHERE k = 1 OR prev_change IS DISTINCT FROM change),
last AS (
    SELECT *, row_number() OVER (PARTITION BY ccy_couple ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn FROM acc
)
SELECT row_number() OVER (ORDER BY "timestamp", partition, "offset") AS position, ccy_couple, rate, change, partition, "offset", "timestamp"
FROM last WHERE rn = 1
)
SELECT coalesce(b.ccy_couple, t.ccy_couple) AS ccy_couple,
       CASE WHEN t.ccy_couple IS NULL THEN 'board_only' WHEN b.ccy_couple IS NULL THEN 'table_only' ELSE 'differs' END AS status,
       b.rate AS board_rate, b.change AS board_change, t.rate AS table_rate, t.change AS table_change
FROM b FULL OUTER JOIN pair_changes t ON b.ccy_couple = t.ccy_couple
WHERE b.ccy_couple IS NULL OR t.ccy_couple IS NULL
   OR b.change IS DISTINCT FROM t.change OR b.rate IS DISTINCT FROM CAST(t.rate AS DOUBLE)
