-- For every accepted board change: the newest valid tick of the pair at or before the change whose rate, rounded to
-- 5 places, equals the shown rate; the delay in ms; and whether it met the 65 s target (brute force, one lookup per change).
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
m AS (SELECT *, epoch_us("timestamp") // 1000 AS t FROM l WHERE k = 1 OR prev_change IS DISTINCT FROM change),
v AS (
    SELECT currency_pair, event_time, event_id, CAST(round(rate, 5) AS DOUBLE) AS rk FROM quote_ticks
    WHERE rate IS NOT NULL AND rate <> 0 AND currency_pair IS NOT NULL AND event_time IS NOT NULL
)
SELECT m.ccy_couple, m.partition, m."offset", m."timestamp" AS shown_at, m.rate,
       s.event_id AS tick_event_id, s.event_time AS tick_time, m.t - s.event_time AS latency_ms,
       m.t - s.event_time <= 65000 AS within_target
FROM m LEFT JOIN LATERAL (
    SELECT event_time, event_id FROM v
    WHERE v.currency_pair = m.ccy_couple AND v.rk = m.rate AND v.event_time <= m.t
    ORDER BY event_time DESC, event_id DESC LIMIT 1
) s ON true
