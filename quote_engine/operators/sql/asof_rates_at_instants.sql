-- Each pair's newest valid tick at or before every hour on the hour.
WITH b AS (
    SELECT ((min(event_time) + 3599999) // 3600000) * 3600000 AS lo, (max(event_time) // 3600000) * 3600000 AS hi
    FROM quote_ticks
),
g AS (SELECT unnest(range(lo, hi + 1, 3600000)) AS instant FROM b),
v AS (
    SELECT * FROM quote_ticks
    WHERE rate IS NOT NULL AND rate <> 0 AND currency_pair IS NOT NULL AND event_time IS NOT NULL
),
m AS (
    SELECT g.instant, v.currency_pair, max({'t': v.event_time, 'i': v.event_id, 'r': v.rate}) AS k
    FROM g JOIN v ON v.event_time <= g.instant GROUP BY ALL
)
SELECT instant, currency_pair, k.i AS event_id, k.t AS event_time, k.r AS rate, instant - k.t AS age_ms FROM m
