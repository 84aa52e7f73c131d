-- Rows of the hourly reports over the history that do not fit the change table (brute force).
WITH b AS (
    SELECT ((min(event_time) + 3599999) // 3600000) * 3600000 AS lo, (max(event_time) // 3600000) * 3600000 AS hi
    FROM quote_ticks
),
f AS (SELECT unnest(range(lo, hi + 1, 3600000)) AS fire FROM b),
a AS (SELECT fire, max(event_time) AS anchor FROM f JOIN quote_ticks q ON q.event_time <= f.fire GROUP BY fire),
w AS (
    SELECT fire, anchor,
           epoch_ms(timezone('America/New_York',
               (CAST(timezone('America/New_York', timezone('UTC', make_timestamp(anchor * 1000))) AS DATE) - 1)
               + TIME '17:00:00')) AS c
    FROM a
),
v AS (SELECT * FROM quote_ticks WHERE rate IS NOT NULL AND rate <> 0 AND currency_pair IS NOT NULL),
cur AS (
    SELECT w.fire, v.currency_pair, v.rate,
           row_number() OVER (PARTITION BY w.fire, v.currency_pair ORDER BY v.event_time DESC, v.event_id DESC, v.rate DESC) AS rn
    FROM w JOIN v ON v.event_time BETWEEN w.anchor - 30000 AND w.fire
),
base AS (
    SELECT w.fire, v.currency_pair, v.rate,
           row_number() OVER (PARTITION BY w.fire, v.currency_pair ORDER BY v.event_time DESC, v.event_id DESC, v.rate DESC) AS rn
    FROM w JOIN v ON v.event_time BETWEEN w.c - 30000 AND w.c AND v.event_time <= w.fire
),
j AS (
    SELECT cur.fire, cur.currency_pair, cur.rate AS cr,
           CAST(cur.rate * 10000000000 AS HUGEINT) AS ci, CAST(base.rate * 10000000000 AS HUGEINT) AS bi
    FROM cur JOIN base ON cur.fire = base.fire AND cur.currency_pair = base.currency_pair
    WHERE cur.rn = 1 AND base.rn = 1
),
report AS (
    SELECT fire AS fire_time, currency_pair AS ccy_couple, round(cr, 5) AS rate,
           CAST(CAST(CAST(sign(ci - bi) * sign(bi) AS HUGEINT)
               * ((200000 * abs(ci - bi) + abs(bi)) // (2 * abs(bi))) AS DECIMAL(38, 0)) * 0.001 AS VARCHAR) || '%' AS change
    FROM j
),
checked AS (
    SELECT *, CASE WHEN length(ccy_couple) = 0 THEN 'pair_empty' WHEN length(ccy_couple) > 10 THEN 'pair_too_long'
                   WHEN abs(rate) >= 100000 THEN 'rate_too_large' WHEN length(change) > 10 THEN 'change_too_long' END AS reason
    FROM report
)
SELECT fire_time, ccy_couple, rate, change, reason FROM checked WHERE reason IS NOT NULL
