-- The rate change report keeping active pairs without a cutoff rate (change N/A).
WITH w AS (
    SELECT max(event_time) AS a,
           epoch_ms(timezone('America/New_York',
               (CAST(timezone('America/New_York', timezone('UTC', make_timestamp(max(event_time) * 1000))) AS DATE) - 1)
               + TIME '17:00:00')) AS c
    FROM quote_ticks
),
valid AS (SELECT * FROM quote_ticks WHERE rate IS NOT NULL AND rate <> 0 AND currency_pair IS NOT NULL),
cur AS (
    SELECT currency_pair, rate, row_number() OVER (PARTITION BY currency_pair ORDER BY event_time DESC, event_id DESC, rate DESC) AS rn
    FROM valid, w WHERE event_time >= a - 30000
),
base AS (
    SELECT currency_pair, rate, row_number() OVER (PARTITION BY currency_pair ORDER BY event_time DESC, event_id DESC, rate DESC) AS rn
    FROM valid, w WHERE event_time BETWEEN c - 30000 AND c
),
j AS (
    SELECT cur.currency_pair AS ccy_couple, cur.rate AS cr,
           CAST(cur.rate * 10000000000 AS HUGEINT) AS ci, CAST(base.rate * 10000000000 AS HUGEINT) AS bi
    FROM cur LEFT JOIN (SELECT * FROM base WHERE rn = 1) base ON cur.currency_pair = base.currency_pair
    WHERE cur.rn = 1
)
SELECT ccy_couple, round(cr, 5) AS rate,
       coalesce(CAST(CAST(CAST(sign(ci - bi) * sign(bi) AS HUGEINT)
           * ((200000 * abs(ci - bi) + abs(bi)) // (2 * abs(bi))) AS DECIMAL(38, 0)) * 0.001 AS VARCHAR) || '%', 'N/A') AS change
FROM j
