-- Report pairs whose move since the cutoff, rounded to 3 places, is at least 1 percent either way.
WITH rc AS (
WITH anchor AS (
    SELECT max(event_time) AS a FROM quote_ticks
),
windows AS (
    SELECT
        a,
        epoch_ms(timezone('America/New_York',
            (CAST(timezone('America/New_York', to_timestamp(a / 1000.0)) AS DATE) - 1) + TIME '17:00:00')) AS c
    FROM anchor
),
valid AS (
    SELECT t.* FROM quote_ticks t
    WHERE t.rate IS NOT NULL AND t.rate <> 0 AND t.currency_pair IS NOT NULL
),
cur AS (
    SELECT currency_pair, rate,
           row_number() OVER (PARTITION BY currency_pair ORDER BY event_time DESC, event_id DESC, rate DESC) AS rn
    FROM valid, windows WHERE event_time >= a - 30000
),
base AS (
    SELECT currency_pair, rate,
           row_number() OVER (PARTITION BY currency_pair ORDER BY event_time DESC, event_id DESC, rate DESC) AS rn
    FROM valid, windows WHERE event_time BETWEEN c - 30000 AND c
),
joined AS (
    SELECT cur.currency_pair AS ccy_couple, cur.rate AS cr, base.rate AS br,
           CAST(cur.rate * 10000000000 AS HUGEINT) AS ci,
           CAST(base.rate * 10000000000 AS HUGEINT) AS bi
    FROM cur JOIN base ON cur.currency_pair = base.currency_pair
    WHERE cur.rn = 1 AND base.rn = 1
)
SELECT
    ccy_couple,
    round(cr, 5) AS rate,
    CAST(CAST(CAST(sign(ci - bi) * sign(bi) AS HUGEINT)
              * ((200000 * abs(ci - bi) + abs(bi)) // (2 * abs(bi))) AS DECIMAL(38, 0)) * 0.001 AS VARCHAR) || '%' AS change
FROM joined
),
p AS (SELECT ccy_couple, rate, CAST(rtrim(change, '%') AS DECIMAL(38, 3)) AS pct FROM rc)
SELECT ccy_couple, rate, pct, CASE WHEN pct > 0 THEN 'up' ELSE 'down' END AS direction FROM p WHERE abs(pct) >= 1
