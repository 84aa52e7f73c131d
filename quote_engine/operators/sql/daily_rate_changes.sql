-- Day-over-day change of each pair between consecutive calendar dates' cutoff rates.
WITH v AS (
    SELECT *, CAST(timezone('America/New_York', timezone('UTC', make_timestamp(event_time * 1000))) AS DATE) AS d
    FROM quote_ticks WHERE rate IS NOT NULL AND rate <> 0 AND currency_pair IS NOT NULL AND event_time IS NOT NULL
),
c AS (SELECT *, epoch_ms(timezone('America/New_York', d + TIME '17:00:00')) AS ct FROM v),
r AS (
    SELECT *, row_number() OVER (PARTITION BY d, currency_pair ORDER BY event_time DESC, event_id DESC, rate DESC) AS rn
    FROM c WHERE event_time BETWEEN ct - 30000 AND ct
),
k AS (SELECT d, currency_pair, rate FROM r WHERE rn = 1),
j AS (
    SELECT a.d AS cutoff_date, a.currency_pair, a.rate AS cr,
           CAST(a.rate * 10000000000 AS HUGEINT) AS ci, CAST(b.rate * 10000000000 AS HUGEINT) AS bi
    FROM k a JOIN k b ON a.currency_pair = b.currency_pair AND b.d = a.d - 1
)
SELECT cutoff_date, currency_pair, round(cr, 5) AS rate,
       CAST(CAST(CAST(sign(ci - bi) * sign(bi) AS HUGEINT)
           * ((200000 * abs(ci - bi) + abs(bi)) // (2 * abs(bi))) AS DECIMAL(38, 0)) * 0.001 AS VARCHAR) || '%' AS change
FROM j
