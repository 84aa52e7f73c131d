-- One-minute OHLC bars of valid quotes per pair: first and last rate by (time, id, rate), extremes, distinct ids.
WITH v AS (
    SELECT *, (event_time // 60000) * 60000 AS minute_start FROM quote_ticks
    WHERE rate IS NOT NULL AND rate <> 0 AND currency_pair IS NOT NULL AND event_time IS NOT NULL
),
r AS (
    SELECT *,
           row_number() OVER (PARTITION BY currency_pair, minute_start ORDER BY event_time, event_id, rate) AS first_rn,
           row_number() OVER (PARTITION BY currency_pair, minute_start ORDER BY event_time DESC, event_id DESC, rate DESC) AS last_rn
    FROM v
)
SELECT minute_start, currency_pair,
       max(rate) FILTER (WHERE first_rn = 1) AS open, max(rate) AS high, min(rate) AS low,
       max(rate) FILTER (WHERE last_rn = 1) AS close, count(DISTINCT event_id) AS ticks
FROM r GROUP BY minute_start, currency_pair
