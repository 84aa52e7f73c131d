-- Each pair's newest valid tick in the 30 s up to 17:00 New York on every date.
WITH v AS (
    SELECT *, CAST(timezone('America/New_York', timezone('UTC', make_timestamp(event_time * 1000))) AS DATE) AS d
    FROM quote_ticks WHERE rate IS NOT NULL AND rate <> 0 AND currency_pair IS NOT NULL AND event_time IS NOT NULL
),
c AS (SELECT *, epoch_ms(timezone('America/New_York', d + TIME '17:00:00')) AS ct FROM v),
r AS (
    SELECT *, row_number() OVER (PARTITION BY d, currency_pair ORDER BY event_time DESC, event_id DESC, rate DESC) AS rn
    FROM c WHERE event_time BETWEEN ct - 30000 AND ct
)
SELECT d AS cutoff_date, ct AS cutoff_time, currency_pair, event_id, rate FROM r WHERE rn = 1
