-- Each pair's newest valid tick in the 30 s up to the default cutoff.
WITH w AS (
    SELECT epoch_ms(timezone('America/New_York',
               (CAST(timezone('America/New_York', timezone('UTC', make_timestamp(max(event_time) * 1000))) AS DATE) - 1)
               + TIME '17:00:00')) AS c
    FROM quote_ticks
),
r AS (
    SELECT t.*, c, row_number() OVER (PARTITION BY currency_pair ORDER BY event_time DESC, event_id DESC, rate DESC) AS rn
    FROM quote_ticks t, w
    WHERE rate IS NOT NULL AND rate <> 0 AND currency_pair IS NOT NULL AND event_time BETWEEN c - 30000 AND c
)
SELECT currency_pair, c AS cutoff_time, event_id, event_time, rate FROM r WHERE rn = 1
