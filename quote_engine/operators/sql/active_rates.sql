-- Latest valid tick of each pair quoting within 30 s of the newest tick.
WITH w AS (SELECT max(event_time) AS a FROM quote_ticks),
r AS (
    SELECT t.*, row_number() OVER (PARTITION BY currency_pair ORDER BY event_time DESC, event_id DESC, rate DESC) AS rn
    FROM quote_ticks t, w
    WHERE rate IS NOT NULL AND rate <> 0 AND currency_pair IS NOT NULL AND event_time >= a - 30000
)
SELECT currency_pair, event_id, event_time, rate FROM r WHERE rn = 1
