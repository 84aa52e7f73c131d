-- Each pair's last valid tick and count of valid ids per UTC minute.
WITH v AS (
    SELECT *, (event_time // 60000) * 60000 AS minute_start FROM quote_ticks
    WHERE rate IS NOT NULL AND rate <> 0 AND currency_pair IS NOT NULL AND event_time IS NOT NULL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY currency_pair, minute_start ORDER BY event_time DESC, event_id DESC, rate DESC) AS rn,
           count(DISTINCT event_id) OVER (PARTITION BY currency_pair, minute_start) AS valid_ticks
    FROM v
)
SELECT minute_start, currency_pair, event_id, rate, valid_ticks FROM r WHERE rn = 1
