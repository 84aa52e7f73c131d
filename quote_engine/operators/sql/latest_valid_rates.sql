-- Each pair's newest valid tick over the whole history, with its count of distinct valid ids.
WITH v AS (
    SELECT * FROM quote_ticks
    WHERE rate IS NOT NULL AND rate <> 0 AND currency_pair IS NOT NULL AND event_time IS NOT NULL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY currency_pair ORDER BY event_time DESC, event_id DESC, rate DESC) AS rn,
           count(DISTINCT event_id) OVER (PARTITION BY currency_pair) AS valid_ticks
    FROM v
)
SELECT currency_pair, event_id, event_time, rate, valid_ticks FROM r WHERE rn = 1
