-- Pairs whose newest row in the horizon is not a valid quote, with the valid tick the report used.
WITH w AS (SELECT max(event_time) AS a FROM quote_ticks),
h AS (SELECT t.* FROM quote_ticks t, w WHERE currency_pair IS NOT NULL AND event_time >= a - 30000),
newest AS (
    SELECT *, row_number() OVER (PARTITION BY currency_pair ORDER BY event_time DESC, event_id DESC, rate DESC NULLS LAST) AS rn FROM h
),
cur AS (
    SELECT *, row_number() OVER (PARTITION BY currency_pair ORDER BY event_time DESC, event_id DESC, rate DESC) AS rn
    FROM h WHERE rate IS NOT NULL AND rate <> 0
)
SELECT n.currency_pair, n.event_id AS newest_event_id, n.rate AS newest_rate,
       c.event_id AS current_event_id, c.rate AS current_rate
FROM newest n JOIN cur c ON n.currency_pair = c.currency_pair AND c.rn = 1
WHERE n.rn = 1 AND (n.rate IS NULL OR n.rate = 0)
