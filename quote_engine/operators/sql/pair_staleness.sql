-- Time from each pair's last valid quote to the newest tick.
WITH w AS (SELECT max(event_time) AS a FROM quote_ticks)
SELECT currency_pair, max(event_time) AS last_valid_time, any_value(a) - max(event_time) AS stale_ms,
       any_value(a) - max(event_time) <= 30000 AS active
FROM quote_ticks, w
WHERE rate IS NOT NULL AND rate <> 0 AND currency_pair IS NOT NULL AND event_time IS NOT NULL
GROUP BY currency_pair
