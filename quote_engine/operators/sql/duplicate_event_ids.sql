-- Ids on two or more rows, with their number of distinct versions and rate range.
SELECT event_id, count(*) AS copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM quote_ticks q WHERE q.event_id = t.event_id)) AS versions,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM quote_ticks q WHERE q.event_id = t.event_id)) > 1 AS conflicting,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM quote_ticks t GROUP BY event_id HAVING count(*) >= 2
