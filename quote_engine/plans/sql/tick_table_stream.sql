-- The tick table after every raw tick has streamed in: the same rows as building it in one batch.
WITH d AS (SELECT DISTINCT * FROM quote_ticks),
v AS (SELECT *, count(*) OVER (PARTITION BY event_id) AS versions FROM d)
SELECT event_id, event_time, currency_pair, rate FROM v
WHERE versions = 1 AND (currency_pair IS NULL OR length(currency_pair) <= 10)
