-- Distinct rows whose id has one version and whose pair has at most 10 characters.
WITH d AS (SELECT DISTINCT * FROM quote_ticks),
v AS (SELECT *, count(*) OVER (PARTITION BY event_id) AS versions FROM d)
SELECT event_id, event_time, currency_pair, rate FROM v
WHERE versions = 1 AND (currency_pair IS NULL OR length(currency_pair) <= 10)
