-- Distinct raw rows breaking the tick table's rules, one row per reason.
WITH d AS (SELECT DISTINCT * FROM quote_ticks),
v AS (SELECT *, count(*) OVER (PARTITION BY event_id) AS versions FROM d)
SELECT event_id, event_time, currency_pair, rate, 'conflicting_id' AS reason FROM v WHERE versions > 1
UNION ALL
SELECT event_id, event_time, currency_pair, rate, 'pair_too_long' FROM v WHERE length(currency_pair) > 10
