-- Per-pair counts of raw tick defects; NULL pairs form one row.
WITH d AS (SELECT currency_pair, count(*) AS n FROM (SELECT DISTINCT * FROM quote_ticks) GROUP BY currency_pair)
SELECT t.currency_pair, count(*) AS row_count, count(DISTINCT event_id) AS distinct_ids,
       count(*) - any_value(d.n) AS repeated_rows,
       count(*) FILTER (WHERE rate = 0) AS zero_rates, count(*) FILTER (WHERE rate IS NULL) AS null_rates,
       count(*) FILTER (WHERE rate < 0) AS negative_rates, count(*) FILTER (WHERE event_time IS NULL) AS null_times,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM quote_ticks t JOIN d ON t.currency_pair IS NOT DISTINCT FROM d.currency_pair
GROUP BY t.currency_pair
