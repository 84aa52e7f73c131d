-- Ticks and valid ticks per pair per New York date, with the pair's share of the date.
WITH r AS (
    SELECT CAST(timezone('America/New_York', timezone('UTC', make_timestamp(event_time * 1000))) AS DATE) AS local_date,
           currency_pair, rate
    FROM quote_ticks WHERE currency_pair IS NOT NULL AND event_time IS NOT NULL
),
g AS (
    SELECT local_date, currency_pair, count(*) AS ticks, count(*) FILTER (WHERE rate IS NOT NULL AND rate <> 0) AS valid_ticks
    FROM r GROUP BY ALL
)
SELECT *, ticks / sum(ticks) OVER (PARTITION BY local_date) AS share FROM g
