-- Runs of two or more consecutive zero quotes per pair, with the rate that ended each run.
WITH r AS (
    SELECT DISTINCT * FROM quote_ticks
    WHERE currency_pair IS NOT NULL AND event_time IS NOT NULL AND rate IS NOT NULL
),
o AS (
    SELECT *, row_number() OVER (PARTITION BY currency_pair ORDER BY event_time, event_id, rate) AS i,
           lead(rate) OVER (PARTITION BY currency_pair ORDER BY event_time, event_id, rate) AS next_rate
    FROM r
),
g AS (
    SELECT *, i - row_number() OVER (PARTITION BY currency_pair, rate = 0 ORDER BY i) AS grp FROM o
)
SELECT currency_pair, min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS zero_ticks,
       (array_agg(next_rate ORDER BY i DESC))[1] AS resume_rate
FROM g WHERE rate = 0 GROUP BY currency_pair, grp HAVING count(*) >= 2
