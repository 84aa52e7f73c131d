-- Every quoted cross rate beside its two legs in the same minute.
WITH v AS (
    SELECT event_time - ((event_time % 60000) + 60000) % 60000 AS m, currency_pair AS p, event_time, event_id, rate
    FROM quote_ticks
    WHERE rate IS NOT NULL AND rate <> 0 AND event_time IS NOT NULL AND regexp_full_match(currency_pair, '[A-Z]{6}')
),
r AS (
    SELECT m, p, left(p, 3) AS b, right(p, 3) AS q, rate
    FROM v QUALIFY row_number() OVER (PARTITION BY m, p ORDER BY event_time DESC, event_id DESC, rate DESC) = 1
)
SELECT c.m AS minute_start, c.p AS cross_pair, f.q AS via, c.rate AS cross_rate, f.rate AS first_leg, s.rate AS second_leg,
       CAST(c.rate AS DOUBLE) / (CAST(f.rate AS DOUBLE) * CAST(s.rate AS DOUBLE)) AS ratio
FROM r c JOIN r f ON f.m = c.m AND f.b = c.b JOIN r s ON s.m = c.m AND s.b = f.q AND s.q = c.q
WHERE c.b <> c.q AND f.b <> f.q AND s.b <> s.q
