-- Ticks that arrived after a newer tick of the same pair, by id order.  An id counts once in each pair it occurs under,
-- as its earliest copy there, judged against the pair's rows with smaller ids.
WITH ids AS (
    SELECT event_id, currency_pair, min(event_time) AS first_time, max(event_time) AS last_time
    FROM quote_ticks WHERE event_time IS NOT NULL AND currency_pair IS NOT NULL GROUP BY ALL
),
s AS (
    SELECT *, max(last_time) OVER (
        PARTITION BY currency_pair ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newer
    FROM ids
)
SELECT event_id, currency_pair, first_time AS event_time, newer - first_time AS lateness_ms
FROM s WHERE newer > first_time
