-- Pair-milliseconds with several distinct valid tick ids, and the tie-break winner.
WITH v AS (
    SELECT * FROM quote_ticks
    WHERE rate IS NOT NULL AND rate <> 0 AND currency_pair IS NOT NULL AND event_time IS NOT NULL
),
g AS (
    SELECT currency_pair, event_time, count(DISTINCT event_id) AS ticks, max(event_id) AS winner_event_id
    FROM v GROUP BY currency_pair, event_time HAVING count(DISTINCT event_id) >= 2
)
SELECT g.currency_pair, g.event_time, g.ticks, g.winner_event_id, max(v.rate) AS winner_rate
FROM g JOIN v ON v.currency_pair = g.currency_pair AND v.event_time = g.event_time AND v.event_id = g.winner_event_id
GROUP BY ALL
