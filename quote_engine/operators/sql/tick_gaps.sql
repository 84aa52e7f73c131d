-- Gaps of more than a minute between consecutive distinct valid quote times of a pair.
WITH t AS (
    SELECT DISTINCT currency_pair, event_time FROM quote_ticks
    WHERE rate IS NOT NULL AND rate <> 0 AND currency_pair IS NOT NULL AND event_time IS NOT NULL
),
l AS (SELECT currency_pair, lag(event_time) OVER (PARTITION BY currency_pair ORDER BY event_time) AS t1, event_time AS t2 FROM t)
SELECT currency_pair, t1 AS gap_start, t2 AS gap_end, t2 - t1 AS gap_ms FROM l WHERE t2 - t1 > 60000
