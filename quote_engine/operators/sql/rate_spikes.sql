-- Valid ticks at least ten times, at most a tenth of, or opposite in sign to the pair's previous valid tick.
WITH v AS (
    SELECT DISTINCT * FROM quote_ticks
    WHERE rate IS NOT NULL AND rate <> 0 AND currency_pair IS NOT NULL AND event_time IS NOT NULL
),
l AS (
    SELECT *, lag(event_id) OVER w AS prev_event_id, lag(rate) OVER w AS prev_rate
    FROM v WINDOW w AS (PARTITION BY currency_pair ORDER BY event_time, event_id, rate)
)
SELECT event_id, currency_pair, event_time, rate, prev_event_id, prev_rate FROM l
WHERE prev_rate IS NOT NULL
  AND (sign(rate) <> sign(prev_rate) OR abs(rate) >= 10 * abs(prev_rate) OR 10 * abs(rate) <= abs(prev_rate))
