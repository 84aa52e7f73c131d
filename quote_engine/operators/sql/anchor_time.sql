-- The newest event time, its New York wall-clock time, and 17:00 New York on the previous local date.
WITH a AS (SELECT max(event_time) AS anchor FROM quote_ticks)
SELECT anchor,
       timezone('America/New_York', timezone('UTC', make_timestamp(anchor * 1000))) AS anchor_local,
       epoch_ms(timezone('America/New_York',
           (CAST(timezone('America/New_York', timezone('UTC', make_timestamp(anchor * 1000))) AS DATE) - 1)
           + TIME '17:00:00')) AS default_cutoff
FROM a
