-- Whether each pair has a current tick, a cutoff tick, and so a report row.
WITH w AS (
    SELECT max(event_time) AS a,
           epoch_ms(timezone('America/New_York',
               (CAST(timezone('America/New_York', timezone('UTC', make_timestamp(max(event_time) * 1000))) AS DATE) - 1)
               + TIME '17:00:00')) AS c
    FROM quote_ticks
),
f AS (
    SELECT currency_pair,
           coalesce(bool_or(rate IS NOT NULL AND rate <> 0 AND event_time >= a - 30000), false) AS has_current,
           coalesce(bool_or(rate IS NOT NULL AND rate <> 0 AND event_time BETWEEN c - 30000 AND c), false) AS has_base,
           max(event_time) AS last_tick_time
    FROM quote_ticks, w WHERE currency_pair IS NOT NULL GROUP BY currency_pair
)
SELECT currency_pair, has_current, has_base, has_current AND has_base AS reported, last_tick_time FROM f
