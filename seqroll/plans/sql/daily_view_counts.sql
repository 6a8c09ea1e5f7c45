-- Daily distinct views per user over the whole view log (the rollup's first run).
SELECT date_trunc('day', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS day,
       user_id,
       count(DISTINCT event_id)::BIGINT AS count
FROM view_events
WHERE event_time IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1, 2
