-- Distinct viewers and distinct views per UTC day.
SELECT date_trunc('day', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS day,
       count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT event_id)::BIGINT AS views
FROM view_events WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1
