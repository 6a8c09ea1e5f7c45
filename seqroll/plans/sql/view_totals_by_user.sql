-- All-time distinct views and distinct active UTC days per user.
SELECT user_id, count(DISTINCT event_id)::BIGINT AS views,
       count(DISTINCT date_trunc('day', event_time AT TIME ZONE 'UTC'))::BIGINT AS days
FROM view_events WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1
