-- The three users with the most distinct views on the latest UTC day of the log.
WITH last_day AS (
  SELECT date_trunc('day', max(event_time) AT TIME ZONE 'UTC') AS d FROM view_events
), per_user AS (
  SELECT user_id, count(DISTINCT event_id)::BIGINT AS views
  FROM view_events, last_day
  WHERE event_time IS NOT NULL AND user_id IS NOT NULL
    AND date_trunc('day', event_time AT TIME ZONE 'UTC') = last_day.d
  GROUP BY 1
)
SELECT row_number() OVER (ORDER BY views DESC, user_id)::INT AS rank, user_id, views
FROM per_user ORDER BY views DESC, user_id LIMIT 3
