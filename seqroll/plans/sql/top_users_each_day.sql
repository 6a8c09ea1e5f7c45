-- Each UTC day's three users with the most distinct views.
WITH per_day AS (
  SELECT date_trunc('day', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS day, user_id,
         count(DISTINCT event_id)::BIGINT AS views
  FROM view_events WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2
)
SELECT day, rank, user_id, views FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, user_id)::INT AS rank FROM per_day)
WHERE rank <= 3
