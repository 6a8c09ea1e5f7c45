-- The stored rollup plus the distinct views logged after the last committed run.
WITH cursor AS (
  SELECT max(hi) AS c FROM run_marks WHERE pipeline = 'view_counts' AND committed_at IS NOT NULL
), delta AS (
  SELECT date_trunc('day', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS day, user_id,
         count(DISTINCT event_id)::BIGINT AS n
  FROM view_events, cursor
  WHERE event_id > cursor.c AND event_time IS NOT NULL AND user_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT coalesce(s.day, d.day) AS day, coalesce(s.user_id, d.user_id) AS user_id,
       CASE WHEN s.day IS NULL THEN d.n WHEN d.day IS NULL THEN s.count ELSE s.count + d.n END AS count
FROM view_rollup s FULL OUTER JOIN delta d ON s.day = d.day AND s.user_id = d.user_id
