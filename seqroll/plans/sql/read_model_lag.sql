-- Each pipeline's cursor, the newest id of its log and the distinct ids above the cursor.
WITH cur AS (
  SELECT pipeline, max(CASE WHEN committed_at IS NOT NULL THEN hi END) AS cursor
  FROM run_marks GROUP BY 1
), logs AS (
  SELECT 'view_counts' AS pipeline, event_id AS seq FROM view_events
  UNION ALL SELECT 'registrations', id FROM store_events
  UNION ALL SELECT 'user_status', id FROM store_events
)
SELECT c.pipeline, c.cursor, max(l.seq) AS log_max,
       count(DISTINCT CASE WHEN c.cursor IS NULL OR l.seq > c.cursor THEN l.seq END)::BIGINT AS pending
FROM cur c LEFT JOIN logs l ON l.pipeline = c.pipeline
GROUP BY 1, 2
