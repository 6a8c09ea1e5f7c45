-- Broken keys and required columns of the stored read models.
SELECT DISTINCT * FROM (
  SELECT 'view_rollup' AS table_name, 'null_key' AS rule,
         coalesce(strftime(day AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S'), '') || '|' || coalesce(CAST(user_id AS VARCHAR), '') AS key_text
  FROM view_rollup WHERE day IS NULL OR user_id IS NULL
  UNION ALL
  SELECT 'view_rollup', 'repeated_key',
         strftime(day AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '|' || CAST(user_id AS VARCHAR)
  FROM view_rollup WHERE day IS NOT NULL AND user_id IS NOT NULL GROUP BY day, user_id HAVING count(*) > 1
  UNION ALL
  SELECT 'registration_rollup', 'null_key',
         coalesce(strftime(minute, '%Y-%m-%dT%H:%M:%S'), '') || '|' || coalesce(source, '')
  FROM registration_rollup WHERE minute IS NULL OR source IS NULL
  UNION ALL
  SELECT 'registration_rollup', 'repeated_key', strftime(minute, '%Y-%m-%dT%H:%M:%S') || '|' || source
  FROM registration_rollup WHERE minute IS NOT NULL AND source IS NOT NULL
  GROUP BY minute, source HAVING count(*) > 1
  UNION ALL
  SELECT 'registration_rollup', 'null_total',
         coalesce(strftime(minute, '%Y-%m-%dT%H:%M:%S'), '') || '|' || coalesce(source, '')
  FROM registration_rollup WHERE total IS NULL
  UNION ALL
  SELECT 'user_states', 'null_key', '' FROM user_states WHERE id IS NULL
  UNION ALL
  SELECT 'user_states', 'repeated_key', CAST(id AS VARCHAR) FROM user_states
  WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'user_states', 'bad_status', coalesce(CAST(id AS VARCHAR), '') FROM user_states
  WHERE status IS NULL OR status NOT IN ('registered', 'unregistered')
)
