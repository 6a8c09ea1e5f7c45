-- Counted views in the rollup against every row of the log.
SELECT model_total, log_total, log_total - model_total AS lag FROM (
  SELECT count(DISTINCT CASE WHEN event_time IS NOT NULL AND user_id IS NOT NULL THEN event_id END)::BIGINT
           AS model_total,
         count(*)::BIGINT AS log_total
  FROM view_events)
