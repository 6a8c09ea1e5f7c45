-- Rows of the view log the rollup cannot count, one row per event_id and missing field.
SELECT DISTINCT event_id, 'null_event_time' AS rule FROM view_events WHERE event_time IS NULL
UNION ALL
SELECT DISTINCT event_id, 'null_user_id' AS rule FROM view_events WHERE user_id IS NULL
