-- Distinct event ids per created_at minute and exact event type.
SELECT date_trunc('minute', created_at) AS minute, event_type, count(DISTINCT id)::BIGINT AS events
FROM store_events GROUP BY 1, 2
