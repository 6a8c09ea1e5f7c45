-- The store log with, for each event uuid, only the row with the smallest id (copies once).
SELECT DISTINCT s.* FROM store_events s
JOIN (SELECT event_id, min(id) AS id FROM store_events GROUP BY 1) f USING (event_id, id)
