-- Event uuids stored under two or more distinct ids.
SELECT event_id, count(DISTINCT id)::BIGINT AS ids, min(id) AS first_id, max(id) AS last_id
FROM store_events GROUP BY 1 HAVING count(DISTINCT id) >= 2
