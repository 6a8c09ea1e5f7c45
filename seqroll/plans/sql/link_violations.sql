-- Repeated (stream, event_id) and (stream, position) pairs of the stream links; NULL positions never collide.
SELECT stream, 'event' AS kind, event_id AS value, count(*)::BIGINT AS links, min(id) AS first_link
FROM stream_links GROUP BY stream, event_id HAVING count(*) >= 2
UNION ALL
SELECT stream, 'position', CAST(position AS VARCHAR), count(*)::BIGINT, min(id)
FROM stream_links WHERE position IS NOT NULL GROUP BY stream, position HAVING count(*) >= 2
