-- Links whose event uuid is not in the event store.
SELECT id, stream, event_id FROM stream_links l
WHERE NOT EXISTS (SELECT 1 FROM store_events s WHERE s.event_id = l.event_id)
