-- Event types other than exactly UserRegistered and UserUnregistered, with distinct ids and the first id.
SELECT event_type, count(DISTINCT id)::BIGINT AS events, min(id) AS first_id
FROM store_events WHERE event_type NOT IN ('UserRegistered', 'UserUnregistered') GROUP BY 1
