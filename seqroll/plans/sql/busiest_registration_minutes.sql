-- The ten minutes with the most registrations over all sources.
WITH firsts AS (
  -- the smallest id of each event uuid; later ids with the same uuid are republications
  SELECT event_id, min(id) AS id FROM store_events GROUP BY event_id
), ev AS (
  SELECT DISTINCT s.id, s.event_type, s.data, s.created_at
  FROM store_events s JOIN firsts f ON s.event_id = f.event_id AND s.id = f.id
), kv AS (
  -- top-level payload keys; a repeated key keeps its last value
  SELECT v.id, j.key, arg_max(j.type, j.id) AS type, arg_max(j.atom, j.id) AS atom
  FROM (SELECT * FROM ev WHERE json_valid(data) AND json_type(data) = 'OBJECT') v, json_each(v.data) j
  GROUP BY v.id, j.key
), typed AS (
  SELECT ev.id, ev.event_type, ev.created_at, json_valid(ev.data) AS json_ok,
         CASE WHEN u.type IS NULL OR u.type = 'NULL' THEN 'absent'
              WHEN u.type IN ('UBIGINT', 'BIGINT')
                   AND TRY_CAST(u.atom AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN 'ok'
              WHEN u.type = 'VARCHAR' AND regexp_full_match(json_extract_string(u.atom, '$'), '[0-9]+')
                   AND TRY_CAST(json_extract_string(u.atom, '$') AS HUGEINT) <= 2147483647 THEN 'ok'
              ELSE 'bad' END AS uid_state,
         CASE WHEN u.type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(u.atom AS HUGEINT)
              WHEN u.type = 'VARCHAR' THEN TRY_CAST(json_extract_string(u.atom, '$') AS HUGEINT) END AS uid_raw,
         CASE WHEN s.type IS NULL OR s.type = 'NULL' THEN NULL
              WHEN s.type = 'VARCHAR' THEN json_extract_string(s.atom, '$') ELSE CAST(s.atom AS VARCHAR) END AS source
  FROM ev LEFT JOIN kv u ON u.id = ev.id AND u.key = 'user_id'
          LEFT JOIN kv s ON s.id = ev.id AND s.key = 'source'
), regs AS (
  -- valid registrations: JSON, a source, and a user id that is absent or follows the id rule
  SELECT id, date_trunc('minute', created_at) AS minute, source,
         CASE WHEN uid_state = 'ok' THEN CAST(uid_raw AS INTEGER) END AS user_id
  FROM typed
  WHERE event_type = 'UserRegistered' AND json_ok AND uid_state <> 'bad' AND source IS NOT NULL
), lc AS (
  -- lifecycle events that name a user
  SELECT id, CASE WHEN event_type = 'UserRegistered' THEN 'R' ELSE 'U' END AS kind,
         CAST(uid_raw AS BIGINT) AS user_id
  FROM typed
  WHERE event_type IN ('UserRegistered', 'UserUnregistered') AND json_ok AND uid_state = 'ok'
)
SELECT row_number() OVER (ORDER BY total DESC, minute)::INTEGER AS rank, minute, total FROM (
  SELECT minute, sum(n)::BIGINT AS total
  FROM (SELECT minute, source, count(DISTINCT user_id) AS n FROM regs GROUP BY 1, 2) GROUP BY 1)
ORDER BY total DESC, minute LIMIT 10
