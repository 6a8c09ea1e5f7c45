-- Typed payload fields of every stored id.
WITH ev AS (
  -- copies of an id are identical rows; keep each id once
  SELECT DISTINCT id, event_id, event_type, data, created_at FROM store_events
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
              WHEN s.type = 'VARCHAR' THEN json_extract_string(s.atom, '$') ELSE CAST(s.atom AS VARCHAR) END AS source,
         CASE WHEN s.type = 'VARCHAR' THEN json_extract_string(s.atom, '$') END AS source_text,
         CASE WHEN n.type = 'VARCHAR' THEN json_extract_string(n.atom, '$') END AS name,
         CASE WHEN e.type = 'VARCHAR' THEN json_extract_string(e.atom, '$') END AS email,
         ev.data, ev.event_id
  FROM ev LEFT JOIN kv u ON u.id = ev.id AND u.key = 'user_id'
          LEFT JOIN kv s ON s.id = ev.id AND s.key = 'source'
          LEFT JOIN kv n ON n.id = ev.id AND n.key = 'name'
          LEFT JOIN kv e ON e.id = ev.id AND e.key = 'email'
)
SELECT id, event_type, json_ok,
       CASE WHEN json_ok AND uid_state = 'ok' THEN CAST(uid_raw AS INTEGER) END AS user_id,
       CASE WHEN json_ok THEN source_text END AS source,
       CASE WHEN json_ok THEN name END AS name
FROM typed
