-- Store rows inside the range of the latest crashed registrations attempt, copies kept.
WITH r AS (
  SELECT lo, hi FROM run_marks WHERE pipeline = 'registrations' AND committed_at IS NULL
  ORDER BY run DESC LIMIT 1
)
SELECT s.* FROM store_events s, r WHERE s.id BETWEEN r.lo AND r.hi
