-- Per pipeline: cursor, committed and crashed attempts, and whether committed ranges tile 1..cursor.
WITH m AS (SELECT DISTINCT ON (pipeline, run) * FROM run_marks),
c AS (
  SELECT pipeline, lo, hi,
         lag(hi) OVER (PARTITION BY pipeline ORDER BY lo, hi, run) AS prev
  FROM m WHERE committed_at IS NOT NULL
)
SELECT p.pipeline,
       (SELECT max(hi) FROM m WHERE m.pipeline = p.pipeline AND committed_at IS NOT NULL) AS cursor,
       (SELECT count(*) FROM m WHERE m.pipeline = p.pipeline AND committed_at IS NOT NULL)::BIGINT AS committed,
       (SELECT count(*) FROM m WHERE m.pipeline = p.pipeline AND committed_at IS NULL)::BIGINT AS crashed,
       coalesce((SELECT bool_and(CASE WHEN prev IS NULL THEN lo = 1 ELSE lo = prev + 1 END AND lo <= hi)
                 FROM c WHERE c.pipeline = p.pipeline), false) AS contiguous
FROM (SELECT DISTINCT pipeline FROM m) p
