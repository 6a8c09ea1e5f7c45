-- Highest id below which every number is visible or currently aborted, and what blocks it.
WITH ids AS (SELECT DISTINCT id FROM store_events),
b AS (SELECT min(id) AS lo, max(id) AS hi FROM ids),
cur AS (SELECT id, arg_max(state, noted_at) AS state FROM seq_holds GROUP BY 1),
settled AS (
  SELECT id FROM ids UNION SELECT id FROM cur WHERE state = 'aborted'
),
blk AS (
  SELECT min(s.id + 1) AS n FROM settled s, b
  WHERE s.id BETWEEN b.lo AND b.hi AND s.id + 1 <= b.hi
    AND s.id + 1 NOT IN (SELECT id FROM settled)
)
SELECT CASE WHEN blk.n IS NULL THEN b.hi ELSE blk.n - 1 END AS frontier,
       blk.n AS blocking_id,
       CASE WHEN blk.n IS NULL THEN NULL
            WHEN EXISTS (SELECT 1 FROM cur WHERE cur.id = blk.n AND cur.state = 'pending') THEN 'pending'
            ELSE 'unnoted' END AS blocking_state
FROM b, blk
