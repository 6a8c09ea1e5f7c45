-- Maximal runs of missing store ids with the current notes of the writers.
WITH ids AS (SELECT DISTINCT id FROM store_events),
nxt AS (SELECT id, lead(id) OVER (ORDER BY id) AS next_id FROM ids),
g AS (SELECT id + 1 AS gap_lo, next_id - 1 AS gap_hi FROM nxt WHERE next_id > id + 1),
cur AS (SELECT id, arg_max(state, noted_at) AS state FROM seq_holds GROUP BY 1)
SELECT gap_lo, gap_hi, (gap_hi - gap_lo + 1) AS size,
       CASE WHEN count(CASE WHEN cur.state = 'aborted' THEN 1 END) = gap_hi - gap_lo + 1 THEN 'aborted'
            WHEN count(CASE WHEN cur.state = 'pending' THEN 1 END) = gap_hi - gap_lo + 1 THEN 'pending'
            WHEN count(cur.id) = 0 THEN 'unnoted'
            ELSE 'mixed' END AS state
FROM g LEFT JOIN cur ON cur.id BETWEEN g.gap_lo AND g.gap_hi
GROUP BY gap_lo, gap_hi
