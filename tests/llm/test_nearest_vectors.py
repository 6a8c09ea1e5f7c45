"""Nearest neighbours against a search by brute force over vectors made up for these tests."""

import numpy as np
import pytest

from seqroll.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, queries, k=10):
    out = {}
    ids = np.array([i for i, _ in rows])
    data = np.array([v for _, v in rows], np.float32).astype(float)
    for i, vector in queries:
        far = np.sqrt(((data - np.array(vector, np.float32).astype(float)) ** 2).sum(1))
        out[i] = [(int(ids[j]), far[j]) for j in np.lexsort((ids, far)) if ids[j] != i][:k]
    return out


def found_by(spark, rows, queries, **options):
    frames = [spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in part], SCHEMA)
              for part in (rows, queries)]
    out = {}
    for row in sorted(nearest_vectors(*frames, **options).collect()):
        out.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(out[row.query_id])
    return out


@pytest.mark.parametrize(("size", "spread", "query_block"), [(64, 1.0, 1 << 14), (100, 0.05, 12), (3, 1.0, 1 << 14)])
def test_recall_and_exact_scores(spark, size, spread, query_block):
    rng = np.random.default_rng(size)
    centres = rng.standard_normal((20, size)) + 5
    rows = [(k, centres[k % 20] * (1 - spread) + spread * rng.standard_normal(size)) for k in range(4000)]
    queries = rows[::100]
    found, expected = found_by(spark, rows, queries, query_block=query_block), brute_force(rows, queries)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.98 * 10 * len(queries)
    everything = brute_force(rows, queries, len(rows))
    for query, near in found.items():
        exact = dict(everything[query])
        assert [far for _, far in near] == pytest.approx([exact[i] for i, _ in near], rel=1e-12)
        assert near == sorted(near, key=lambda x: (x[1], x[0]))


def test_ties_go_to_the_smaller_id_and_unusable_vectors_take_no_part(spark):
    good = [(k, [1.0, 2.0, float(k // 3)]) for k in range(12)]
    bad = [(20, None), (21, [0.0, 0.0, 0.0]), (22, [1.0, None, 2.0]), (23, [1.0, float("nan"), 2.0]),
           (24, [float("inf"), 1.0, 2.0]), (25, []), (26, [1.0]), (None, [1.0, 2.0, 0.0])]
    assert found_by(spark, good + bad, good[:1] + bad, k=5) == brute_force(good, good[:1], 5)


def test_copies_and_small_and_empty_tables(spark):
    copies = [(k, [0.5, 0.25]) for k in range(30)]
    assert found_by(spark, copies, copies[:2], k=3) == {0: [(1, 0.0), (2, 0.0), (3, 0.0)], 1: [(0, 0.0), (2, 0.0), (3, 0.0)]}
    assert found_by(spark, copies[:3], copies[:1]) == {0: [(1, 0.0), (2, 0.0)]}
    assert found_by(spark, copies[:1], copies[:1]) == {}
    assert found_by(spark, [], []) == {}
