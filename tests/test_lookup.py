"""Looking up the uuids of new events in a long log."""

import pytest
from pyspark.sql import functions as F

from seqroll.operators import dedupe
from seqroll.plans import events as E
from seqroll.sources.logs import compact
from seqroll.sources.tables import read_table
from tests.builders import reg, store, unreg

ROWS_PER_FILE = 500


def rows_scanned(df):
    """How many rows the scans of a plan without shuffles gave out when it ran."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(k).metrics().apply("numOutputRows").value() for k in range(leaves.size()))


def test_a_small_increment_skips_old_uuids(spark, sf001, tmp_path):
    log = compact(read_table(spark, sf001, "store_events"), "id", str(tmp_path / "log"), ROWS_PER_FILE, lookup="event_id")
    assert log.count() > 8 * ROWS_PER_FILE
    # Two uuids from one place in the log and some that it never held.
    old = log.where("event_id is not null").orderBy("id").limit(2).select("event_id")
    new = spark.range(20).select(F.expr("uuid()").alias("event_id")).union(old).checkpoint()
    found = dedupe.stored_keys(log, new, "event_id", 22)
    assert {r[0] for r in found.collect()} == {r[0] for r in old.collect()}
    assert 0 < rows_scanned(found) <= 3 * ROWS_PER_FILE


@pytest.mark.parametrize("n_keys", [5, dedupe.LOOKUP_KEYS + 1, dedupe.BROADCAST_ROW_LIMIT + 1, None])
def test_every_way_finds_the_same_keys(spark, n_keys):
    rows = spark.createDataFrame([("a",), ("b",), ("b",), (None,), ("it's",)], "k string")
    keys = spark.createDataFrame([("b",), ("b",), (None,), ("it's",), ("z",)], "k string")
    assert sorted(r[0] for r in dedupe.stored_keys(rows, keys, "k", n_keys).collect()) == ["b", "b", "it's"]
    assert not dedupe.stored_keys(rows, keys.where("false"), "k", n_keys).count()


def test_republished_events_are_dropped_from_a_range(spark, tmp_path):
    first = "00000000-0000-0000-0000-000000000001"
    log = compact(store(spark, [reg(1, 1), reg(2, 2), (*reg(3, 1), first), unreg(4, 2)]), "id", str(tmp_path / "log"), lookup="event_id")
    for range_rows in (2, None):
        assert [r["id"] for r in E.unique_events_in_range(log, 3, 4, range_rows=range_rows).collect()] == [4]
