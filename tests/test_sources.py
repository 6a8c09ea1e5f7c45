"""Bulk loads, typed inserts and the keyed upsert forms."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seqroll.plans import views as V
from seqroll.sources.schemas import REGISTRATION_ROLLUP
from seqroll.sources.series import bulk_views
from seqroll.sources.tables import conform

AT = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def test_bulk_load_shape_and_reproducibility(spark):
    n = 200_000
    a = bulk_views(spark, n, AT, partitions=3)
    b = bulk_views(spark, n, AT, partitions=7)
    stats = a.agg(F.count(F.lit(1)), F.min("event_id"), F.max("event_id"), F.count_distinct("event_time"),
                  F.min("user_id"), F.max("user_id"), F.count_distinct("user_id")).first()
    assert tuple(stats) == (n, 1, n, 1, 0, 100, 101)
    assert a.exceptAll(b).count() == 0
    counts = V.count_views(a)
    assert counts.count() == 101 and counts.agg(F.sum("count")).first()[0] == n
    # Ends of the range get half the mass of inner users, as rounding a uniform value gives.
    per_user = {r["user_id"]: r["count"] for r in counts.collect()}
    assert per_user[0] < per_user[50] * 0.7 and per_user[100] < per_user[50] * 0.7


def test_conform_binds_by_name_with_defaults(spark):
    df = spark.createDataFrame([("linkedin", "2025-03-01 10:00:00")], "source string, minute string")
    out = conform(df, REGISTRATION_ROLLUP, defaults={"total": 0})
    assert out.schema.simpleString() == REGISTRATION_ROLLUP.simpleString()
    assert tuple(out.first()) == (dt.datetime(2025, 3, 1, 10, 0), "linkedin", 0)


def test_append_is_all_or_nothing(spark, tmp_path):
    import pytest

    from seqroll.sources.logs import AppendLog
    from seqroll.sources.schemas import VIEW_EVENTS

    log = AppendLog(spark, str(tmp_path), VIEW_EVENTS, "event_id")
    ok = bulk_views(spark, 100, AT)
    log.append(ok.withColumnRenamed("event_id", "k"), [F.col("k")])
    # A batch whose 50th row fails while the segment is being written.
    bad = ok.withColumn("user_id", F.when(F.col("event_id") == 50, F.raise_error(F.lit("bad row")))
                        .otherwise(F.col("user_id"))).withColumnRenamed("event_id", "k")
    with pytest.raises(Exception):
        log.append(bad, [F.col("k")])
    assert log.read().count() == 100 and log.top() == 100
    written = log.append(ok.withColumnRenamed("event_id", "k"), [F.col("k")])
    assert written.agg(F.min("event_id"), F.max("event_id")).first() == (101, 200)


def test_a_run_that_dies_leaves_no_rows_and_no_cursor(spark, tmp_path):
    from seqroll.sources.schemas import VIEW_ROLLUP
    rows = spark.range(10).select(F.timestamp_seconds(F.lit(0)).alias("day"), F.col("id").alias("user_id"), F.lit(1).alias("count"))
    st = V.view_store(spark, str(tmp_path))
    st.commit(rows, 1, 5)
    broken = rows.repartition(5).withColumn("count", F.when(F.col("user_id") == 7, F.raise_error(F.lit("bad row"))).otherwise(2))
    with pytest.raises(Exception, match="bad row"):
        st.commit(broken, 6, 9)
    for reader in (st, V.view_store(spark, str(tmp_path))):
        assert reader.cursor() == 5 and reader.read().agg(F.sum("count")).first()[0] == 10
    st.commit(rows.where("user_id < 3").withColumn("count", F.lit(4)), 6, 9)
    found = V.view_store(spark, str(tmp_path))
    assert found.cursor() == 9 and found.read().agg(F.sum("count")).first()[0] == 7 + 3 * 4
    assert found.read().schema.simpleString() == VIEW_ROLLUP.simpleString()
