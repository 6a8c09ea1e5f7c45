"""Scheduled runs of all read models, and a check of what they have stored."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqroll.functions.buckets import ntz_day
from seqroll.operators import lifecycle as L
from seqroll.plans import events as E
from seqroll.plans import registrations as R
from seqroll.plans import users as U
from seqroll.plans import views as V
from seqroll.plans.audits import current_holds
from seqroll.session import work_root
from seqroll.sources.store import RunStore
from seqroll.sources.tables import committed_cursor, read_table

log_ = logging.getLogger(__name__)

# Range starts and events meet in bins of this share of the log's ids.
RANGE_BINS = 1024


# ---------------------------------------------------------------- refresh


def settled_after(log: DataFrame, holds: DataFrame, cursor: int) -> int:
    """The highest number up to which all after `cursor` are settled, at most the log's largest id.

    A number is settled if a row has it or its writer has given it up.  Only ids above the cursor are read: the first unsettled one
    follows the cursor or a settled number.
    """
    above = log.where(F.col("id") > F.lit(cursor)).select(F.col("id").alias("n"))
    top = above.agg(F.max("n")).first()[0]
    if top is None:
        return cursor
    aborted = current_holds(holds.where(F.col("id") > F.lit(cursor))).where("state = 'aborted'").select(F.col("id").alias("n"))
    settled = above.union(aborted).where(F.col("n") <= F.lit(top)).distinct()
    after = settled.select((F.col("n") + 1).alias("n")).union(log.sparkSession.range(1).select(F.lit(cursor + 1).alias("n")))
    return after.join(settled, "n", "left_anti").agg(F.min("n")).first()[0] - 1


def refresh(views: RunStore, registrations: RunStore, users: RunStore, view_log: DataFrame, store_log: DataFrame, holds: DataFrame,
            on_invalid: str = "quarantine") -> DataFrame:
    """Bring the three models forward; (model, cursor_before, cursor_after, model_rows, model_total).

    No run reads a number that an open writer may still commit.  A model whose run fails, or that has nothing to read, keeps its rows and
    cursor, and the others go on.  Without a cursor, a model begins at the smallest id.  With on_invalid='fail' an
    invalid row fails its model's run; otherwise it is quarantined.
    """
    reports = []
    for store, run, log, seq, total in (
            (views, V.run_view_counts, view_log, "event_id", F.sum("count")),
            (registrations, R.run_registrations, store_log, "id", F.sum(F.col("total").cast("long"))),
            (users, U.run_user_status, store_log, "id", F.count(F.when(F.col("status") == L.REGISTERED, 1)))):
        before = store.cursor()
        if before is None:
            first = log.agg(F.min(seq)).first()[0]
            before = None if first is None else first - 1
        try:
            if before is not None:
                upto = log.agg(F.max(seq)).first()[0] if seq == "event_id" else settled_after(log, holds, before)
                if upto is not None and upto > before:
                    run(store, log, upto, on_invalid, settled=True)
        except Exception:       # whatever stops one model, the others are still refreshed
            log_.exception("the run of %s failed; its rows and cursor are unchanged", store.pipeline)
        rows = L.public(store.read()) if store is users else store.read()
        after = before if store.cursor() is None else store.cursor()
        reports.append(rows.agg(F.count("*").alias("model_rows"), F.coalesce(total, F.lit(0)).alias("model_total")).select(
            F.lit(store.pipeline).alias("model"), F.lit(before).cast("long").alias("cursor_before"),
            F.lit(after).cast("long").alias("cursor_after"), "model_rows", "model_total"))
    return reports[0].union(reports[1]).union(reports[2])


def stored_models(spark: SparkSession, folder: str) -> tuple[RunStore, RunStore, RunStore]:
    """Stores that take over the three stored models in `folder`, with the cursors of their committed runs."""
    stores = (V.view_store(spark, work_root(spark, V.PIPELINE)), R.registration_store(spark, work_root(spark, R.PIPELINE)),
              U.user_store(spark, work_root(spark, U.PIPELINE)))
    for store, table in zip(stores, ("view_rollup", "registration_rollup", "user_states"), strict=True):
        rows = read_table(spark, folder, table)
        rows = L.seeded(rows) if table == "user_states" else rows
        store.commit(rows, None, committed_cursor(spark, folder, store.pipeline), full=True)
    return stores


def refresh_read_models(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run of all three stored models."""
    logs = (read_table(spark, folder, name) for name in ("view_events", "store_events", "seq_holds"))
    return refresh(*stored_models(spark, folder), *logs)


# ---------------------------------------------------------------- drift


def in_committed_ranges(rows: DataFrame, marks: DataFrame, seq: str) -> DataFrame:
    """The rows whose number lies in a committed range, with that range's first number as `range_lo`.

    Ranges and rows are joined on bins of numbers, so that neither side is compared with all of the other.
    """
    ranges = marks.where(F.col("committed_at").isNotNull()).select("lo", "hi").distinct()
    lo, hi = ranges.agg(F.min("lo"), F.max("hi")).first()
    width = max(1, ((hi or 0) - (lo or 0)) // RANGE_BINS)
    binned = ranges.select("lo", "hi", F.explode(F.sequence(F.expr(f"lo div {width}"), F.expr(f"hi div {width}"))).alias("_bin"))
    if lo is not None:
        rows = rows.where(F.col(seq).between(lo, hi))
    return (rows.withColumn("_bin", F.expr(f"{seq} div {width}")).join(binned, "_bin")
            .where(F.col(seq).between(F.col("lo"), F.col("hi"))).drop("_bin", "hi").withColumnRenamed("lo", "range_lo"))


def _sides(model: str, stored: DataFrame, expected: DataFrame, value: str, **keys) -> DataFrame:
    """Both sides of a model in one shape; a key that the model lacks is null."""
    kinds = {"bucket": "timestamp_ntz", "user_id": "long", "source": "string"}
    columns = [keys.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()]
    return stored.select(F.lit(model).alias("model"), *columns, F.lit(True).alias("_stored"), F.col(value).cast("string").alias("_value")).union(
        expected.select(F.lit(model), *columns, F.lit(False), F.col(value).cast("string")))


def model_drift(view_log: DataFrame, store_log: DataFrame, marks: DataFrame, view_rollup: DataFrame, registration_rollup: DataFrame,
                user_states: DataFrame) -> DataFrame:
    """(model, bucket, user_id, source, problem, stored, expected): keys whose stored row is not what the committed runs give.

    Expected rows start from nothing and apply each model's committed ranges.  `problem` is 'missing', 'extra' or
    'different'.  Users whose events conflict are not compared.
    """
    def of(pipeline: str) -> DataFrame:
        return marks.where(F.col("pipeline") == pipeline)

    counts = V.count_views(in_committed_ranges(view_log, of(V.PIPELINE), "event_id"))
    regs = in_committed_ranges(R.registration_rows(store_log), of(R.PIPELINE), "id")
    totals = R.registration_counts(regs, ["range_lo"]).groupBy(*R.KEYS).agg(F.sum("total").alias("total"))
    states = U.user_state(in_committed_ranges(store_log, of(U.PIPELINE), "id"))
    conflicts = states.where(F.col("conflict_id").isNotNull()).select("id")
    both = _sides(V.PIPELINE, view_rollup, counts, "count", bucket=ntz_day(F.unix_micros("day")), user_id=F.col("user_id")).union(
        _sides(R.PIPELINE, registration_rollup, totals, "total", bucket=F.col("minute"), source=F.col("source"))).union(
        _sides(U.PIPELINE, user_states.join(conflicts, "id", "left_anti"), L.public(states), "status", user_id=F.col("id")))
    has, value = F.col("_stored"), F.col("_value")
    compared = both.groupBy("model", "bucket", "user_id", "source").agg(
        F.bool_or(has).alias("is_stored"), F.bool_or(~has).alias("is_expected"),
        F.max(F.when(has, value)).alias("stored"), F.max(F.when(~has, value)).alias("expected"))
    problem = (F.when(~F.col("is_stored"), "missing").when(~F.col("is_expected"), "extra")
               .when(~F.col("stored").eqNullSafe(F.col("expected")), "different"))
    return compared.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "model", "bucket", "user_id", "source", "problem", "stored", "expected")


def read_model_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Where the stored read models differ from their committed runs, to decide on a rebuild."""
    return model_drift(*(read_table(spark, folder, name) for name in (
        "view_events", "store_events", "run_marks", "view_rollup", "registration_rollup", "user_states")))
