"""Sign-ups per minute and source, the registrations read model.

Each run counts, per (minute, source), the distinct user ids among the
valid registrations of its id range and adds that number to the stored
total.  A user seen in two runs therefore counts in both: totals depend on
where runs are cut, exactly as the additive model defines them.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from seqroll.functions.buckets import ntz_literal
from seqroll.functions.payload import INT32_MAX
from seqroll.operators.checks import ConstraintViolation
from seqroll.operators.merge import additive_merge
from seqroll.operators.ranking import number_rows, top_k
from seqroll.plans import events as E
from seqroll.plans.users import user_status_projection
from seqroll.session import work_root
from seqroll.sources.schemas import REGISTRATION_ROLLUP
from seqroll.sources.store import RunStore
from seqroll.sources.tables import committed_cursor, read_table

PIPELINE = "registrations"
KEYS = ["minute", "source"]
QUARANTINE = T.StructType([T.StructField("id", T.LongType()), T.StructField("reason", T.StringType())])


# ---------------------------------------------------------------- core


def registration_counts(regs: DataFrame, extra_keys: list | None = None) -> DataFrame:
    """(minute, source[, extra], total): distinct valid user ids per group, 0 when none."""
    keys = KEYS + (extra_keys or [])
    return E.valid(regs).groupBy(*keys).agg(F.count_distinct("user_id").alias("total"))


def registration_store(spark: SparkSession, root: str) -> RunStore:
    return RunStore(spark, root, PIPELINE, REGISTRATION_ROLLUP, KEYS)


def checked_total(total: Column) -> Column:
    return F.when(total > F.lit(INT32_MAX),
                  F.raise_error(F.lit("registrations total would exceed the 32-bit range"))
                  ).otherwise(total).cast("int")


def run_registrations(store: RunStore, log: DataFrame, upto: int | None = None,
                      on_invalid: str = "quarantine", settled: bool = False) -> int | None:
    """Apply the store events after the cursor (up to `upto`) as one run; returns the run number.

    Invalid registrations are quarantined with their reasons, or, with
    on_invalid='fail', fail the run before anything is committed.  If a new
    total would overflow, the write fails, and the model and cursor stay as
    they were.
    With `settled`, all numbers up to `upto` are known to be final, and the
    cursor moves there even if the last of them hold no row.
    """
    state = store.state()
    ids = F.col("id")
    pending = log if state.cursor is None else log.where(ids > F.lit(state.cursor))
    if upto is not None:
        pending = pending.where(ids <= F.lit(upto))
    stats = pending.agg(F.min(ids).alias("lo"), F.max(ids).alias("hi"), F.count(F.lit(1)).alias("n"),
                        F.min("created_at").alias("t0"), F.max("created_at").alias("t1")).first()
    if stats["hi"] is None:
        return None
    lo = stats["lo"] if state.cursor is None else state.cursor + 1
    hi = upto if settled else stats["hi"]
    if state.cursor is None:
        events = E.unique_events(log.where(ids.between(F.lit(lo), F.lit(hi))), [E.REGISTERED],
                                 collapse_copies=False)
    else:
        events = E.unique_events_in_range(log, lo, hi, [E.REGISTERED], range_rows=stats["n"],
                                          collapse_copies=False)
    # Typed rows feed the counts and the quarantine; parse the payloads once.
    regs = E.registrations(events).persist()
    try:
        if on_invalid == "fail":
            E.refuse_invalid(regs, f"registrations run {lo}..{hi}")
        counts = registration_counts(regs)
        if state.live_runs:
            # Only minutes the range touches can change; the bounds reach the Parquet scan.
            stored = store.read().where(F.col("minute").between(
                ntz_literal(stats["t0"].replace(second=0, microsecond=0)), ntz_literal(stats["t1"])))
            counts = additive_merge(stored, counts, KEYS, "total", as_type="bigint")
        store.write_side("quarantine", E.quarantine_rows(regs))
        try:
            return store.commit(counts.withColumn("total", checked_total(F.col("total"))), lo, hi)
        except (Py4JJavaError, PySparkException) as err:
            if "32-bit range" in str(err):
                raise ConstraintViolation(f"registrations run {lo}..{hi}: a total would overflow") from err
            raise
    finally:
        regs.unpersist()


def registration_rows(log: DataFrame) -> DataFrame:
    """Typed registrations of a whole log (republished events dropped, copies left in)."""
    return E.registrations(E.unique_events(log, [E.REGISTERED], collapse_copies=False))


def registration_model(log: DataFrame) -> DataFrame:
    """The model a single run over all of `log` builds (not stored)."""
    return registration_counts(registration_rows(log)).select(
        "minute", "source", F.col("total").cast("int").alias("total"))


def registrations_in_runs(log: DataFrame, width: int = 250) -> DataFrame:
    """The model after runs over ids floor(id / width) = 0, 1, 2, ... from an empty start.

    Every run's distinct counts come out of one aggregation keyed by the
    run number as well, so no run loop is needed.
    """
    regs = registration_rows(log).withColumn(
        "_run", F.floor(F.col("id") / F.lit(width)))
    per_run = registration_counts(regs, ["_run"])
    return per_run.groupBy(*KEYS).agg(F.sum("total").cast("int").alias("total"))


# ---------------------------------------------------------------- queries


def registrations_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """First run of the registrations model over the whole store; returns the committed model."""
    store = registration_store(spark, work_root(spark, PIPELINE))
    run_registrations(store, read_table(spark, folder, "store_events"))
    return store.read()


def registration_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """(id, reason): registrations a backfill sets aside, from its committed quarantine."""
    store = registration_store(spark, work_root(spark, PIPELINE))
    run_registrations(store, read_table(spark, folder, "store_events"))
    return store.read_side("quarantine", QUARANTINE)


def registrations_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the stored model after its last committed run; returns the whole new model."""
    store = registration_store(spark, work_root(spark, PIPELINE))
    store.commit(read_table(spark, folder, "registration_rollup"), None, committed_cursor(spark, folder, PIPELINE), full=True)
    run_registrations(store, read_table(spark, folder, "store_events"))
    return store.read()


def rebuild(store: RunStore, log: DataFrame) -> DataFrame:
    """Drop the model and cursor (fine when there are none) and rebuild from the start."""
    store.drop()
    run_registrations(store, log)
    return store.read()


def rebuild_registrations(spark: SparkSession, folder: str) -> DataFrame:
    store = registration_store(spark, work_root(spark, PIPELINE))
    return rebuild(store, read_table(spark, folder, "store_events"))


def registrations_by_runs(spark: SparkSession, folder: str, width: int = 250) -> DataFrame:
    return registrations_in_runs(read_table(spark, folder, "store_events"), width)


def registrations_report(spark: SparkSession, folder: str) -> DataFrame:
    """The model newest minute first, sources in byte order, numbered from 1."""
    model = registration_model(read_table(spark, folder, "store_events"))
    numbered = number_rows(model, [F.col("minute").desc(), F.col("source").asc()])
    return numbered.select(F.col("position").cast("int").alias("position"), "minute", "source", "total")


def reconcile_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """(model_total, log_total, lag): summed totals against distinct ids in the store."""
    log = read_table(spark, folder, "store_events")
    model = registration_model(log).agg(F.coalesce(F.sum(F.col("total").cast("bigint")), F.lit(0))
                                        .alias("model_total"))
    logged = log.agg(F.count_distinct("id").alias("log_total"))
    one = [F.lit(1).alias("_k")]
    both = model.select("*", *one).join(logged.select("*", *one), "_k")
    return both.select("model_total", "log_total", (F.col("log_total") - F.col("model_total")).alias("lag"))


def registrations_by_day_source(spark: SparkSession, folder: str) -> DataFrame:
    """(day, source, total): per-minute totals summed over each day (not distinct per day)."""
    model = registration_model(read_table(spark, folder, "store_events"))
    return (model.groupBy(F.to_date("minute").alias("day"), "source")
            .agg(F.sum(F.col("total").cast("bigint")).alias("total")))


def busiest_registration_minutes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """(rank, minute, total): the k minutes with the most sign-ups over all sources."""
    model = registration_model(read_table(spark, folder, "store_events"))
    per_minute = model.groupBy("minute").agg(F.sum(F.col("total").cast("bigint")).alias("total"))
    return top_k(per_minute, [F.col("total").desc(), F.col("minute").asc()], k).select("rank", "minute", "total")


def approx_registrations(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Registrations per minute and source with HyperLogLog++ distinct counts.

    Same keys and validity rules as the exact model; each group keeps a
    fixed-size sketch instead of its user ids.
    """
    regs = E.valid(registration_rows(read_table(spark, folder, "store_events")))
    return regs.groupBy(*KEYS).agg(F.approx_count_distinct("user_id", rsd).cast("int").alias("total"))


def registrations_asof(spark: SparkSession, folder: str, upto: int | None = None) -> DataFrame:
    """The model over ids up to `upto` (default: the committed cursor) as one range."""
    if upto is None:
        upto = committed_cursor(spark, folder, PIPELINE)
    log = read_table(spark, folder, "store_events")
    if upto is not None:
        log = log.where(F.col("id") <= F.lit(upto))
    return registration_model(log)


@F.pandas_udf(T.StringType())
def _normalize_source(s: pd.Series) -> pd.Series:
    """NFKC, trim white space, lower-case."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v).strip().lower())


def source_variants(spark: SparkSession, folder: str) -> DataFrame:
    """(normalized, source, registrations): raw sources sharing a normalized form with another.

    Registrations are counted per raw text first, so the Python
    normalization runs once per distinct source, not once per event.
    """
    regs = E.valid(registration_rows(read_table(spark, folder, "store_events")))
    per_source = regs.groupBy("source").agg(F.count_distinct("id").alias("registrations"))
    normalized = per_source.withColumn("normalized", _normalize_source("source"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return (normalized.withColumn("_spellings", spellings).where(F.col("_spellings") > 1)
            .select("normalized", "source", "registrations"))


def first_sources(log: DataFrame) -> DataFrame:
    """(user_id, source): the source of each user's first valid registration."""
    regs = E.valid(registration_rows(log)).where(F.col("user_id").isNotNull())
    return regs.groupBy(F.col("user_id").cast("bigint").alias("user_id")).agg(
        F.min_by("source", "id").alias("source"))


def status_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """(source, status, users): users of the projection by first sign-up source and status."""
    log = read_table(spark, folder, "store_events")
    users = user_status_projection(log)
    joined = users.join(first_sources(log), users["id"] == F.col("user_id"), "inner")
    return joined.groupBy("source", "status").agg(F.count(F.lit(1)).alias("users"))
