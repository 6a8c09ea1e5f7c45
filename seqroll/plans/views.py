"""Daily view counts per user and the reports read from them.

The view log (`view_events`) is append-only and sequenced by `event_id`.
Rows repeating an event_id are copies of one view; rows without an event
time or a user cannot be bucketed and are set aside.  The rollup keeps one
additive counter per (UTC day, user).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqroll.functions.buckets import MICROS_PER_DAY, seconds_between, utc_day
from seqroll.operators.checks import ConstraintViolation, null_violations
from seqroll.operators.merge import additive_merge
from seqroll.operators.ranking import top_k, top_k_per_group
from seqroll.operators.sequence import Scan, prefix_scan
from seqroll.session import work_root
from seqroll.sources.schemas import VIEW_ROLLUP
from seqroll.sources.store import RunStore
from seqroll.sources.tables import committed_cursor, read_table

PIPELINE = "view_counts"
KEYS = ["day", "user_id"]
QUARANTINE = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("rule", T.StringType()),
])


# ---------------------------------------------------------------- core


def counted(views: DataFrame) -> DataFrame:
    """Rows that can be counted: both event time and user present."""
    return views.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())


def count_views(views: DataFrame) -> DataFrame:
    """(day, user_id, count): distinct event_ids per UTC day and user.

    The distinct count is planned in two steps, keyed first on
    (day, user, event_id), so a user with a large share of the log is spread
    over all tasks before its per-task partial counts are combined.
    """
    return (counted(views)
            .groupBy(utc_day("event_time").alias("day"), "user_id")
            .agg(F.count_distinct("event_id").alias("count")))


def view_violations(views: DataFrame) -> DataFrame:
    """(event_id, rule) for rows missing an event time or a user; copies give one row."""
    return (null_violations(views, ["event_time", "user_id"], ["event_id"])
            .distinct())


def view_store(spark: SparkSession, root: str) -> RunStore:
    return RunStore(spark, root, PIPELINE, VIEW_ROLLUP, KEYS)


@dataclass
class RunResult:
    run: int | None
    lo: int | None
    hi: int | None


def run_view_counts(store: RunStore, log: DataFrame, upto: int | None = None,
                    on_invalid: str = "quarantine", settled: bool = False) -> RunResult:
    """Process the views added since the store's cursor as one run.

    The range is (cursor, max event_id] (capped at `upto`).  Its counts are
    added to the stored counters of the same keys; only those keys are
    written.  Rows missing a time or user are written to the run's
    quarantine, or, with on_invalid='fail', fail the run before anything is
    committed.  An empty range commits nothing.
    With `settled`, all numbers up to `upto` are known to be final, and the
    cursor moves there even if the last of them hold no row.
    """
    state = store.state()
    ids = F.col("event_id")
    pending = log if state.cursor is None else log.where(ids > F.lit(state.cursor))
    if upto is not None:
        pending = pending.where(ids <= F.lit(upto))
    micros = F.unix_micros("event_time")
    stats = pending.agg(F.min(ids).alias("lo"), F.max(ids).alias("hi"),
                        F.min(micros).alias("t0"), F.max(micros).alias("t1")).first()
    if stats["hi"] is None:
        return RunResult(None, None, None)
    lo = stats["lo"] if state.cursor is None else state.cursor + 1
    hi = upto if settled else stats["hi"]
    delta = log.where(ids.between(F.lit(lo), F.lit(hi)))

    quarantine = view_violations(delta)
    if on_invalid == "fail":
        bad = quarantine.take(1)
        if bad:
            raise ConstraintViolation(f"view log range {lo}..{hi} has rows without a time or user: {bad[0]}")
    counts = count_views(delta)
    if state.live_runs and stats["t0"] is not None:
        # Late rows reach back to old days; only days the range touches can change.
        first_day = F.timestamp_micros(F.lit(stats["t0"] - stats["t0"] % MICROS_PER_DAY))
        last_day = F.timestamp_micros(F.lit(stats["t1"] - stats["t1"] % MICROS_PER_DAY))
        stored = store.read().where(F.col("day").between(first_day, last_day))
        counts = additive_merge(stored, counts, KEYS, "count", as_type="bigint").repartition(*KEYS)
    store.write_side("quarantine", quarantine)
    return RunResult(store.commit(counts, lo, hi), lo, hi)


# ---------------------------------------------------------------- queries


def view_counts_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """First run of the rollup over the whole view log; returns the committed rollup."""
    store = view_store(spark, work_root(spark, PIPELINE))
    run_view_counts(store, read_table(spark, folder, "view_events"))
    return store.read()


def view_counts_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the stored rollup after its last committed run; returns the whole new rollup."""
    store = view_store(spark, work_root(spark, PIPELINE))
    store.commit(read_table(spark, folder, "view_rollup"), None, committed_cursor(spark, folder, PIPELINE), full=True)
    run_view_counts(store, read_table(spark, folder, "view_events"))
    return store.read()


def latest_day(views: DataFrame) -> int | None:
    """UTC midnight of the latest non-null event time, in epoch microseconds."""
    t = views.agg(F.max(F.unix_micros("event_time"))).first()[0]
    return None if t is None else t - t % MICROS_PER_DAY


def day_micros(day: _dt.date) -> int:
    """UTC midnight of a calendar date, in epoch microseconds."""
    return (day - _dt.date(1970, 1, 1)).days * MICROS_PER_DAY


def views_on_day(views: DataFrame, day: int) -> DataFrame:
    """Rows whose event time falls on the UTC day starting at `day` micros (pushed to the scan)."""
    start = F.timestamp_micros(F.lit(day))
    end = F.timestamp_micros(F.lit(day + MICROS_PER_DAY))
    return views.where((F.col("event_time") >= start) & (F.col("event_time") < end))


def most_active(rollup: DataFrame, day: int, k: int = 3) -> DataFrame:
    """(rank, user_id, views): the k users with the most views on the day starting at `day` micros."""
    per_user = (rollup.where(F.col("day") == F.timestamp_micros(F.lit(day)))
                .groupBy("user_id").agg(F.sum("count").alias("views")))
    return top_k(per_user, [F.col("views").desc(), F.col("user_id").asc()], k).select("rank", "user_id", "views")


def most_active_users(spark: SparkSession, folder: str, as_of: _dt.date | None = None) -> DataFrame:
    """The three most active users of `as_of` (default: the latest day in the log)."""
    views = read_table(spark, folder, "view_events")
    day = latest_day(views) if as_of is None else day_micros(as_of)
    if day is None:
        return spark.createDataFrame([], "rank int, user_id bigint, views bigint")
    return most_active(count_views(views_on_day(views, day)), day)


def top_users_each_day(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """(day, rank, user_id, views): each day's k most active users."""
    rollup = count_views(read_table(spark, folder, "view_events")).withColumnRenamed("count", "views")
    best = top_k_per_group(rollup, ["day"], [F.col("views").desc(), F.col("user_id").asc()], k)
    return best.select("day", "rank", "user_id", "views")


def view_totals_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """(user_id, views, days): all-time distinct views and active days per user."""
    rollup = count_views(read_table(spark, folder, "view_events"))
    return rollup.groupBy("user_id").agg(F.sum("count").alias("views"), F.count(F.lit(1)).alias("days"))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """(day, users, views): exact distinct viewers and distinct views per UTC day."""
    rollup = count_views(read_table(spark, folder, "view_events"))
    return rollup.groupBy("day").agg(F.count(F.lit(1)).alias("users"), F.sum("count").alias("views"))


def approx_daily_active_users(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """(day, users): HyperLogLog++ estimate of distinct viewers per UTC day.

    One pass, no shuffle of rows: each task merges fixed-size sketches.
    """
    views = counted(read_table(spark, folder, "view_events"))
    return (views.groupBy(utc_day("event_time").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users")))


def approx_top_viewers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """(rank, user_id, views): the k heaviest viewers over the whole log.

    The counts are exact, since copies of a view must count once: every different
    view is shuffled by its id.  The top-k then keeps k rows per task.
    """
    per_user = (count_views(read_table(spark, folder, "view_events"))
                .groupBy("user_id").agg(F.sum("count").alias("views")))
    return top_k(per_user, [F.col("views").desc(), F.col("user_id").asc()], k).select("rank", "user_id", "views")


def response_time_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """(day, n_valid, p50, p95, p99) of response times per UTC day, approximate.

    Sentinels (-1, 1e9), NaN and values outside 0..3600 s are not counted;
    copies of an event count once.
    """
    rt = F.col("response_time")
    views = (read_table(spark, folder, "view_events")
             .where(F.col("event_time").isNotNull() & rt.isNotNull() & ~F.isnan(rt) & rt.between(0.0, 3600.0))
             .select("event_id", utc_day("event_time").alias("day"), "response_time")
             .dropDuplicates(["event_id"]))
    q = F.percentile_approx("response_time", [0.5, 0.95, 0.99], accuracy)
    return (views.groupBy("day").agg(F.count(F.lit(1)).alias("n_valid"), q.alias("q"))
            .select("day", "n_valid", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def validate_view_events(spark: SparkSession, folder: str) -> DataFrame:
    """(event_id, rule): rows the rollup cannot count; empty means the log is valid."""
    return view_violations(read_table(spark, folder, "view_events"))


def reconcile_views(spark: SparkSession, folder: str) -> DataFrame:
    """(model_total, log_total, lag): counted views against all rows in the log."""
    views = read_table(spark, folder, "view_events")
    ok = F.col("event_time").isNotNull() & F.col("user_id").isNotNull()
    totals = views.agg(F.count_distinct(F.when(ok, F.col("event_id"))).alias("model_total"),
                       F.count(F.lit(1)).alias("log_total"))
    return totals.select("model_total", "log_total", (F.col("log_total") - F.col("model_total")).alias("lag"))


def late_views(views: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """(event_id, event_time, lateness_seconds) for views behind an earlier-logged view.

    M is the latest event time among rows with a smaller event_id; a row is
    late when M is more than the threshold ahead of it.  The running maximum
    is computed per event_id bucket and carried between buckets, so the scan
    never sorts the whole log in one task.
    """
    timed = views.where(F.col("event_time").isNotNull()).select(
        "event_id", "event_time", F.unix_micros("event_time").alias("_t"))
    scanned = prefix_scan(timed, "event_id", [Scan("_m", "max", "_t")])
    late = scanned.where(F.col("_m") - F.col("_t") > F.lit(threshold_seconds * 1_000_000))
    return (late.select("event_id", "event_time",
                        seconds_between(F.timestamp_micros(F.col("_m")), F.col("event_time"))
                        .alias("lateness_seconds"))
            .dropDuplicates(["event_id"]))


def late_view_events(spark: SparkSession, folder: str) -> DataFrame:
    """Views logged over an hour behind the latest view logged before them."""
    return late_views(read_table(spark, folder, "view_events"))


