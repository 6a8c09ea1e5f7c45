"""Reports that join the view log with the users of the event store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqroll.functions.buckets import MICROS_PER_DAY, ntz_epoch_micros
from seqroll.plans import events as E
from seqroll.plans.registrations import registration_rows
from seqroll.plans.users import user_status_projection
from seqroll.plans.views import count_views, counted
from seqroll.sources.tables import read_table

MICROS_PER_WEEK = 7 * MICROS_PER_DAY


def daily_views_by_status(views: DataFrame, users: DataFrame) -> DataFrame:
    """(day, status, views, users); `users` is a projection (id, status), and viewers without a row there are 'unknown'.

    Views are counted per day and user first, so a busy viewer is one row a day to the join.
    """
    per_user = count_views(views).join(users.withColumnRenamed("id", "user_id"), "user_id", "left")
    return per_user.groupBy("day", F.coalesce("status", F.lit("unknown")).alias("status")).agg(
        F.sum("count").alias("views"), F.count("*").alias("users"))


def views_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Daily views split by the viewer's current registration status."""
    return daily_views_by_status(read_table(spark, folder, "view_events"), user_status_projection(read_table(spark, folder, "store_events")))


def weekly_retention(store_log: DataFrame, views: DataFrame) -> DataFrame:
    """(source, week, eligible, active): of the users a source brought, how many viewed something in each week since they came.

    A user's weeks are counted from their first valid registration, which also names their source.  A user is eligible for the
    weeks that ended by the time of the latest view.
    """
    regs = E.valid(registration_rows(store_log)).where(F.col("user_id").isNotNull())
    first = regs.groupBy(F.col("user_id").cast("long").alias("user_id")).agg(F.min_by(F.struct("source", "created_at"), "id").alias("_first"))
    seen = counted(views).select("user_id", F.unix_micros("event_time").alias("_at"))
    latest = seen.agg(F.max("_at")).first()[0] or 0
    start = ntz_epoch_micros(F.col("_first.created_at"))
    users = first.select("user_id", F.col("_first.source").alias("source"), start.alias("_start")).withColumn(
        "_weeks", F.expr(f"cast(({latest}L - _start) div {MICROS_PER_WEEK}L as int)")).where(F.col("_weeks") > 0)
    # Users are counted by their number of weeks before the weeks are listed.
    eligible = (users.groupBy("source", "_weeks").agg(F.count("*").alias("n"))
                .select("source", "n", F.explode(F.sequence(F.lit(0), F.col("_weeks") - 1)).alias("week"))
                .groupBy("source", "week").agg(F.sum("n").alias("eligible")))
    weeks = seen.join(users, "user_id").where(F.col("_at") >= F.col("_start")).select(
        "user_id", "source", "_weeks", F.expr(f"cast((_at - _start) div {MICROS_PER_WEEK}L as int)").alias("week"))
    active = weeks.where(F.col("week") < F.col("_weeks")).groupBy("source", "week").agg(F.count_distinct("user_id").alias("active"))
    return eligible.join(active, ["source", "week"], "left").select("source", "week", "eligible", F.coalesce("active", F.lit(0)).alias("active"))


def retention_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Which sign-up sources bring users who stay."""
    return weekly_retention(read_table(spark, folder, "store_events"), read_table(spark, folder, "view_events"))
