"""Who is likely to unregister within a week: a churn model learned from earlier weeks of the same logs.

Every user registered at a moment is described by what was known then: how long
ago they signed up, through which source, and their views of the last seven days.
A logistic regression (Spark ML, trained on executors) learns from the users of the last few
weeks, whose outcome is known, who leaves within seven days.  Nothing that is dated at the moment of
scoring or later is used.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqroll.functions import payload as P
from seqroll.functions.buckets import MICROS_PER_DAY, ntz_epoch_micros, ntz_literal
from seqroll.plans import events as E
from seqroll.plans.users import HANDLED
from seqroll.plans.views import counted
from seqroll.sources.tables import read_table

WEEK = 7 * MICROS_PER_DAY
TRAINING_WEEKS = 4
SOURCE_SLOTS = 64       # sources are free text, so they are hashed
EPOCH = _dt.datetime(1970, 1, 1)


def timed_lifecycle(store_log: DataFrame) -> DataFrame:
    """(id, registers, user_id, t, source) of valid registrations and unregistrations that name a user; t in epoch micros."""
    events = E.with_payload(E.unique_events(store_log, HANDLED, collapse_copies=False)).where("json_ok")
    return (events.select("id", (F.col("event_type") == E.REGISTERED).alias("registers"),
                          P.user_id_value("_p.user_id").cast("bigint").alias("user_id"),
                          ntz_epoch_micros("created_at").alias("t"), P.text_value("_p.source").alias("source"))
            .where(F.col("user_id").isNotNull()).distinct())


def memberships(lifecycle: DataFrame) -> DataFrame:
    """(user_id, source, joined, left) of users who registered once; `left` is null for those who are still registered.

    Users who registered again are in conflict and have no status.
    """
    joined = (lifecycle.where("registers").groupBy("user_id")
              .agg(F.count("*").alias("_times"), F.min(F.struct("id", "t", "source")).alias("_first")).where("_times = 1")
              .select("user_id", "_first.source", F.col("_first.t").alias("joined"), F.col("_first.id").alias("_joined_id")))
    left = (lifecycle.where("not registers").select("user_id", "id", "t").join(joined.select("user_id", "_joined_id"), "user_id")
            .where("id > _joined_id").groupBy("user_id").agg(F.min("t").alias("left")))
    return joined.join(left, "user_id", "left").drop("_joined_id")


def weekly_examples(members: DataFrame, views: DataFrame, as_of: int, weeks: int = TRAINING_WEEKS) -> DataFrame:
    """(weeks_ago, user_id, days_registered, source, views_7d, label): users as they were 0 to `weeks` weeks before `as_of`.

    `label` is 1 for users who left in the seven days that followed; for weeks_ago 0 it is not known yet, and 0.
    The views of all weeks are counted in one pass.
    """
    moment = F.lit(as_of) - F.col("weeks_ago") * F.lit(WEEK)
    there = (members.withColumn("weeks_ago", F.explode(F.sequence(F.lit(0), F.lit(weeks)))).withColumn("_at", moment)
             .where((F.col("joined") < F.col("_at")) & (F.col("left").isNull() | (F.col("left") >= F.col("_at")))))
    within = F.col("event_time").between(F.timestamp_micros(F.lit(as_of - (weeks + 1) * WEEK)), F.timestamp_micros(F.lit(as_of - 1)))
    seen = (counted(views).where(within)
            .groupBy("user_id", F.expr(f"cast(({as_of - 1}L - unix_micros(event_time)) div {WEEK}L as int)").alias("weeks_ago"))
            .agg(F.count_distinct("event_id").alias("views_7d")))
    return there.join(seen, ["user_id", "weeks_ago"], "left").select(
        "weeks_ago", "user_id", F.expr(f"cast((_at - joined) div {MICROS_PER_DAY}L as int)").alias("days_registered"), "source",
        F.coalesce("views_7d", F.lit(0)).alias("views_7d"),
        F.coalesce(F.col("left") < F.col("_at") + F.lit(WEEK), F.lit(False)).cast("double").alias("label"))


def with_scores(examples: DataFrame) -> DataFrame:
    """The examples of week 0 with `score`, learned from those of the earlier weeks; 0.5 where there are none."""
    rows = examples.select("*", F.log1p("views_7d").alias("_views"), F.coalesce(F.lower(F.trim("source")), F.lit("")).alias("_source"))
    past, now = rows.where("weeks_ago > 0"), rows.where("weeks_ago = 0")
    if past.isEmpty():
        return now.select(*examples.columns, F.lit(0.5).alias("score"))
    model = Pipeline(stages=[
        FeatureHasher(inputCols=["_source"], outputCol="_slots", numFeatures=SOURCE_SLOTS),
        VectorAssembler(inputCols=["days_registered", "_views", "_slots"], outputCol="_features"),
        LogisticRegression(featuresCol="_features", maxIter=50, regParam=0.001),
    ]).fit(past)
    scored = model.transform(now).withColumn("_p", vector_to_array("probability"))
    # With no leaver in any week, the model knows a single outcome.
    return scored.select(*examples.columns, F.coalesce(F.try_element_at("_p", F.lit(2)), F.lit(0.0)).alias("score"))


def scores_as_of(store_log: DataFrame, views: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """(user_id, days_registered, source, views_7d, score) of each user registered just before `as_of`, in UTC."""
    micros = (as_of - EPOCH) // _dt.timedelta(microseconds=1)
    members = memberships(timed_lifecycle(store_log.where(F.col("created_at") < ntz_literal(as_of))))
    # Every pass of the regression reads the examples, so they are computed once.
    examples = weekly_examples(members, views, micros).checkpoint()
    return with_scores(examples).select("user_id", "days_registered", "source", "views_7d", "score")


def scores_and_outcomes(store_log: DataFrame, views: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """(user_id, days_registered, source, views_7d, left_7d, score): scores as of a UTC midnight beside what happened.

    By default that is the last midnight at least seven days before the newest event.  An empty log has no rows.
    """
    if as_of is None:
        newest = store_log.agg(F.max("created_at")).first()[0] or EPOCH + _dt.timedelta(days=7)
        as_of = _dt.datetime.combine(newest - _dt.timedelta(days=7), _dt.time())
    start = (as_of - EPOCH) // _dt.timedelta(microseconds=1)
    left = (timed_lifecycle(store_log).where(~F.col("registers") & F.col("t").between(start, start + WEEK - 1))
            .select("user_id").distinct().withColumn("left_7d", F.lit(True)))
    return scores_as_of(store_log, views, as_of).join(left, "user_id", "left").select(
        "user_id", "days_registered", "source", "views_7d", F.coalesce("left_7d", F.lit(False)).alias("left_7d"), "score")


def unregister_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Last week's scores with their features and the actual outcome, to judge the model by."""
    return scores_and_outcomes(read_table(spark, folder, "store_events"), read_table(spark, folder, "view_events"))


def unregister_risk(spark: SparkSession, folder: str) -> DataFrame:
    """(user_id, score) for every user registered at the end of the store log."""
    log = read_table(spark, folder, "store_events")
    end = (log.agg(F.max("created_at")).first()[0] or EPOCH) + _dt.timedelta(microseconds=1)
    return scores_as_of(log, read_table(spark, folder, "view_events"), end).select("user_id", "score")
