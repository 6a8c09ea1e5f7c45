"""Per-user status fold of registration ('R') and unregistration ('U') events.

The handler being folded, applied per user in id order:

    stored row       R                    U
    none             -> 'registered'      stays none
    registered       conflict             -> 'unregistered'
    unregistered     conflict             -> 'unregistered'

Because each event touches only its own user's row, the global order
relaxes to per-user order, and the fold has a closed form in a few
per-user aggregates: the number of registrations, the first and second
registration ids and the last unregistration id.  All are partial
(map-side) aggregates, so a user with a huge history costs one row per
task in the shuffle, and no Python runs.

A conflict is terminal.  The conflicting user keeps the row it had before
the pipeline's first run (`base_status`, NULL when it had none) and later
runs leave it alone, so the result does not depend on how the log is cut
into runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGISTERED = "registered"
UNREGISTERED = "unregistered"

STATE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("status", T.StringType()),        # NULL: the user has no row
    T.StructField("base_status", T.StringType()),   # row before the first run
    T.StructField("conflict_id", T.LongType()),     # set once the user conflicts
])


def summarize(events: DataFrame) -> DataFrame:
    """Per user: n_reg, first_reg, last_unreg, over events (id, kind, user_id)."""
    is_r = F.col("kind") == "R"
    return (events.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.when(is_r, F.lit(1))).alias("n_reg"),
                 F.min(F.when(is_r, F.col("id"))).alias("first_reg"),
                 F.max(F.when(~is_r, F.col("id"))).alias("last_unreg")))


def second_registrations(events: DataFrame) -> DataFrame:
    """(user_id, second_reg) for users with two or more registrations.

    Spark applies the rank filter before the shuffle too, so each task sends
    at most a user's first two registrations.
    """
    regs = events.where((F.col("kind") == "R") & F.col("user_id").isNotNull()).select("user_id", "id")
    place = F.dense_rank().over(Window.partitionBy("user_id").orderBy("id"))
    return (regs.withColumn("_place", place).where(F.col("_place") == 2)
            .groupBy("user_id").agg(F.min("id").alias("second_reg")))


def fold(events: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """New state (STATE columns) for every user named in `events`.

    `prior` holds the stored state (STATE columns); users missing from it
    start with no row.  Users already in conflict come back unchanged.
    """
    summary = summarize(events)
    summary = summary.join(second_registrations(events), "user_id", "left")
    if prior is None:
        prior_cols = [F.lit(None).cast("string").alias("p_status"), F.lit(None).cast("string").alias("p_base"),
                      F.lit(None).cast("long").alias("p_conflict")]
        joined = summary.select("*", *prior_cols)
    else:
        p = prior.select(F.col("id").alias("user_id"), F.col("status").alias("p_status"),
                         F.col("base_status").alias("p_base"), F.col("conflict_id").alias("p_conflict"))
        joined = summary.join(p, "user_id", "left")

    s0, n = F.col("p_status"), F.col("n_reg")
    was_conflict = F.col("p_conflict").isNotNull()
    conflict_id = (F.when(was_conflict, F.col("p_conflict"))
                   .when(s0.isNotNull() & (n >= 1), F.col("first_reg"))
                   .when(s0.isNull() & (n >= 2), F.col("second_reg")))
    status = (F.when(was_conflict, s0)
              .when(conflict_id.isNotNull(), F.col("p_base"))
              .when(s0.isNotNull(), F.when(F.col("last_unreg").isNotNull(), F.lit(UNREGISTERED)).otherwise(s0))
              .when(n == 1, F.when(F.col("last_unreg") > F.col("first_reg"), F.lit(UNREGISTERED))
                    .otherwise(F.lit(REGISTERED))))
    return joined.select(F.col("user_id").alias("id"), status.alias("status"), F.col("p_base").alias("base_status"),
                         conflict_id.alias("conflict_id"))


def seeded(states: DataFrame) -> DataFrame:
    """STATE rows for a stored projection (id, status) adopted as the starting point."""
    return states.select("id", "status", F.col("status").alias("base_status"),
                         F.lit(None).cast("long").alias("conflict_id"))


def public(state: DataFrame) -> DataFrame:
    """The projection readers see: (id, status) of users that have a row."""
    return state.where(F.col("status").isNotNull()).select("id", "status")


def status_after_each(events: DataFrame) -> DataFrame:
    """Status after each event of a replay from no rows, from running per-user aggregates.

    Expects step, regs_so_far, first_reg_so_far, last_unreg_so_far columns
    (inclusive of the row).  NULL while the user has no row; 'conflict' from
    the first conflict on.
    """
    n = F.col("regs_so_far")
    return events.withColumn(
        "status_after",
        F.when(n == 0, F.lit(None).cast("string"))
        .when(n >= 2, F.lit("conflict"))
        .when(F.col("last_unreg_so_far") > F.col("first_reg_so_far"), F.lit(UNREGISTERED))
        .otherwise(F.lit(REGISTERED)))
