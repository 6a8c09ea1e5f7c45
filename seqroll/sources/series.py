"""Bulk loads produced set-wise, without a driver-side loop.

`bulk_views` is the demo load of a view log: n rows with ids 1..n, one
shared timestamp for the whole batch, a user drawn uniformly from 0..users
by rounding (half to even) a uniform value scaled by `users`, and a uniform
response time.  Uniform values come from a hash of the id and a seed, so
the rows are the same however Spark partitions the range.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqroll.sources.schemas import VIEW_EVENTS
from seqroll.sources.tables import conform

_MANTISSA = (1 << 53) - 1


def uniform(id_col: Column, seed: int) -> Column:
    """A uniform double in [0, 1) derived from the id and a seed (reproducible, partition-independent)."""
    return F.xxhash64(id_col, F.lit(seed)).bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))


def round_half_even(value: Column) -> Column:
    """Round to the nearest integer, ties to even, as a BIGINT (a bare cast would truncate)."""
    return F.rint(value).cast("bigint")


def bulk_views(spark: SparkSession, n: int, at: _dt.datetime, users: int = 100, seed: int = 0,
               partitions: int | None = None) -> DataFrame:
    """n view rows with ids 1..n, all at `at` (one clock reading for the batch)."""
    ids = spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)
    rows = ids.select(
        F.col("id").alias("event_id"),
        F.lit(at).cast("timestamp").alias("event_time"),
        round_half_even(uniform(F.col("id"), seed) * F.lit(users)).alias("user_id"),
        uniform(F.col("id"), seed + 1).alias("response_time"))
    return conform(rows, VIEW_EVENTS)
