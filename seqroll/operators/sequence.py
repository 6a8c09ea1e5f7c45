"""Scans along a sequence order that never put the whole order in one task.

A window ordered over a whole table (or over one hot key) runs in a single
task.  These helpers split the order into buckets of sequence numbers,
compute each bucket's part inside its own window, and carry the running value
between buckets through a small per-bucket table.  With an optional key the
same is done per key, so a key holding a third of all rows is still spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target number of rows in one bucket: enough that the per-bucket table is
# small, few enough that one bucket sorts comfortably inside one task.
ROWS_PER_BUCKET = 1 << 21
MAX_WIDTH = 1 << 62     # fits a bigint


@dataclass(frozen=True)
class Scan:
    """One running aggregate: `out` = fn(value) over the rows before this one.

    fn is 'max', 'min', 'sum' or 'count' (non-null values).  With
    `inclusive` the row itself (and rows with an equal order value) count.
    """

    out: str
    fn: str
    value: str | Column
    inclusive: bool = False


_AGG = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.count}


def bucket_width(df: DataFrame, order: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> tuple[int, int]:
    """(lowest order value, bucket width) so buckets hold about `rows_per_bucket` rows.

    The width follows the span of the middle 98% of rows, so that a few stray
    numbers far from the rest do not put all others in one bucket.
    """
    stats = df.agg(F.min(order).alias("lo"), F.count(order).alias("n"),
                   F.percentile_approx(order, [0.01, 0.99]).alias("middle")).first()
    if stats["n"] == 0:
        return 0, 1
    span = stats["middle"][1] - stats["middle"][0] + 1
    return stats["lo"], min(MAX_WIDTH, span * rows_per_bucket // stats["n"] + 1)


def prefix_scan(df: DataFrame, order: str, scans: Sequence[Scan], keys: Sequence[str] = (),
                width: int | None = None, origin: int | None = None) -> DataFrame:
    """Add running aggregates along `order` (per `keys` when given).

    `order` must be an integral column.  Rows with equal order values are
    peers: an exclusive scan skips all of them, an inclusive one takes all.
    """
    keys = list(keys)
    if width is None or origin is None:
        origin, width = bucket_width(df, order)
    x = df.withColumn("_b", F.floor((F.col(order) - F.lit(origin)) / F.lit(width)).cast("long"))
    for i, s in enumerate(scans):
        x = x.withColumn(f"_v{i}", s.value if isinstance(s.value, Column) else F.col(s.value))

    within = Window.partitionBy(*keys, "_b").orderBy(F.col(order))
    for i, s in enumerate(scans):
        frame = within.rangeBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        x = x.withColumn(f"_w{i}", _AGG[s.fn](F.col(f"_v{i}")).over(frame))

    per_bucket = x.groupBy(*keys, "_b").agg(*[_AGG[s.fn](F.col(f"_v{i}")).alias(f"_t{i}")
                                               for i, s in enumerate(scans)])
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_b", *[
        (F.max if s.fn == "max" else F.min if s.fn == "min" else F.sum)(F.col(f"_t{i}")).over(earlier).alias(f"_c{i}")
        for i, s in enumerate(scans)])
    x = x.join(carry, [*keys, "_b"], "left")

    for i, s in enumerate(scans):
        w, c = F.col(f"_w{i}"), F.col(f"_c{i}")
        if s.fn == "max":
            val = F.greatest(w, c)
        elif s.fn == "min":
            val = F.least(w, c)
        else:
            val = F.coalesce(w, F.lit(0)) + F.coalesce(c, F.lit(0))
        x = x.withColumn(s.out, val)
    drop = ["_b"] + [f"_{p}{i}" for i in range(len(scans)) for p in ("v", "w", "c")]
    return x.drop(*drop)


def next_value(df: DataFrame, order: str, out: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add the smallest `order` value greater than each row's (NULL for the last)."""
    neg = df.withColumn("_neg", -F.col(order))
    res = prefix_scan(neg, "_neg", [Scan("_nx", "max", "_neg")], keys=keys)
    return res.withColumn(out, -F.col("_nx")).drop("_neg", "_nx")
