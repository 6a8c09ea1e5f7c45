"""Cut documents into shards of nearly equal bytes by sampled splitters.

Rows are ordered by a key made of a hash of the text and a hash of the id:
copies of a text stay next to each other, yet a text with very many copies
spreads over many keys.  A size-weighted sample of keys gives the quantiles
that cut this order into ranges; ranges that turn out overfull are divided
again.  Exact sums per range then place every row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqroll.sources.tables import table_path

SHARDS = 16
ROWS_PER_RANGE = 200_000
SAMPLES_PER_RANGE = 50


def _keyed(docs: DataFrame) -> DataFrame:
    """Add `size`, `text_crc32` and the sort key; a null text has no bytes."""
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    key = (F.shiftleft(F.shiftrightunsigned(F.xxhash64("text"), 32), 31)
           .bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id"), 33)))
    return docs.withColumns({"size": F.octet_length(data).cast("long") + 1,
                             "text_crc32": F.crc32(data).cast("long"), "_key": key})


def splitters(keyed: DataFrame, ranges: int, total: int) -> np.ndarray:
    """Keys that cut the order into about `ranges` parts of equal size.

    A row is drawn with a chance in proportion to its size, decided by a hash, so
    that the sample is the same in every run.  It has about SAMPLES_PER_RANGE rows
    for each range, whatever the number of documents.
    """
    step = total / (ranges * SAMPLES_PER_RANGE)
    chance = F.shiftrightunsigned(F.xxhash64(F.lit("draw"), "_key"), 11) / F.lit(2.0 ** 53)
    drawn = (keyed.where(chance < F.col("size") / step)
             .select("_key", F.greatest("size", F.lit(step)).alias("weight")).toPandas().sort_values("_key"))
    reached = drawn["weight"].cumsum().to_numpy()
    if not len(reached):
        return np.empty(0, np.int64)
    cuts = np.searchsorted(reached, np.arange(1, ranges) * reached[-1] / ranges)
    return np.unique(drawn["_key"].to_numpy(np.int64)[cuts])


def _numbered(keyed: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Add `_range`: how many of the sorted `bounds` are not above the key."""

    @F.pandas_udf("int")
    def place(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for key in keys:
            yield pd.Series(np.searchsorted(bounds, key.to_numpy(), side="right").astype("int32"))

    return keyed.withColumn("_range", place("_key"))


def _divided(bounds: np.ndarray, rows: dict[int, int], most: int) -> np.ndarray:
    """Bounds with further ones in ranges of more than `most` rows; keys in a range are spread evenly."""
    ends = [0, *bounds.tolist(), 2 ** 63 - 1]
    more = [np.linspace(ends[r], ends[r + 1], -(-n // most) + 1)[1:-1].astype(np.int64)
            for r, n in rows.items() if n > most]
    return np.unique(np.concatenate([bounds, *more]))


def shard_documents(docs: DataFrame, shards: int = SHARDS, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add size, text_crc32, shard (0 to `shards` - 1) and slot (0, 1, ... within the shard) to each row.

    Size is the UTF-8 bytes of the text plus 1; a null text has none.  The shards'
    sizes differ by one document at most on either side.  Copies of a text share
    a shard unless its border falls among them.  Rows equal in id and text are
    interchangeable.  An empty table stays empty; input columns with one of the
    new names are replaced, all others are kept.

    `docs` is read three times; store it first if it is costly to compute.  The
    driver holds one number per range of rows, never rows.
    """
    keyed = _keyed(docs)
    count, total = keyed.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(8 * shards, -(-count // rows_per_range))
    bounds = splitters(keyed, ranges, max(total, 1))
    rows = {r["_range"]: r["count"] for r in _numbered(keyed, bounds).groupBy("_range").count().collect()}
    keyed = _numbered(keyed, _divided(bounds, rows, 2 * max(1, -(-count // ranges))))

    order = Window.partitionBy("_range").orderBy("_key", "doc_id", "text_crc32")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    sums = keyed.groupBy("_range").agg(F.sum("size").alias("_sum"))
    starts = sums.select("_range", F.coalesce(F.sum("_sum").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
    # One row per range: the number of ranges is bounded by rows / rows_per_range.
    placed = (keyed.withColumn("_before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
              .join(F.broadcast(starts), "_range"))
    middle = F.col("_start") + F.col("_before") + F.col("size") / 2
    placed = placed.withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))

    # Within a range a shard's rows are neighbours; rows of earlier ranges come before them.
    counts = placed.groupBy("shard", "_range").agg(F.count("*").alias("_rows"))
    offsets = counts.select("shard", "_range", F.coalesce(F.sum("_rows").over(
        Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    own = Window.partitionBy("_range", "shard").orderBy("_key", "doc_id", "text_crc32")
    return (placed.withColumn("_own", F.row_number().over(own)).join(F.broadcast(offsets), ["shard", "_range"])
            .withColumn("slot", (F.col("_offset") + F.col("_own") - 1).cast("long"))
            .select(*[c for c in docs.columns if c.lower() not in ("size", "text_crc32", "shard", "slot")],
                    "size", "text_crc32", "shard", "slot"))


def document_shards(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """The shard and slot of every document of the `documents` table."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return shard_documents(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
