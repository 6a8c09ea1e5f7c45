"""Sequenced logs kept as Parquet: range reads, appends and clustering.

A log is the table it started from and a folder of appends, one partition for each.
Spark puts a partition in place as a whole, so an append is all or nothing.
"""

from __future__ import annotations

import datetime as _dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from seqroll.functions.buckets import ntz_literal
from seqroll.operators.checks import ConstraintViolation
from seqroll.operators.dedupe import stored_keys
from seqroll.operators.ranking import number_rows
from seqroll.session import literal_rows

# Rows per output file when a log is rewritten; about 100-200 MB of events.
ROWS_PER_FILE = 1_000_000

# A looked-up key makes Spark read one row group in 100,000 that does not hold it; this takes four to eight bytes a row.
FALSE_MATCHES = 0.00001


def range_scan(log: DataFrame, lo: int, hi: int, seq: str = "id") -> DataFrame:
    """Rows with lo <= seq <= hi; both bounds are literals, so the filter reaches the Parquet scan."""
    return log.where(F.col(seq).between(F.lit(lo), F.lit(hi)))


def cluster_by_sequence(log: DataFrame, seq: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Range-partition on the sequence and sort each partition, so files hold disjoint ranges."""
    parts = max(1, math.ceil(log.count() / rows_per_file))
    return log.repartitionByRange(parts, F.col(seq)).sortWithinPartitions(seq)


def compact(log: DataFrame, seq: str, path: str, rows_per_file: int = ROWS_PER_FILE, lookup: str | None = None) -> DataFrame:
    """Write the whole log clustered by its sequence to the new folder `path`; returns it read back.

    The column `lookup` gets Bloom filters, so that a search for a few of its values skips row groups without them.
    Readers change over once the function returns; the old files are left to their owner.
    """
    writer = cluster_by_sequence(log, seq, rows_per_file).write
    if lookup:
        options = {f"enabled#{lookup}": True, f"fpp#{lookup}": FALSE_MATCHES, "max.bytes": 8 * rows_per_file,
                   "adaptive.enabled": True}
        writer = writer.options(**{f"parquet.bloom.filter.{name}": value for name, value in options.items()})
    writer.parquet(path)
    return log.sparkSession.read.schema(log.schema).parquet(path)


@dataclass
class AppendLog:
    """A log with the sequence column `seq`: a read-only `base` table and what was appended below `root`."""

    spark: SparkSession
    root: str
    schema: T.StructType
    seq: str
    base: str | None = None

    def read(self) -> DataFrame:
        rows = literal_rows(self.spark, [], self.schema) if self.base is None else self.spark.read.schema(self.schema).parquet(self.base)
        try:
            added = self.spark.read.schema(self.schema).parquet(f"{self.root}/appends")
        except AnalysisException:       # nothing was appended yet
            return rows
        return rows.union(added.select(*self.schema.fieldNames()))

    def top(self) -> int:
        """The highest sequence number, 0 in an empty log."""
        return self.read().agg(F.max(self.seq)).first()[0] or 0

    def append(self, rows: DataFrame, order: list[Column], check=None) -> DataFrame:
        """Add `rows` with dense sequence numbers after the log's maximum, in `order`; returns them as written.

        They are numbered without a single-task window (see `number_rows`).
        `check(rows, log)` may raise to refuse them, before readers see any.
        """
        top, log = self.top(), self.read()
        numbered = number_rows(rows, order, "_pos").withColumn(self.seq, (F.lit(top) + F.col("_pos")).cast("long"))
        # Written once, so that generated values are the same to the check and to readers.
        fixed = numbered.select(*self.schema.fieldNames()).checkpoint()
        if check:
            check(fixed, log)
        (fixed.withColumn("after", F.lit(top)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("after").parquet(f"{self.root}/appends"))
        return self.read().where(F.col(self.seq) > F.lit(top))


def _refuse_known_uuids(events: DataFrame, log: DataFrame) -> None:
    repeated = events.groupBy("event_id").count().where(F.col("count") > 1).take(1)
    clash = repeated or stored_keys(log, events, "event_id", events.count()).take(1)
    if clash:
        raise ConstraintViolation(f"publish: event_id already stored or repeated: {clash[0]}")


def publish(log: AppendLog, payloads: DataFrame, order: list[str], now: _dt.datetime | None = None,
            event_ids: Column | None = None) -> DataFrame:
    """Wrap (event_type, data) payloads in the envelope and append them all or nothing.

    Each event gets the next id in the order of the `order` columns, a random version-4 uuid and one
    publication time shared by the batch.  If a uuid is already stored, or repeats
    within the batch, nothing is appended.  `event_ids` replaces the uuid
    generator, for events whose ids were assigned upstream.
    """
    now = now or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    envelope = payloads.select(
        *[F.col(c) for c in order],
        (F.expr("uuid()") if event_ids is None else event_ids).alias("event_id"),
        F.col("event_type"), F.lit(None).cast("string").alias("metadata"), F.col("data"),
        ntz_literal(now).alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("valid_at"))
    return log.append(envelope, [F.col(c) for c in order], _refuse_known_uuids)
