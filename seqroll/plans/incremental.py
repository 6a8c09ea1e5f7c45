"""Rollups defined by the user's own SQL, run once for each new range of sequence numbers.

The query reads the rows of one range as `{source}`; the bounds are also there as `:lo` and `:hi`.
What it returns for a key is added to what earlier ranges left, so every column
that is no key must be one that can be added up: counts and sums.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqroll.operators.merge import additive_merge
from seqroll.session import work_root
from seqroll.sources.logs import range_scan
from seqroll.sources.store import RunStore
from seqroll.sources.tables import read_table

HOURLY_RESPONSE_TIMES = """
SELECT timestamp_seconds(unix_seconds(event_time) - pmod(unix_seconds(event_time), 3600)) AS hour,
       count(*) AS views,
       count_if(response_time BETWEEN 0 AND 3600 AND NOT isnan(response_time)) AS timed,
       sum(CASE WHEN response_time BETWEEN 0 AND 3600 AND NOT isnan(response_time) THEN response_time ELSE 0D END) AS seconds
FROM {source}
GROUP BY 1
"""


@dataclass
class RangeRollup:
    """A rollup over a log with the sequence column `seq`: an SQL query, or a function of the range's rows, and its keys."""

    name: str
    seq: str
    query: str | Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    params: dict = field(default_factory=dict)

    def delta(self, log: DataFrame, lo: int, hi: int) -> DataFrame:
        """What the query makes of one range, both ends included; rows that share a sequence number are seen once."""
        rows = range_scan(log, lo, hi, self.seq).dropDuplicates([self.seq])
        if callable(self.query):
            return self.query(rows)
        return log.sparkSession.sql(self.query, args={"lo": lo, "hi": hi, **self.params}, source=rows)

    def store(self, log: DataFrame, root: str) -> RunStore:
        """The rollup's table below `root`, with the columns that the query returns."""
        return RunStore(log.sparkSession, root, self.name, self.delta(log, 0, 0).schema, self.keys)


def run_rollup(job: RangeRollup, store: RunStore, log: DataFrame, upto: int | None = None) -> int | None:
    """Add the rows after the store's cursor (up to `upto`) as one run; returns its number, None if there are none.

    Rows and cursor are committed together; if the query fails, both stay as they were.
    Results with a null in their key are set aside (`store.read_side("null_keys", store.schema)`).
    """
    cursor, seq = store.cursor(), F.col(job.seq)
    pending = log if cursor is None else log.where(seq > F.lit(cursor))
    if upto is not None:
        pending = pending.where(seq <= F.lit(upto))
    lo, hi = pending.agg(F.min(seq), F.max(seq)).first()
    if hi is None:
        return None
    lo = lo if cursor is None else cursor + 1
    # Few rows for each range: one pass over the log serves both outputs.
    delta = job.delta(log, lo, hi).persist()
    try:
        keyed = delta.dropna(subset=list(job.keys))
        store.write_side("null_keys", delta.exceptAll(keyed))
        values = [f for f in store.schema.fields if f.name not in job.keys]
        if store.state().live_runs:
            keyed = additive_merge(store.read(), keyed, job.keys, [f.name for f in values])
        return store.commit(keyed.withColumns({f.name: F.col(f.name).cast(f.dataType) for f in values}), lo, hi)
    finally:
        delta.unpersist()


def custom_range_rollup(spark: SparkSession, folder: str, query: str = HOURLY_RESPONSE_TIMES, keys: Sequence[str] = ("hour",),
                        cuts: Sequence[int] = ()) -> DataFrame:
    """A rollup of the view log by the user's own SQL, from an empty table; by default response times by hour.

    `cuts` are the event_ids at which runs end before the last one; they do not change the result.
    """
    log = read_table(spark, folder, "view_events")
    job = RangeRollup("custom_rollup", "event_id", query, keys)
    store = job.store(log, work_root(spark, job.name))
    for upto in (*cuts, None):
        run_rollup(job, store, log, upto)
    return store.read()
