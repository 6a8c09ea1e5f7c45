"""Copies and republished events.

Rows that share a sequence number are copies of one row.  An event whose
uuid already appeared under a lower sequence number is a republished event
and is ignored.  Both are resolved with hash aggregates keyed on the uuid,
whose map-side partial step collapses repeats before the shuffle, so even a
uuid repeated millions of times costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side of a join may have to be broadcast.  Uuids
# run about 60 bytes a row in memory, so this keeps a broadcast near 12 MB.
BROADCAST_ROW_LIMIT = 200_000

# Up to this many keys are looked up by value.
LOOKUP_KEYS = 1000


def first_occurrences(log: DataFrame, columns: Sequence[str], seq: str = "id", uid: str = "event_id",
                      keep: Column | None = None, collapse_copies: bool = True) -> DataFrame:
    """One row per `uid`: the row with the smallest `seq`, copies collapsed.

    The first sequence number of every uuid comes from a hash aggregate
    over the narrow (uid, seq) pairs of all rows, so an event first seen
    as a row that `keep` rejects still hides its later republications.
    Only rows where `keep` holds are then shuffled in full, semi-joined to
    those first pairs, and collapsed with a hash distinct (copies are
    identical rows); the distinct reuses the join's partitioning on uid.

    With `collapse_copies=False` copies of the first row are kept, so a
    caller can collapse them after projecting narrow columns (parsed
    payload fields rather than the raw text), or not at all when copies
    cannot change its result.
    """
    firsts = log.groupBy(uid).agg(F.min(seq).alias(seq))
    rows = log if keep is None else log.where(keep)
    cols = list(dict.fromkeys([seq, uid, *columns]))
    survivors = rows.select(*cols).join(firsts, [uid, seq], "left_semi")
    return (survivors.distinct() if collapse_copies else survivors).select(*cols)


def stored_keys(rows: DataFrame, keys: DataFrame, key: str, n_keys: int | None = None) -> DataFrame:
    """The values of `key` in `rows` that also occur in `keys`, which has at most `n_keys` rows; repeats stay.

    Only that column of `rows` is read.  A few keys become literals of the scan's own filter: in files with
    Bloom filters on the column, as `seqroll.sources.logs.compact` writes them, Spark then reads only the row groups that
    hold one of them.  More keys are broadcast, and a number that is large or not known is joined by a shuffle.
    """
    keys = keys.select(key).where(F.col(key).isNotNull()).distinct()
    if n_keys is not None and n_keys <= LOOKUP_KEYS:
        return rows.select(key).where(F.col(key).isin([row[0] for row in keys.collect()]))
    if n_keys is not None and n_keys <= BROADCAST_ROW_LIMIT:
        keys = F.broadcast(keys)
    return rows.select(key).join(keys, key, "left_semi")


def drop_seen_before(delta: DataFrame, earlier: DataFrame, uid: str = "event_id",
                     delta_rows: int | None = None) -> DataFrame:
    """Remove delta rows whose `uid` already occurs in `earlier` (lower sequence numbers); see `stored_keys`."""
    return delta.join(stored_keys(earlier, delta, uid, delta_rows).distinct(), uid, "left_anti")
