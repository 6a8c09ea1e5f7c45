"""seqroll: incremental rollups and event-sourced read models on Spark.

An append-only log carries a sequence column.  A pipeline reads the range of
sequence numbers added since its last committed run, turns it into changes for
a read model (additive counters or a per-key state fold), and commits the
changed rows together with its new cursor.  Everything is a
DataFrame plan; only cursors and a few scalars ever reach the Spark driver.
"""

from seqroll.session import build_session, work_root

__all__ = ["build_session", "work_root"]
