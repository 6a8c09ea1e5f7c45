"""Connected components of a graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqroll.llm.staging import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the (a, b) links; component is the smallest node reachable.

    In each round every node joins its neighbour (or itself) that comes first in a
    random order, and links within one merged node vanish, so that a few rounds
    settle long chains as well as stars.  Rows with a null end are ignored.
    """
    links = links.where(F.col("a") != F.col("b")).select("a", "b").distinct()
    both = stored(links.union(links.select(F.col("b"), F.col("a"))), "links")
    labels = both.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    while not both.isEmpty():
        first = F.min(F.struct(F.xxhash64("b").alias("order"), F.col("b").alias("id")))
        own = F.struct(F.xxhash64("a").alias("order"), F.col("a").alias("id"))
        chosen = stored(both.groupBy("a").agg(first.alias("first"))
                        .select(F.col("a").alias("old"), F.least("first", own)["id"].alias("new")), "links-joined")
        labels = stored(labels.join(chosen, F.col("label") == F.col("old"), "left")
                        .select("node", F.coalesce("new", "label").alias("label")), "links-labels")
        ends = both.join(chosen, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
        ends = ends.join(chosen, F.col("b") == F.col("old")).select("a", F.col("new").alias("b"))
        both = stored(ends.where(F.col("a") != F.col("b")).distinct(), "links")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
