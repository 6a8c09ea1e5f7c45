"""Mix sources to target weights, cut to the exact word.

Documents get hash-random places in their source.  A prefix sum of word counts
over these places tells each document which words of its source's budget are
its own, so the choice is random, repeatable and needs no sort of a whole
source in one task: places fall into equal-width bins, each bin is summed in a
window of its own, and only the sums of bins are added up in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqroll.llm.staging import stored
from seqroll.sources.tables import table_path

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
ROWS_PER_BIN = 50_000

_WORD = r"[^ \t-\r]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add `target`, the words that each source gives to the mix, to (source, source_size) rows.

    Sources in code point order, null last, weigh `weights`, repeating.  They
    share `share` times all words by weight; none gives more than `most_repeats`
    times its own words, and what it can't give goes to the others by weight.
    Sources that reach their limit first are those with the fewest words per unit
    of weight, so one pass in that order settles all of them.  There is one row
    per source here, whatever the number of documents.
    """
    names = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(names) - 1) % len(weights)
    weighed = sizes.select("source", "source_size",
                           F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1).alias("weight"),
                           (F.col("source_size") * most_repeats).cast("double").alias("limit"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(
        F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumn("_level", left / weight_left)
    full = F.col("limit") <= F.col("_level") * F.col("weight")
    # The first source below its limit sets the level for all that follow, whose own levels are lower.
    level = F.max(F.when(~full, F.col("_level"))).over(everything)
    return levels.select("source", "source_size",
                         F.when(full, F.col("limit")).otherwise(level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most_repeats: int = MOST_REPEATS, seed: int = 17, rows_per_bin: int = ROWS_PER_BIN) -> DataFrame:
    """How many words the mix takes of each document: doc_id, source, size, source_size, target, taken.

    `taken` counts repeats: a source that gives more than it has passes through
    whole as often as it fits, and the rest is cut at the exact word.  So the
    words taken of a source add up to its target, rounded.  A null or empty text
    has size 0 and gives nothing; a null source is a source of its own.  Rows
    equal in id and size are interchangeable.  Other columns are left out.
    """
    place = F.xxhash64(F.lit(seed), F.col("doc_id"), "size")
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
                        .alias("size")).withColumn("_place", place)
    sized = stored(sized, "mixing-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    bins = sources.select(F.col("source").alias("_of"), F.ceil(F.col("_rows") / rows_per_bin).alias("_bins"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, most_repeats)
    targets = targets.join(bins, F.col("source").eqNullSafe(F.col("_of"))).drop("source")

    placed = sized.join(targets, F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
    share_of_range = F.col("_place") / F.lit(2.0 ** 64) + 0.5
    placed = placed.withColumn("_bin", F.floor(share_of_range * F.col("_bins")).cast("long"))
    sums = placed.groupBy("source", "_bin").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("_of"), F.col("_bin").alias("_at"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = (Window.partitionBy("source", "_bin").orderBy("_place", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    summed = placed.withColumn("_before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = summed.join(starts, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_bin") == F.col("_at")))

    budget = F.round("target").cast("long")
    rest = budget % F.col("source_size")
    own = F.least(F.greatest(rest - F.col("_start") - F.col("_before"), F.lit(0)), F.col("size"))
    taken = F.when(F.col("source_size") == 0, 0).otherwise(
        F.floor(budget / F.when(F.col("source_size") > 0, F.col("source_size"))) * F.col("size") + own)
    return joined.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of `docs`, repeated and cut as `mix_sources` decides.

    A document taken twice is there twice; one that the budget cuts keeps its
    first words.  Documents are matched to their decision by doc_id and size, so
    rows equal in both (repeated rows) share the decisions evenly: each row
    matches one of them.
    """
    columns = docs.columns
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    copies = Window.partitionBy("doc_id", "source", "size").orderBy("taken")
    choice = (mix_sources(docs, **options).withColumn("_copy", F.row_number().over(copies))
              .where(F.col("taken") > 0)
              .select(F.struct("doc_id", "source", "size", "_copy").alias("_key"), F.col("taken").alias("_taken")))
    same = Window.partitionBy("doc_id", "source", "_size").orderBy(F.xxhash64("text"))
    rows = docs.withColumn("_size", size).withColumn("_copy", F.row_number().over(same))
    rows = rows.withColumn("_key", F.struct("doc_id", "source", F.col("_size").alias("size"), "_copy"))
    joined = rows.join(choice, rows["_key"].eqNullSafe(choice["_key"]))
    passes = F.ceil(F.col("_taken") / F.col("_size")).cast("int")
    repeated = joined.withColumn("_left", F.explode(F.transform(
        F.sequence(F.lit(0), passes - 1), lambda k: F.col("_taken") - k * F.col("_size"))))
    # The last pass may take only the first words: each piece below is a word with the space before it.
    pieces = F.regexp_extract_all("text", F.lit(r"[ \t-\r]*" + _WORD), F.lit(0))
    text = F.when(F.col("_left") >= F.col("_size"), F.col("text")).otherwise(
        F.array_join(F.slice(pieces, F.lit(1), F.greatest(F.col("_left"), F.lit(0)).cast("int")), ""))
    return repeated.withColumn("text", text).select(*columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document of the `documents` table."""
    return mix_sources(spark.read.parquet(table_path(folder, "documents")))
