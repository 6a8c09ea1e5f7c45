"""Remove lines that many sites share: menus, licences, slogans.

HyperLogLog sketches of the sites and of the different texts for each line hash
count how far a line is spread; sketches of fixed size merge in every task, so a
line on millions of pages stays small.  Lines near the threshold are counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqroll.llm.staging import stored
from seqroll.sources.tables import table_path

# Low enough for passages that lie mostly on one large site and on few others.
MIN_SITES = 5
LOG_REGISTERS = 12


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES, log_registers: int = LOG_REGISTERS) -> DataFrame:
    """The `key` of each line that `min_sites` sites and as many different texts hold, from (site, text_key, key) rows.

    One text copied to many sites therefore does not make its lines shared.  Rows
    without a site do not count.  Estimates within four standard errors of the
    threshold are replaced by exact counts.
    """
    lines = lines.where(F.col("site").isNotNull())
    margin = max(1.0, 4 * 1.04 / math.sqrt(2 ** log_registers) * min_sites)
    sites, texts = (F.hll_sketch_estimate(F.hll_sketch_agg(c, log_registers)) for c in ("site", "text_key"))
    spread = lines.groupBy("key").agg(F.least(sites, texts).alias("spread"))
    spread = stored(spread.where(F.col("spread") >= min_sites - margin), "line-spread")
    near = spread.where(F.col("spread") < min_sites + margin).select("key")
    exact = (lines.join(near, "key", "left_semi").groupBy("key")
             .agg(F.least(F.count_distinct("site"), F.count_distinct("text_key")).alias("spread"))
             .where(F.col("spread") >= min_sites))
    return spread.where(F.col("spread") >= min_sites + margin).select("key").union(exact.select("key"))


def remove_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """`docs` without the lines that `min_sites` sites share; `removed_lines` counts those taken out of each row.

    As many different texts must hold such a line, so a text that is only copied stays whole.
    Lines are compared without blanks at their ends; blank lines always stay.  A
    text of shared lines only becomes empty, a null text stays null.  Copies of a
    text lose the same lines.  Columns of `docs` are kept, but for an earlier
    `removed_lines`.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    keys = F.array_distinct(F.transform(lines, _line_key))
    found = stored(docs.where(F.col("text").isNotNull()).select(
        F.col(site).cast("string").alias("site"), F.xxhash64("text").alias("text_key"), keys.alias("keys")), "line-keys")
    shared = shared_lines(found.select("site", "text_key", F.explode("keys").alias("key")), min_sites)
    affected = (found.select("text_key", F.explode("keys").alias("key")).join(shared, "key").distinct()
                .groupBy("text_key").agg(F.collect_list("key").alias("_shared")))  # lines of one text

    columns = [c for c in docs.columns if c.lower() != "removed_lines"]
    every = F.split("text", "\n")
    stays = F.filter(every, lambda line: (F.trim(line) == "") | ~F.array_contains("_shared", _line_key(line)))
    rows = docs.select(*columns, F.xxhash64("text").alias("_text_key"))
    rows = rows.join(affected, F.col("_text_key") == F.col("text_key"), "left")
    clean = rows.withColumn("_lines", F.when(F.col("_shared").isNotNull(), stays))
    return clean.select(
        *[F.coalesce(F.array_join("_lines", "\n"), F.col("text")).alias("text") if c == "text" else c for c in columns],
        F.coalesce(F.size(every) - F.size(F.col("_lines")), F.lit(0)).cast("long").alias("removed_lines"))


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the `documents` table without the lines that its sources share."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "source", "text")
    return remove_shared_lines(docs)
