"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard documents.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before it kept, and returns the rows to go on with.  `run` stores the result of
each stage in the shared work folder and reads it back for the next.  Store a stage's
result before you call the next stage, which deletes the tables that the one before it worked with.

All stages keep extra columns, whatever their names, and an empty table stays empty.  A null text fails the quality rules; long texts are read whole.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqroll.llm.contamination import find_benchmark_passages
from seqroll.llm.mixing import mixed_documents
from seqroll.llm.near_duplicates import near_duplicates
from seqroll.llm.quality import measure_quality
from seqroll.llm.shards import shard_documents
from seqroll.llm.staging import recorded, release, stored
from seqroll.sources.tables import table_path


# Tells rows apart whatever their doc_id; no stage returns it.
ROW = "_row"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Folders of the tables that the last stage worked with.
_work_tables: list[str] = []


def _stage(function: Stage) -> Stage:
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release(spark, _work_tables)
        with recorded(_work_tables):
            return function(spark, docs, sf_dir)

    return run_stage


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """`docs` with a unique number for each row, stored so that every later read finds the same one."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


@_stage
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    whole = docs.select(F.struct("*").alias("_document"), F.col("text").alias("_body"))
    return measure_quality(whole, "_body").where("kept").select("_document.*")


@_stage
def keep_one_of_each_cluster(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each cluster of near-duplicates, one row: that with the smallest id, or one without an id if none has any.

    Rows that share an id are documents of their own.
    """
    rows = _with_row_keys(docs)
    clusters = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "component_id")
    clusters = stored(clusters.join(rows.select(ROW, "doc_id"), ROW), "document-clusters")
    first = clusters.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).alias("first")).select(f"first.{ROW}")
    repeats = stored(clusters.join(first, ROW, "left_anti").select(ROW), "repeated-documents")
    return rows.join(repeats, ROW, "left_anti").select(*docs.columns)


@_stage
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage; each row is judged by its own text, whatever its id."""
    rows = _with_row_keys(docs)
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = find_benchmark_passages(rows.select(F.col(ROW).alias("doc_id"), "text"), benchmark)
    hit = stored(found.where("n_hit > 0").select(F.col("doc_id").alias(ROW)), "contaminated-documents")
    return rows.join(hit, ROW, "left_anti").select(*docs.columns)


@_stage
def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources: documents repeated or cut so that each source gives its share of words."""
    return mixed_documents(docs)


@_stage
def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard and slot."""
    return shard_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_cluster),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix_to_target_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
