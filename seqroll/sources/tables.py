"""Read tables with their declared schema (no inference, no full-file scans)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqroll.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from `folder` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def committed_cursor(spark: SparkSession, folder: str, pipeline: str) -> int | None:
    """The highest id that the committed runs in the `run_marks` table cover; None if there are none."""
    marks = read_table(spark, folder, "run_marks").where((F.col("pipeline") == pipeline) & F.col("committed_at").isNotNull())
    return marks.agg(F.max("hi")).first()[0]


def conform(df: DataFrame, schema, defaults: dict | None = None) -> DataFrame:
    """Bind columns to a declared schema by name, casting each one.

    Columns missing from `df` take `defaults[name]` (else NULL); extra columns
    are dropped.  This is the typed insert of a table definition.
    """
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)
