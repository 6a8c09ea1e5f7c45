"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the pipelines rely on: UTC wall clock for display, ANSI casts that
# raise instead of silently truncating, adaptive execution for skewed keys,
# lookups of up to 1000 keys by Parquet's Bloom filters.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.pushdown.inFilterThreshold": "1000",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "seqroll", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Read from the session; pipelines never fall back to a machine-local
    folder, because other executors could not see it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the "
            "driver and all executors before running a pipeline"
        )
    return root.rstrip("/")


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one pipeline's state."""
    return f"{checkpoint_root(spark)}/seqroll/{name}-{uuid.uuid4().hex[:12]}"


def literal_rows(spark: SparkSession, rows: list[tuple], schema) -> DataFrame:
    """A small DataFrame of literal rows built in the JVM (no Python worker, no local data transfer).

    With no rows it is an empty frame of `schema`.
    """
    from pyspark.sql import functions as F

    def one(values):
        return spark.range(1).select(*[F.lit(v).cast(f.dataType).alias(f.name)
                                       for v, f in zip(values, schema.fields)])

    if not rows:
        return one([None] * len(schema.fields)).where(F.lit(False))
    frame = one(rows[0])
    for values in rows[1:]:
        frame = frame.unionByName(one(values))
    return frame
