"""Intermediate tables that several steps read, written once to the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from seqroll.session import work_root

# Lists that get the folder of each table stored while they are open.
_listening: list[list[str]] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet below spark.checkpoint.dir and read it back.

    This cuts the lineage: losing an executor afterwards costs no recomputation
    of `df`.  The files stay until `release` gets their folder or the owner of the work folder clears it.
    """
    path = work_root(df.sparkSession, name)
    for made in _listening:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def recorded(made: list[str]) -> Iterator[None]:
    """Note in `made` the folders of all tables that are stored meanwhile."""
    _listening.append(made)
    try:
        yield
    finally:
        _listening.remove(made)


def release(spark: SparkSession, made: list[str]) -> None:
    """Delete the recorded tables, which nothing may still read."""
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    while made:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made.pop())
        folder.getFileSystem(conf).delete(folder, True)
