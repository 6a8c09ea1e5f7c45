"""Remove the personal data of users who have left, while their events stay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqroll.functions import payload as P
from seqroll.operators.lifecycle import UNREGISTERED
from seqroll.plans import events as E
from seqroll.plans.users import user_status_projection
from seqroll.session import work_root
from seqroll.sources.logs import compact
from seqroll.sources.tables import read_table

PERSONAL = ("name", "email")


def erase_users(log: DataFrame, links: DataFrame, users: DataFrame, fields: Sequence[str] = PERSONAL) -> DataFrame:
    """The whole log, copies included, without the personal data of `users` (a column user_id).

    A user's events are those linked to the stream 'User$' plus their id, and those whose payload names them.
    These lose their metadata and the given top-level fields of their payload; a payload that is no JSON object becomes {}.
    The ids of such events are found on narrow columns, so each event's text is moved once at most.
    """
    streams = users.select(F.concat(F.lit("User$"), F.col("user_id").cast("string")).alias("stream"))
    linked = links.join(streams, "stream", "left_semi").select("event_id").distinct()
    narrow = E.with_payload(log.select("id", "event_id", "data")).select(
        "id", "event_id", F.when(F.col("json_ok"), P.user_id_value(F.col("_p.user_id"))).cast("long").alias("user_id"))
    ids = narrow.join(linked, "event_id", "left_semi").select("id").union(
        narrow.join(users.select("user_id"), "user_id", "left_semi").select("id")).distinct()
    marked = log.join(ids.withColumn("_erase", F.lit(True)), "id", "left")
    erase = F.col("_erase").isNotNull()
    return marked.withColumns({
        "metadata": F.when(~erase, F.col("metadata")),
        "data": F.when(erase, P.without_fields("data", fields)).otherwise(F.col("data"))}).select(*log.columns)


def erase_unregistered_users(spark: SparkSession, folder: str) -> DataFrame:
    """Write the event store anew without the personal data of users who have unregistered; returns the new log.

    The new log is complete before anything is returned.  Deleting the old files is left to their owner.
    """
    log = read_table(spark, folder, "store_events")
    gone = user_status_projection(log).where(F.col("status") == UNREGISTERED).select(F.col("id").alias("user_id"))
    return compact(erase_users(log, read_table(spark, folder, "stream_links"), gone), "id", work_root(spark, "erased_log"),
                   lookup="event_id")
