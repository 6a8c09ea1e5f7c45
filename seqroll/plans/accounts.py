"""User accounts, folded from each user's events by handlers that can be exchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqroll.functions import payload as P
from seqroll.operators.replay import Handler, Insert, Update, fold_rows, folded_schema
from seqroll.plans import events as E
from seqroll.session import work_root
from seqroll.sources.store import RunStore
from seqroll.sources.tables import read_table

PIPELINE = "accounts"
ACCOUNT = T.StructType([T.StructField(name, T.StringType()) for name in ("status", "name", "email")])
CONFLICTS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("conflict_id", T.LongType())])
UNHANDLED = T.StructType([T.StructField("event_type", T.StringType()), T.StructField("events", T.LongType()),
                          T.StructField("first_id", T.LongType())])


def _text(column: str) -> Handler:
    """Sets a column to the event's field of that name, if that is a text."""
    return lambda account, event: None if event[column] is None else Update({column: event[column]})


ACCOUNT_HANDLERS: dict[str, Handler] = {
    E.REGISTERED: lambda account, event: Insert({"status": "registered", "name": event["name"], "email": None}),
    E.UNREGISTERED: lambda account, event: Update({"status": "unregistered"}),
    E.RENAMED: _text("name"),
    E.EMAIL_CHANGED: _text("email"),
}


def user_events(events: DataFrame) -> DataFrame:
    """(id, event_type, user_id, created_at, name, email, source) of events that name a user; a field that is no text is null."""
    text = [P.text_value(F.col(f"_p.{name}")).alias(name) for name in ("name", "email", "source")]
    typed = E.with_payload(events).select(
        "id", "event_type", P.user_id_value(F.col("_p.user_id")).cast("bigint").alias("user_id"), "created_at", *text, "json_ok")
    return typed.where(F.col("json_ok") & F.col("user_id").isNotNull()).drop("json_ok").distinct()


def account_store(spark: SparkSession, root: str, row: T.StructType = ACCOUNT) -> RunStore:
    return RunStore(spark, root, PIPELINE, folded_schema(row, "user_id"), ["user_id"])


def run_accounts(store: RunStore, log: DataFrame, handlers: Mapping[str, Handler] = ACCOUNT_HANDLERS, row: T.StructType = ACCOUNT,
                 upto: int | None = None) -> int | None:
    """Fold the events after the store's cursor (up to `upto`) into the stored rows as one run; returns its number.

    Side outputs: `conflicts`, the users that came into conflict with the event that did it, and
    `unhandled`, the event types without a handler.
    """
    cursor, ids = store.cursor(), F.col("id")
    pending = log if cursor is None else log.where(ids > F.lit(cursor))
    if upto is not None:
        pending = pending.where(ids <= F.lit(upto))
    lo, hi, n = pending.agg(F.min(ids), F.max(ids), F.count(F.lit(1))).first()
    if hi is None:
        return None
    lo = lo if cursor is None else cursor + 1
    in_range = log.where(ids.between(F.lit(lo), F.lit(hi)))
    if cursor is None:
        unique = E.unique_events(in_range, list(handlers), collapse_copies=False)
    else:
        unique = E.unique_events_in_range(log, lo, hi, list(handlers), range_rows=n, collapse_copies=False)
    prior = store.read() if store.state().live_runs else None
    changed = fold_rows(user_events(unique), handlers, row, "user_id", "id", prior).persist()
    try:
        store.write_side("conflicts", changed.where(F.col("conflict_id") >= lo).select("user_id", "conflict_id"))
        store.write_side("unhandled", in_range.where(~F.col("event_type").isin(*handlers)).groupBy("event_type").agg(
            F.count_distinct("id").alias("events"), F.min("id").alias("first_id")))
        return store.commit(changed, lo, hi)
    finally:
        changed.unpersist()


def accounts(store: RunStore) -> DataFrame:
    """The rows of users without a conflict."""
    return store.read().where(F.col("conflict_id").isNull()).drop("conflict_id")


def fold_user_accounts(spark: SparkSession, folder: str, handlers: Mapping[str, Handler] = ACCOUNT_HANDLERS,
                       row: T.StructType = ACCOUNT, cuts: Sequence[int] = ()) -> DataFrame:
    """Each user's account after all events of the store log; `cuts` are ids at which runs end before the last one."""
    store, log = account_store(spark, work_root(spark, PIPELINE), row), read_table(spark, folder, "store_events")
    for upto in (*cuts, None):
        run_accounts(store, log, handlers, row, upto)
    return accounts(store)
