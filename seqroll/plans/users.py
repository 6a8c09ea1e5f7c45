"""The user status projection and the reports read from it.

Registration and unregistration events are folded per user in id order
(see `seqroll.operators.lifecycle`).  Invalid events are quarantined,
conflicting users are reported instead of failing the run, and event types
without a handler are reported without failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqroll.functions import payload as P
from seqroll.operators import lifecycle as L
from seqroll.operators.ranking import top_k
from seqroll.operators.sequence import Scan, prefix_scan
from seqroll.plans import events as E
from seqroll.session import work_root
from seqroll.sources.store import RunStore
from seqroll.sources.tables import committed_cursor, read_table

PIPELINE = "user_status"
HANDLED = (E.REGISTERED, E.UNREGISTERED)
CONFLICTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("conflict_id", T.LongType()),
])


# ---------------------------------------------------------------- core


def lifecycle_events(events: DataFrame) -> DataFrame:
    """Typed lifecycle events (id, event_type, kind, user_id, reasons) of unique events."""
    return E.lifecycle(events)


def fold_inputs(typed: DataFrame) -> DataFrame:
    """The narrow (id, kind, user_id) rows the fold reads, written once to the checkpoint folder.

    The fold reads them twice (per-user aggregates, then the second
    registrations of users with several); checkpointing parses the JSON
    payloads once and cuts the lineage back to the log.
    """
    return E.valid(typed).select("id", "kind", "user_id").checkpoint(eager=True)


def user_state(log: DataFrame) -> DataFrame:
    """STATE rows of a replay of the whole log from no rows."""
    return L.fold(fold_inputs(lifecycle_events(E.unique_events(log, HANDLED, collapse_copies=False))))


def user_status_projection(log: DataFrame) -> DataFrame:
    """(id, status) of users whose replay ends with a row and no conflict."""
    return L.public(user_state(log))


def user_store(spark: SparkSession, root: str) -> RunStore:
    return RunStore(spark, root, PIPELINE, L.STATE, ["id"])


def unhandled_types(events: DataFrame) -> DataFrame:
    """(event_type, events, first_id) for types other than exactly the handled two."""
    return (events.where(~F.col("event_type").isin(*HANDLED))
            .groupBy("event_type").agg(F.count_distinct("id").alias("events"), F.min("id").alias("first_id")))


def run_user_status(store: RunStore, log: DataFrame, upto: int | None = None,
                    on_invalid: str = "quarantine", settled: bool = False) -> int | None:
    """Fold the lifecycle events after the cursor into the stored states as one run.

    Only users named in the range are read and written.  Side outputs:
    quarantined events, users that entered conflict, unhandled event types.
    With on_invalid='fail' an invalid event fails the run before anything is committed.
    With `settled`, all numbers up to `upto` are known to be final, and the
    cursor moves there even if the last of them hold no row.
    """
    state = store.state()
    ids = F.col("id")
    pending = log if state.cursor is None else log.where(ids > F.lit(state.cursor))
    if upto is not None:
        pending = pending.where(ids <= F.lit(upto))
    stats = pending.agg(F.min(ids).alias("lo"), F.max(ids).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if stats["hi"] is None:
        return None
    lo = stats["lo"] if state.cursor is None else state.cursor + 1
    hi = upto if settled else stats["hi"]
    if state.cursor is None:
        uniq = E.unique_events(log.where(ids.between(F.lit(lo), F.lit(hi))), HANDLED, collapse_copies=False)
    else:
        uniq = E.unique_events_in_range(log, lo, hi, HANDLED, range_rows=stats["n"], collapse_copies=False)
    # Typed rows feed the fold, the quarantine and the conflict report: parse once.
    typed = lifecycle_events(uniq).persist()
    events = E.valid(typed).select("id", "kind", "user_id").persist()
    try:
        if on_invalid == "fail":
            E.refuse_invalid(typed, f"user status run {lo}..{hi}")
        prior = None
        if state.live_runs:
            named = events.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()
            prior = store.read().join(named, "id", "left_semi")
        changed = L.fold(events, prior).where(F.col("status").isNotNull() | F.col("conflict_id").isNotNull()
                                              | F.col("base_status").isNotNull()).persist()
        store.write_side("quarantine", E.quarantine_rows(typed))
        store.write_side("conflicts", changed.where(F.col("conflict_id").between(F.lit(lo), F.lit(hi)))
                         .select(F.col("id").alias("user_id"), "conflict_id"))
        store.write_side("unhandled", unhandled_types(log.where(ids.between(F.lit(lo), F.lit(hi)))))
        run = store.commit(changed, lo, hi)
        changed.unpersist()
        return run
    finally:
        events.unpersist()
        typed.unpersist()


# ---------------------------------------------------------------- queries


def user_status_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """First run of the projection over the whole store; returns the committed projection."""
    store = user_store(spark, work_root(spark, PIPELINE))
    run_user_status(store, read_table(spark, folder, "store_events"))
    return L.public(store.read())


def user_status_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the stored projection after its last committed run; returns the whole projection."""
    store = user_store(spark, work_root(spark, PIPELINE))
    store.commit(L.seeded(read_table(spark, folder, "user_states")), None, committed_cursor(spark, folder, PIPELINE), full=True)
    run_user_status(store, read_table(spark, folder, "store_events"))
    return L.public(store.read())


def user_status_asof(spark: SparkSession, folder: str, upto: int | None = None) -> DataFrame:
    """The projection over ids up to `upto` (default: the committed cursor)."""
    if upto is None:
        upto = committed_cursor(spark, folder, PIPELINE)
    log = read_table(spark, folder, "store_events")
    if upto is not None:
        log = log.where(F.col("id") <= F.lit(upto))
    return user_status_projection(log)


def status_history(log: DataFrame) -> DataFrame:
    """(user_id, id, step, event_type, status_after) for each valid lifecycle event with a user."""
    # The scan reads its input twice (per-row windows, per-bucket totals) and
    # once more to size its buckets: parse the payloads once, keep narrow rows.
    events = (E.valid(lifecycle_events(E.unique_events(log, HANDLED, collapse_copies=False)))
              .where(F.col("user_id").isNotNull())
              .select("id", "event_type", "kind", "user_id").checkpoint(eager=True))
    is_r = F.col("kind") == "R"
    scanned = prefix_scan(events, "id", [
        Scan("step", "count", F.lit(1), inclusive=True),
        Scan("regs_so_far", "count", F.when(is_r, F.lit(1)), inclusive=True),
        Scan("first_reg_so_far", "min", F.when(is_r, F.col("id")), inclusive=True),
        Scan("last_unreg_so_far", "max", F.when(~is_r, F.col("id")), inclusive=True),
    ], keys=["user_id"])
    return L.status_after_each(scanned).select(
        "user_id", "id", F.col("step").cast("int").alias("step"), "event_type", "status_after")


def user_status_history(spark: SparkSession, folder: str) -> DataFrame:
    return status_history(read_table(spark, folder, "store_events"))


def user_status_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """(user_id, conflict_id, registrations) for users whose replay hits a conflict."""
    log = read_table(spark, folder, "store_events")
    events = fold_inputs(lifecycle_events(E.unique_events(log, HANDLED, collapse_copies=False)))
    state = L.fold(events).where(F.col("conflict_id").isNotNull())
    regs = L.summarize(events).select(F.col("user_id").alias("id"), F.col("n_reg").alias("registrations"))
    return state.join(regs, "id").select(F.col("id").alias("user_id"), "conflict_id", "registrations")


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    users = user_status_projection(read_table(spark, folder, "store_events"))
    return users.groupBy("status").agg(F.count(F.lit(1)).alias("users"))


def latest_users(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    users = user_status_projection(read_table(spark, folder, "store_events"))
    return top_k(users, [F.col("id").desc()], k).select("rank", "id", "status")


def unhandled_event_types(spark: SparkSession, folder: str) -> DataFrame:
    return unhandled_types(read_table(spark, folder, "store_events"))


def profiles(log: DataFrame) -> DataFrame:
    """(user_id, name, email, last_id) folded from registration, rename and email events."""
    # Copies carry the same id and fields, so they cannot change a last value.
    events = E.with_payload(E.unique_events(log, [E.REGISTERED, E.RENAMED, E.EMAIL_CHANGED],
                                            collapse_copies=False))
    typed = events.select(
        "id", "event_type", P.user_id_value(F.col("_p.user_id")).cast("bigint").alias("user_id"),
        P.text_value(F.col("_p.name")).alias("name"), P.text_value(F.col("_p.email")).alias("email"),
        "json_ok").where(F.col("json_ok") & F.col("user_id").isNotNull())
    sets_name = F.col("event_type").isin(E.REGISTERED, E.RENAMED) & F.col("name").isNotNull()
    sets_email = (F.col("event_type") == E.EMAIL_CHANGED) & F.col("email").isNotNull()
    return typed.groupBy("user_id").agg(
        F.max_by("name", F.when(sets_name, F.col("id"))).alias("name"),
        F.max_by("email", F.when(sets_email, F.col("id"))).alias("email"),
        F.max("id").alias("last_id"))


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiles(read_table(spark, folder, "store_events"))


def replay_sequences(log: DataFrame) -> DataFrame:
    """(user_id, event_types, ids): each user's events in increasing id order."""
    events = E.with_payload(E.unique_events(log, collapse_copies=False))
    typed = (events.select("id", "event_type",
                           P.user_id_value(F.col("_p.user_id")).cast("bigint").alias("user_id"),
                           "json_ok").where(F.col("json_ok") & F.col("user_id").isNotNull())
             .distinct())
    seq = F.array_sort(F.collect_list(F.struct("id", "event_type")))
    return (typed.groupBy("user_id").agg(seq.alias("_s"))
            .select("user_id", F.col("_s.event_type").alias("event_types"), F.col("_s.id").alias("ids")))


def replay_user_events(spark: SparkSession, folder: str) -> DataFrame:
    return replay_sequences(read_table(spark, folder, "store_events"))
