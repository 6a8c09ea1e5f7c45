"""Typed events of the event store, shared by the registration and user read models.

Every read model applies the same envelope rules: rows sharing an `id` are
copies of one event, and an event whose uuid already appeared at a lower id
(a republished event) is ignored.  Payload fields are typed once, by
`seqroll.functions.payload`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqroll.functions import payload as P
from seqroll.functions.buckets import ntz_minute
from seqroll.operators.checks import ConstraintViolation
from seqroll.operators.dedupe import drop_seen_before, first_occurrences

REGISTERED = "UserRegistered"
UNREGISTERED = "UserUnregistered"
RENAMED = "UserRenamed"
EMAIL_CHANGED = "EmailChanged"

ENVELOPE = ["id", "event_id", "event_type", "data", "created_at"]


def unique_events(log: DataFrame, types: Sequence[str] | None = None,
                  columns: Sequence[str] = ENVELOPE, collapse_copies: bool = True) -> DataFrame:
    """One row per event: republished uuids dropped, optionally only `types`.

    Types match exactly (case and blanks count).  Copies of an id are
    collapsed unless `collapse_copies` is False, in which case the caller
    collapses them on narrower columns (see `registrations`, `lifecycle`).
    """
    keep = None if types is None else F.col("event_type").isin(*types)
    return first_occurrences(log, columns, seq="id", uid="event_id", keep=keep, collapse_copies=collapse_copies)


def unique_events_in_range(log: DataFrame, lo: int, hi: int, types: Sequence[str] | None = None,
                           columns: Sequence[str] = ENVELOPE, range_rows: int | None = None,
                           collapse_copies: bool = True) -> DataFrame:
    """Like unique_events, for ids lo..hi, also dropping uuids stored below `lo`."""
    ids = F.col("id")
    in_range = unique_events(log.where(ids.between(F.lit(lo), F.lit(hi))), types, columns, collapse_copies)
    return drop_seen_before(in_range, log.where(ids < F.lit(lo)), "event_id", range_rows)


def with_payload(events: DataFrame) -> DataFrame:
    """Add `_p` (parsed payload) and `json_ok`."""
    return (events.withColumn("_p", P.parse_payload("data"))
            .withColumn("json_ok", P.json_ok("data", "_p")))


def _reasons(*pairs: tuple[Column, str]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(reason)) for cond, reason in pairs]))


def registrations(events: DataFrame) -> DataFrame:
    """Registration events with (id, event_id, minute, source, user_id, created_at, reasons).

    `reasons` lists why a row is invalid ('bad_json', 'bad_user_id',
    'no_source'); it is empty for a valid row.  A missing or JSON-null
    user_id is valid and adds no user.  Copies of an event may remain:
    distinct user counts do not see them, and `quarantine_rows` drops them.
    """
    parsed = with_payload(events.where(F.col("event_type") == REGISTERED))
    uid = F.col("_p.user_id")
    src = F.col("_p.source")
    reasons = _reasons(
        (~F.col("json_ok"), "bad_json"),
        (F.col("json_ok") & (P.user_id_state(uid) == "bad"), "bad_user_id"),
        (F.col("json_ok") & P.is_absent(src), "no_source"),
    )
    return parsed.select(
        "id", "event_id",
        ntz_minute("created_at").alias("minute"),
        F.when(F.col("json_ok"), P.scalar_text(src)).alias("source"),
        F.when(F.col("json_ok"), P.user_id_value(uid)).alias("user_id"), "created_at",
        reasons.alias("reasons"))


def lifecycle(events: DataFrame) -> DataFrame:
    """Registration and unregistration events with (id, kind, user_id, reasons).

    kind is 'R' or 'U'.  Invalid: data not valid JSON; a registration
    without a user id that follows the id rule; an unregistration whose
    user_id is present but breaks the rule.  A valid unregistration may
    have no user_id, in which case it changes nothing.
    """
    parsed = with_payload(events.where(F.col("event_type").isin(REGISTERED, UNREGISTERED)))
    uid = F.col("_p.user_id")
    is_reg = F.col("event_type") == REGISTERED
    state = P.user_id_state(uid)
    reasons = _reasons(
        (~F.col("json_ok"), "bad_json"),
        (F.col("json_ok") & is_reg & (state != "ok"), "bad_user_id"),
        (F.col("json_ok") & ~is_reg & (state == "bad"), "bad_user_id"),
    )
    # Copies would count twice in the fold; collapse them on these narrow columns.
    return parsed.select(
        "id", "event_type",
        F.when(is_reg, F.lit("R")).otherwise(F.lit("U")).alias("kind"),
        F.when(F.col("json_ok"), P.user_id_value(uid)).cast("bigint").alias("user_id"),
        reasons.alias("reasons")).distinct()


def quarantine_rows(typed: DataFrame) -> DataFrame:
    """(id, reason) for every invalid row of a typed event frame, copies once."""
    return typed.select("id", F.explode("reasons").alias("reason")).distinct()


def refuse_invalid(typed: DataFrame, run: str) -> None:
    """Raise when a typed event frame has an invalid row."""
    bad = quarantine_rows(typed).take(1)
    if bad:
        raise ConstraintViolation(f"{run}: event {bad[0]['id']} is invalid ({bad[0]['reason']})")


def valid(typed: DataFrame) -> DataFrame:
    return typed.where(F.size("reasons") == 0).drop("reasons")
