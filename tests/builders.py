"""Small made-up logs for edge-case tests (all values are invented for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from seqroll.sources.schemas import STORE_EVENTS, VIEW_EVENTS

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def views(spark, rows):
    """rows: (event_id, event_time or None, user_id or None, response_time)."""
    out = []
    for event_id, ts, user, rt in rows:
        if ts is not None and ts.tzinfo is None:
            ts = ts.replace(tzinfo=dt.timezone.utc)
        out.append((event_id, ts, user, rt))
    return spark.createDataFrame(out, VIEW_EVENTS)


def store(spark, rows):
    """rows: (id, event_type, payload, minute offset[, event uuid]); payload is a dict or raw text."""
    out = []
    for row in rows:
        ident, etype, payload, minute = row[:4]
        event_uuid = row[4] if len(row) > 4 else str(uuid.UUID(int=ident))
        data = payload if isinstance(payload, str) else json.dumps(payload)
        out.append((ident, event_uuid, etype, None, data, T0 + dt.timedelta(minutes=minute), None))
    return spark.createDataFrame(out, STORE_EVENTS)


def reg(ident, user, source="linkedin", minute=0):
    payload = {"user_id": user, "name": f"User {user}", "source": source}
    return (ident, "UserRegistered", payload, minute)


def unreg(ident, user, minute=0):
    return (ident, "UserUnregistered", {"user_id": user}, minute)
