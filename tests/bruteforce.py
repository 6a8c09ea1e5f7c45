"""Brute-force Python versions of the event-store rules, row by row.

They follow the rules literally (json.loads, a per-user state machine
replayed event by event) and share no code with the library, so the Spark
plans are checked against an independent implementation.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import defaultdict

import duckdb

MISSING = object()
INT32 = (-(2 ** 31), 2 ** 31 - 1)


def load(folder: str, table: str, columns: str = "*") -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT {columns} FROM read_parquet('{folder}/{table}.parquet')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def parse(data):
    """(ok, object) — json.loads keeps the last of a repeated key."""
    if data is None:
        return False, None
    try:
        return True, json.loads(data)
    except ValueError:
        return False, None


def field(obj, key):
    return obj.get(key, MISSING) if isinstance(obj, dict) else MISSING


def uid_value(v):
    if v is MISSING or v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if INT32[0] <= v <= INT32[1] else None
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        n = int(v)
        return n if n <= INT32[1] else None
    return None


def uid_state(v) -> str:
    if v is MISSING or v is None:
        return "absent"
    return "ok" if uid_value(v) is not None else "bad"


def text(v):
    return v if isinstance(v, str) else None


def unique_events(rows: list[dict], types=None) -> list[dict]:
    """Copies of an id once; an event uuid seen at a lower id is dropped."""
    by_id = {}
    for r in rows:
        by_id.setdefault(r["id"], r)
    first = {}
    for r in by_id.values():
        if r["event_id"] not in first or r["id"] < first[r["event_id"]]:
            first[r["event_id"]] = r["id"]
    out = [r for r in by_id.values() if first[r["event_id"]] == r["id"]]
    if types is not None:
        out = [r for r in out if r["event_type"] in types]
    return sorted(out, key=lambda r: r["id"])


def minute_of(ts):
    return ts.replace(second=0, microsecond=0)


def registration(r):
    """(valid, minute, source, user_id) of one registration row."""
    ok, obj = parse(r["data"])
    if not ok:
        return False, None, None, None
    uid, src = field(obj, "user_id"), field(obj, "source")
    if uid_state(uid) == "bad" or src is MISSING or src is None:
        return False, None, None, None
    source = src if isinstance(src, str) else json.dumps(src)
    return True, minute_of(r["created_at"]), source, uid_value(uid)


def registration_model(rows, run_of=lambda r: 0, stored=None):
    """{(minute, source): total} after applying runs in order on top of `stored`."""
    per_run = defaultdict(set)
    keys = set()
    for r in unique_events(rows, {"UserRegistered"}):
        valid, minute, source, uid = registration(r)
        if not valid:
            continue
        keys.add((minute, source))
        per_run[(run_of(r), minute, source)]
        if uid is not None:
            per_run[(run_of(r), minute, source)].add(uid)
    totals = dict(stored or {})
    for (run, minute, source), users in per_run.items():
        totals[(minute, source)] = totals.get((minute, source), 0) + len(users)
    return totals


def lifecycle(r):
    """(valid, kind, user_id) of one lifecycle row."""
    ok, obj = parse(r["data"])
    if not ok:
        return False, None, None
    uid = field(obj, "user_id")
    if r["event_type"] == "UserRegistered":
        return (uid_state(uid) == "ok"), "R", uid_value(uid)
    return (uid_state(uid) != "bad"), "U", uid_value(uid)


def replay(rows, prior=None, lo=None, hi=None):
    """Step-by-step handler replay: ({id: status}, {user: conflict_id}, history rows)."""
    state = dict(prior or {})
    conflicts, history, steps = {}, [], defaultdict(int)
    for r in unique_events(rows, {"UserRegistered", "UserUnregistered"}):
        if (lo is not None and r["id"] < lo) or (hi is not None and r["id"] > hi):
            continue
        valid, kind, uid = lifecycle(r)
        if not valid or uid is None:
            continue
        steps[uid] += 1
        if uid in conflicts:
            history.append((uid, r["id"], steps[uid], r["event_type"], "conflict"))
            continue
        has_row = uid in state
        if kind == "R":
            if has_row:
                conflicts[uid] = r["id"]
            else:
                state[uid] = "registered"
        elif has_row:
            state[uid] = "unregistered"
        after = "conflict" if uid in conflicts else state.get(uid)
        history.append((uid, r["id"], steps[uid], r["event_type"], after))
    return state, conflicts, history


def projection(rows, prior=None, lo=None, hi=None):
    """(id, status) rows: conflicted users keep their prior row (or none)."""
    state, conflicts, _ = replay(rows, prior, lo, hi)
    prior = prior or {}
    out = {}
    for uid, st in state.items():
        if uid in conflicts:
            if uid in prior:
                out[uid] = prior[uid]
        else:
            out[uid] = st
    for uid in conflicts:
        if uid in prior:
            out[uid] = prior[uid]
    return sorted(out.items())


def profiles(rows):
    out = {}
    for r in unique_events(rows, {"UserRegistered", "UserRenamed", "EmailChanged"}):
        ok, obj = parse(r["data"])
        uid = uid_value(field(obj, "user_id")) if ok else None
        if uid is None:
            continue
        p = out.setdefault(uid, {"name": None, "email": None, "last_id": None})
        p["last_id"] = r["id"]
        if r["event_type"] in ("UserRegistered", "UserRenamed") and text(field(obj, "name")) is not None:
            p["name"] = field(obj, "name")
        if r["event_type"] == "EmailChanged" and text(field(obj, "email")) is not None:
            p["email"] = field(obj, "email")
    return [(u, p["name"], p["email"], p["last_id"]) for u, p in out.items()]


def replay_sequences(rows):
    out = defaultdict(list)
    for r in unique_events(rows):
        ok, obj = parse(r["data"])
        uid = uid_value(field(obj, "user_id")) if ok else None
        if uid is not None:
            out[uid].append(r)
    return [(u, [r["event_type"] for r in evs], [r["id"] for r in evs]) for u, evs in out.items()]


def payload_fields(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["id"], r)
    out = []
    for r in seen.values():
        ok, obj = parse(r["data"])
        if ok:
            out.append((r["id"], r["event_type"], True, uid_value(field(obj, "user_id")),
                        text(field(obj, "source")), text(field(obj, "name"))))
        else:
            out.append((r["id"], r["event_type"], False, None, None, None))
    return out


def store_violations(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["id"], r)
    out = []
    for r in seen.values():
        for col in ("event_id", "event_type", "data", "created_at"):
            if r[col] is None:
                out.append((r["id"], f"null_{col}"))
        ok, obj = parse(r["data"])
        if r["data"] is not None and not ok:
            out.append((r["id"], "bad_json"))
        if not ok:
            continue
        uid, src = field(obj, "user_id"), field(obj, "source")
        if r["event_type"] == "UserRegistered":
            if uid_state(uid) != "ok":
                out.append((r["id"], "bad_user_id"))
            if src is MISSING or src is None:
                out.append((r["id"], "no_source"))
        elif r["event_type"] == "UserUnregistered" and uid_state(uid) == "bad":
            out.append((r["id"], "bad_user_id"))
    return out


def first_sources(rows):
    out = {}
    for r in unique_events(rows, {"UserRegistered"}):
        valid, _, source, uid = registration(r)
        if valid and uid is not None and uid not in out:
            out[uid] = source
    return out


def normalized(source: str) -> str:
    return unicodedata.normalize("NFKC", source).strip().lower()
