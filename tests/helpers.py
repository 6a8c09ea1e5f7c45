"""Shared test helpers: DuckDB oracle queries and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from importlib import resources

import duckdb

TABLES = ["view_events", "store_events", "stream_links", "seq_holds", "view_rollup",
          "registration_rollup", "user_states", "run_marks"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def sql_text(name: str) -> str:
    return resources.files("seqroll.plans").joinpath("sql", f"{name}.sql").read_text()


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in (r if isinstance(r, tuple) else tuple(r))) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, repr(x)) for x in t))


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, e = norm_rows(actual), norm_rows(expected)
    if a != e:
        sa, se = set(a), set(e)
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(e)} expected; "
            f"unexpected {sorted(sa - se, key=repr)[:5]}; missing {sorted(se - sa, key=repr)[:5]}")


def plan_text(df) -> str:
    """The formatted physical plan, as `explain` prints it."""
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
