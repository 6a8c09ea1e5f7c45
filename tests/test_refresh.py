"""Scheduled runs and the drift check, on the given tables and on small made-up logs."""

import datetime as dt

import pytest

from seqroll.plans import refresh as X
from seqroll.plans import registrations as R
from seqroll.plans import users as U
from seqroll.plans import views as V
from seqroll.sources.schemas import REGISTRATION_ROLLUP, RUN_MARKS, SEQ_HOLDS, USER_STATES, VIEW_ROLLUP
from seqroll.sources.tables import read_table
from tests import bruteforce as brute
from tests.builders import T0, reg, store, unreg, views
from tests.helpers import assert_same_rows

NOTED = dt.datetime(2025, 3, 1)
MARCH = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def walked(ids, holds, cursor):
    """The last settled number, counting up one by one."""
    state = {}
    for h in sorted(holds, key=lambda h: h["noted_at"]):
        state[h["id"]] = h["state"]
    while cursor + 1 in ids or cursor < max(ids) and state.get(cursor + 1) == "aborted":
        cursor += 1
    return cursor


def test_refresh_stops_before_open_writers_and_a_second_run_changes_nothing(spark, sf001):
    ids = {r["id"] for r in brute.load(sf001, "store_events", "id")}
    holds, marks = brute.load(sf001, "seq_holds"), brute.load(sf001, "run_marks")
    stores = X.stored_models(spark, sf001)
    logs = [read_table(spark, sf001, name) for name in ("view_events", "store_events", "seq_holds")]
    first = {r.model: r for r in X.refresh(*stores, *logs).collect()}
    for model in ("registrations", "user_status"):
        before = max(m["hi"] for m in marks if m["pipeline"] == model and m["committed_at"])
        assert (first[model].cursor_before, first[model].cursor_after) == (before, walked(ids, holds, before))
    after = {r["event_id"] for r in brute.load(sf001, "view_events", "event_id")}
    assert first["view_counts"].cursor_after == max(after)
    assert first["view_counts"].model_total == sum(r["count"] or 0 for r in V.view_counts_increment(spark, sf001).collect())
    for r in X.refresh(*stores, *logs).collect():
        assert (r.cursor_before, *r[2:]) == (first[r.model].cursor_after, *first[r.model][2:])


def empty_stores(spark, root):
    return (V.view_store(spark, f"{root}/v"), R.registration_store(spark, f"{root}/r"), U.user_store(spark, f"{root}/u"))


def test_aborted_numbers_are_passed_and_pending_ones_are_not(spark, tmp_path):
    log = store(spark, [reg(3, 1), reg(4, 2), reg(7, 3), reg(9, 4)])
    holds = spark.createDataFrame([(5, "aborted", NOTED), (6, "pending", NOTED), (6, "aborted", NOTED + dt.timedelta(1)),
                                   (8, "pending", NOTED)], SEQ_HOLDS)
    stores = empty_stores(spark, tmp_path)
    found = {r.model: tuple(r)[1:] for r in X.refresh(*stores, views(spark, []), log, holds).collect()}
    assert found == {"view_counts": (None, None, 0, 0), "registrations": (2, 7, 1, 3), "user_status": (2, 7, 3, 3)}
    late = log.union(store(spark, [reg(8, 5)]))
    found = {r.model: tuple(r)[1:] for r in X.refresh(*stores, views(spark, []), late, holds).collect()}
    assert found["user_status"] == (7, 9, 5, 5)


def test_a_failing_model_leaves_the_others_running(spark, tmp_path):
    log = store(spark, [reg(1, 1), (2, "UserRegistered", {"user_id": 2}, 0)])     # no source
    stores = empty_stores(spark, tmp_path)
    holds = spark.createDataFrame([], SEQ_HOLDS)
    found = {r.model: tuple(r)[1:] for r in X.refresh(*stores, views(spark, [(1, T0, 1, 0.1)]), log, holds, on_invalid="fail").collect()}
    assert found == {"view_counts": (0, 1, 1, 1), "registrations": (0, 0, 0, 0), "user_status": (0, 2, 2, 2)}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_drift_equals_a_comparison_row_by_row(spark, data_dir, table_set):
    folder = f"{data_dir}/{table_set}"
    marks = [m for m in brute.load(folder, "run_marks") if m["committed_at"]]

    def range_of(pipeline, number):
        return next((m["lo"] for m in marks if m["pipeline"] == pipeline and m["lo"] <= number <= m["hi"]), None)

    events = brute.load(folder, "store_events")
    counts, seen = {}, set()
    for r in brute.load(folder, "view_events"):
        if r["event_time"] and r["user_id"] is not None and r["event_id"] not in seen and range_of("view_counts", r["event_id"]) is not None:
            seen.add(r["event_id"])
            key = (r["event_time"].replace(hour=0, minute=0, second=0, microsecond=0, tzinfo=None), r["user_id"], None)
            counts[key] = counts.get(key, 0) + 1
    regs = [r for r in events if range_of("registrations", r["id"]) is not None]
    totals = {(m, None, s): t for (m, s), t in brute.registration_model(regs, lambda r: range_of("registrations", r["id"])).items()}
    lifecycle = [r for r in events if range_of("user_status", r["id"]) is not None]
    conflicts = brute.replay(lifecycle)[1]
    states = {(None, user, None): status for user, status in brute.projection(lifecycle)}
    stored = {
        "view_counts": {(r["day"].replace(tzinfo=None), r["user_id"], None): r["count"] for r in brute.load(folder, "view_rollup")},
        "registrations": {(r["minute"], None, r["source"]): r["total"] for r in brute.load(folder, "registration_rollup")},
        "user_status": {(None, r["id"], None): r["status"] for r in brute.load(folder, "user_states") if r["id"] not in conflicts}}
    expected = []
    for model, wanted in (("view_counts", counts), ("registrations", totals), ("user_status", states)):
        have = stored[model]
        for key in have.keys() | wanted.keys():
            problem = "missing" if key not in have else "extra" if key not in wanted else "different" if have[key] != wanted[key] else None
            if problem:
                expected.append((model, *key, problem, *(None if x.get(key) is None else str(x[key]) for x in (have, wanted))))
    assert_same_rows(X.read_model_drift(spark, folder).collect(), expected)


def test_planted_differences_are_found(spark):
    view_log = views(spark, [(1, MARCH, 1, 0.1), (2, MARCH, 1, 0.1), (3, MARCH, 2, 0.1), (4, MARCH, 3, 0.1)])
    store_log = store(spark, [reg(1, 1), reg(2, 2), unreg(3, 2), reg(4, 9), reg(5, 9)])
    marks = spark.createDataFrame([(p, 1, 1, 2, NOTED) for p in ("view_counts", "registrations", "user_status")]
                                  + [("view_counts", 2, 3, 3, NOTED), ("user_status", 2, 3, 5, NOTED), ("view_counts", 3, 4, 9, None)], RUN_MARKS)
    found = X.model_drift(view_log, store_log, marks, spark.createDataFrame([(MARCH, 1, None), (MARCH, 3, 1)], VIEW_ROLLUP),
                          spark.createDataFrame([(T0, "linkedin", 2)], REGISTRATION_ROLLUP),
                          spark.createDataFrame([(1, "unregistered"), (2, "unregistered"), (9, "registered")], USER_STATES))
    day = MARCH.replace(tzinfo=None)
    assert_same_rows(found.collect(), [
        ("view_counts", day, 1, None, "different", None, "2"), ("view_counts", day, 2, None, "missing", None, "1"),
        ("view_counts", day, 3, None, "extra", "1", None), ("user_status", None, 1, None, "different", "unregistered", "registered")])
