"""Accounts folded by handlers, against a step-by-step replay; payloads in the made-up logs are invented."""

import pytest

from seqroll.operators.replay import Insert, Update
from seqroll.plans import accounts as A
from seqroll.plans import users as U
from tests import bruteforce as brute
from tests.builders import reg, store, unreg
from tests.helpers import assert_same_rows, plan_text


def replayed(rows):
    """{user: [status, name, email, last_id]} and {user: conflicting event}, event by event."""
    found, conflicts = {}, {}
    for r in brute.unique_events(rows):
        ok, obj = brute.parse(r["data"])
        user = brute.uid_value(brute.field(obj, "user_id")) if ok else None
        if user is None or user in conflicts:
            continue
        name, email = (brute.text(brute.field(obj, key)) for key in ("name", "email"))
        kind, row = r["event_type"], found.get(user)
        if kind == "UserRegistered" and row:
            conflicts[user] = r["id"]
            del found[user]
        elif kind == "UserRegistered":
            found[user] = ["registered", name, None, r["id"]]
        elif row and (kind == "UserUnregistered" or kind == "UserRenamed" and name is not None or kind == "EmailChanged" and email is not None):
            place, value = {"UserUnregistered": (0, "unregistered"), "UserRenamed": (1, name), "EmailChanged": (2, email)}[kind]
            row[place], row[3] = value, r["id"]
    return found, conflicts


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_accounts_equal_a_replay_however_runs_are_cut(spark, data_dir, table_set):
    folder = f"{data_dir}/{table_set}"
    rows = brute.load(folder, "store_events")
    expected = [(user, *row) for user, row in replayed(rows)[0].items()]
    top = max(r["id"] for r in rows)
    for cuts in ((), (top // 3, top // 3 + 1, top // 2)):
        assert_same_rows(A.fold_user_accounts(spark, folder, cuts=cuts).collect(), expected, str(cuts))
    statuses = U.user_status_backfill(spark, folder).collect()
    assert_same_rows([(r["id"], r["status"]) for r in statuses], [row[:2] for row in expected])


def test_conflicts_and_unknown_types_are_reported(spark, tmp_path):
    log = store(spark, [reg(1, 5), reg(2, 6), unreg(3, 5), reg(4, 5), unreg(5, 5), (6, "UserMerged", {"user_id": 6}, 0), unreg(7, 8)])
    st = A.account_store(spark, str(tmp_path))
    for upto in (2, 4, None):
        A.run_accounts(st, log, upto=upto)
    assert A.run_accounts(st, log) is None
    assert [(r.user_id, r.status) for r in A.accounts(st).collect()] == [(6, "registered")]
    assert [tuple(r) for r in st.read_side("conflicts", A.CONFLICTS).collect()] == [(5, 4)]
    assert [tuple(r) for r in st.read_side("unhandled", A.UNHANDLED).collect()] == [("UserMerged", 1, 6)]


def test_a_handler_of_the_users_own(spark, sf0001):
    from pyspark.sql import types as T

    def count(row, event):
        return Insert({"renames": 0}) if row is None else Update({"renames": row["renames"] + 1})

    row = T.StructType([T.StructField("renames", T.LongType())])
    found = A.fold_user_accounts(spark, sf0001, {"UserRenamed": count}, row, cuts=(200,))
    expected = {}
    for r in brute.unique_events(brute.load(sf0001, "store_events"), {"UserRenamed"}):
        ok, obj = brute.parse(r["data"])
        user = brute.uid_value(brute.field(obj, "user_id")) if ok else None
        if user is not None:
            expected[user] = (expected.get(user, (-1,))[0] + 1, r["id"])
    assert_same_rows(found.collect(), [(user, *values) for user, values in expected.items()])


def test_a_failing_handler_leaves_rows_and_cursor(spark, tmp_path):
    def broken(row, event):
        raise ValueError("no such field")

    log, st = store(spark, [reg(1, 5), unreg(2, 5)]), A.account_store(spark, str(tmp_path))
    A.run_accounts(st, log, upto=1)
    with pytest.raises(Exception, match="no such field"):
        A.run_accounts(st, log, {**A.ACCOUNT_HANDLERS, "UserUnregistered": broken})
    assert st.cursor() == 1 and [r.status for r in A.accounts(st).collect()] == ["registered"]


def test_events_are_sorted_not_collected(spark, sf0001, tmp_path):
    from seqroll.operators.replay import fold_rows
    from seqroll.plans import events as E
    from seqroll.sources.tables import read_table
    events = A.user_events(E.unique_events(read_table(spark, sf0001, "store_events")))
    plan = plan_text(fold_rows(events, A.ACCOUNT_HANDLERS, A.ACCOUNT, "user_id", "id"))
    assert "MapInArrow" in plan and "Sort" in plan and "collect_list" not in plan and "FlatMapGroups" not in plan
