"""Edge cases of the three pipelines on small made-up logs, run through the run store."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from seqroll.operators import lifecycle as L
from seqroll.operators.sequence import bucket_width
from seqroll.plans import audits as A
from seqroll.plans import registrations as R
from seqroll.plans import users as U
from seqroll.plans import views as V
from seqroll.sources.schemas import SEQ_HOLDS, STREAM_LINKS, VIEW_ROLLUP
from tests.builders import reg, store, unreg, views

JAN1 = dt.datetime(2025, 1, 1, 10, 0, tzinfo=dt.timezone.utc)
JAN2 = dt.datetime(2025, 1, 2, 10, 0, tzinfo=dt.timezone.utc)


def model(store_):
    return sorted(tuple(r) for r in store_.read().collect())


# ---------------------------------------------------------------- views


def test_views_two_runs_add_up(spark, tmp_path):
    log = views(spark, [(1, JAN1, 5, 0.1), (2, JAN1, 5, 0.1), (3, JAN1, 5, 0.1)])
    st = V.view_store(spark, str(tmp_path))
    V.run_view_counts(st, log, upto=2)
    V.run_view_counts(st, log)
    assert [r[2] for r in model(st)] == [3]
    assert st.cursor() == 3


def test_views_empty_run_changes_nothing(spark, tmp_path):
    log = views(spark, [(1, JAN1, 5, 0.1)])
    st = V.view_store(spark, str(tmp_path))
    V.run_view_counts(st, log)
    before = (model(st), st.marks().count())
    assert V.run_view_counts(st, log).run is None
    assert (model(st), st.marks().count()) == before


def test_views_first_id_zero_is_counted(spark, tmp_path):
    st = V.view_store(spark, str(tmp_path))
    V.run_view_counts(st, views(spark, [(0, JAN1, 5, 0.1), (1, JAN1, 6, 0.1)]))
    assert sum(r[2] for r in model(st)) == 2


def test_views_count_once_after_a_failed_run(spark, tmp_path):
    log = views(spark, [(1, JAN1, 5, 0.1), (2, JAN1, 5, 0.1)])
    st = V.view_store(spark, str(tmp_path))
    V.run_view_counts(st, log, upto=1)
    # A second attempt writes its side output but dies with its rows.
    with pytest.raises(Exception, match="lost"):
        V.run_view_counts(st, log.withColumn("event_id", F.when(F.col("event_time").isNotNull() & (F.col("event_id") == 2) & (
            F.col("response_time") > 0), F.raise_error(F.lit("lost")).cast("long")).otherwise(F.col("event_id"))))
    assert model(st)[0][2] == 1
    V.run_view_counts(st, log)
    assert model(st)[0][2] == 2


def test_views_late_row_updates_old_day(spark, tmp_path):
    log = views(spark, [(1, JAN2, 5, 0.1), (2, JAN1, 5, 0.1)])
    st = V.view_store(spark, str(tmp_path))
    V.run_view_counts(st, log, upto=1)
    V.run_view_counts(st, log)
    assert [r[2] for r in model(st)] == [1, 1]


def test_views_stored_null_count_stays_null(spark, tmp_path):
    day = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    stored = spark.createDataFrame([(day, 5, None), (day, 6, 4)], VIEW_ROLLUP)
    st = V.view_store(spark, str(tmp_path / "store"))
    st.commit(stored, None, 10, full=True)
    V.run_view_counts(st, views(spark, [(11, JAN1, 5, 0.1), (12, JAN1, 5, 0.1), (13, JAN1, 6, 0.1)]))
    assert {r[1]: r[2] for r in model(st)} == {5: None, 6: 5}


def test_views_copies_count_once(spark, tmp_path):
    log = views(spark, [(1, JAN1, 5, 0.1), (1, JAN1, 5, 0.1), (2, JAN1, 5, 0.1)])
    st = V.view_store(spark, str(tmp_path))
    V.run_view_counts(st, log)
    assert model(st)[0][2] == 2


# ---------------------------------------------------------------- registrations


def reg_model(spark, tmp_path, rows, cuts=()):
    st = R.registration_store(spark, str(tmp_path))
    log = store(spark, rows)
    for cut in cuts:
        R.run_registrations(st, log, upto=cut)
    R.run_registrations(st, log)
    return st, [(s, t) for _, s, t in model(st)]


def test_distinct_within_run_additive_across(spark, tmp_path):
    _, one = reg_model(spark, tmp_path / "a", [reg(1, 7), reg(2, 7)])
    _, two = reg_model(spark, tmp_path / "b", [reg(1, 7), reg(2, 7)], cuts=[1])
    assert one == [("linkedin", 1)] and two == [("linkedin", 2)]


def test_registration_payload_rules(spark, tmp_path):
    rows = [
        (1, "UserRegistered", {"name": "no id", "source": "bsky"}, 0),        # group exists, total 0
        (2, "UserRegistered", {"user_id": 3, "name": "x"}, 0),                # no source: quarantined
        (3, "UserRegistered", {"user_id": "7", "source": "facebook"}, 0),     # digit string counts
        (4, "UserRegistered", {"user_id": 1.5, "source": "facebook"}, 0),
        (5, "UserRegistered", {"user_id": True, "source": "facebook"}, 0),
        (6, "UserRegistered", {"user_id": "x", "source": "facebook"}, 0),
        (7, "UserRegistered", '{"user_id": 8, "source": "facebook"', 0),      # truncated JSON
        (8, "UserRenamed", {"user_id": "x"}, 0),                              # other types never checked
        (9, "UserRegistered", '{"user_id": 1, "user_id": 9, "source": "facebook"}', 0),
    ]
    st, got = reg_model(spark, tmp_path, rows)
    assert got == [("bsky", 0), ("facebook", 2)]
    bad = sorted(tuple(r) for r in st.read_side("quarantine", R.QUARANTINE).collect())
    assert bad == [(2, "no_source"), (4, "bad_user_id"), (5, "bad_user_id"), (6, "bad_user_id"), (7, "bad_json")]


def test_republished_event_is_ignored_across_runs(spark, tmp_path):
    first = reg(1, 7)
    republished = (2, "UserRegistered", {"user_id": 8, "source": "linkedin"}, 0, str(uuid.UUID(int=1)))
    _, got = reg_model(spark, tmp_path, [first, republished], cuts=[1])
    assert got == [("linkedin", 1)]


def test_empty_registration_model_totals_zero(spark, tmp_path):
    st = R.registration_store(spark, str(tmp_path))
    assert st.read().agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0] == 0


# ---------------------------------------------------------------- user status


def statuses(spark, tmp_path, rows, cuts=()):
    st = U.user_store(spark, str(tmp_path))
    log = store(spark, rows)
    for cut in cuts:
        U.run_user_status(st, log, upto=cut)
    U.run_user_status(st, log)
    return st, {r[0]: r[1] for r in L.public(st.read()).collect()}


@pytest.mark.parametrize("rows,cuts,expected", [
    ([reg(1, 7), unreg(2, 7)], [], "unregistered"),
    ([reg(1, 7), unreg(2, 7)], [1], "unregistered"),
    ([reg(1, 7), unreg(2, 7), unreg(3, 7)], [], "unregistered"),
    ([unreg(1, 7)], [], None),
    ([unreg(1, 7), reg(2, 7)], [], "registered"),
    ([unreg(1, 7), reg(2, 7)], [1], "registered"),
    ([reg(1, 7), reg(2, 7)], [], None),
    ([reg(1, 7), reg(2, 7)], [1], None),
    ([reg(1, 7), unreg(2, 7), reg(3, 7)], [], None),
    ([reg(1, 7), unreg(2, 7), reg(3, 7)], [2], None),
])
def test_status_rules(spark, tmp_path, rows, cuts, expected):
    st, got = statuses(spark, tmp_path, rows, cuts)
    assert got.get(7) == expected
    if expected is None and sum(1 for r in rows if r[1] == "UserRegistered") >= 2:
        conflicts = st.read_side("conflicts", U.CONFLICTS).collect()
        assert [r["user_id"] for r in conflicts] == [7]


def test_status_invalid_and_unknown_events(spark, tmp_path):
    rows = [(1, "UserRegistered", {"name": "no id"}, 0), reg(2, 7), (3, "UserUnregistered", {}, 0),
            (4, "UserDeleted", {"user_id": 7}, 0)]
    st, got = statuses(spark, tmp_path, rows)
    assert got == {7: "registered"}
    bad = [tuple(r) for r in st.read_side("quarantine", R.QUARANTINE).collect()]
    assert bad == [(1, "bad_user_id")]
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("event_type", T.StringType()), T.StructField("events", T.LongType()),
                           T.StructField("first_id", T.LongType())])
    assert [tuple(r) for r in st.read_side("unhandled", schema).collect()] == [("UserDeleted", 1, 4)]


# ---------------------------------------------------------------- frontier and links


def test_frontier_waits_for_pending_then_moves(spark):
    log = store(spark, [reg(i, i) for i in (1, 2, 4, 5)])
    noted = dt.datetime(2025, 3, 1)
    pending = spark.createDataFrame([(3, "pending", noted)], SEQ_HOLDS)
    assert tuple(A.frontier(log, pending).first()) == (2, 3, "pending")
    aborted = spark.createDataFrame([(3, "pending", noted), (3, "aborted", noted + dt.timedelta(1))], SEQ_HOLDS)
    assert tuple(A.frontier(log, aborted).first()) == (5, None, None)
    assert tuple(A.frontier(store(spark, [reg(i, i) for i in (1, 2, 4, 5)] + [reg(3, 3)]), pending).first()) \
        == (5, None, None)


def test_gaps_with_notes(spark):
    log = store(spark, [reg(i, i) for i in (1, 2, 5, 6, 9, 11)])
    noted = dt.datetime(2025, 3, 1)
    holds = spark.createDataFrame([(3, "aborted", noted), (4, "aborted", noted), (7, "pending", noted),
                                   (10, "pending", noted), (10, "aborted", noted + dt.timedelta(1))], SEQ_HOLDS)
    got = sorted(tuple(r) for r in A.gaps(log, holds).collect())
    assert got == [(3, 4, 2, "aborted"), (7, 8, 2, "mixed"), (10, 10, 1, "aborted")]


def test_null_positions_never_collide(spark):
    t = dt.datetime(2025, 3, 1)
    links = spark.createDataFrame([(1, "s", None, "a", t), (2, "s", None, "b", t), (3, "s", 0, "c", t),
                                   (4, "s", 0, "d", t), (5, "s", 1, "a", t)], STREAM_LINKS)
    got = sorted(tuple(r) for r in A.link_violations(links).collect())
    assert got == [("s", "event", "a", 2, 1), ("s", "position", "0", 2, 3)]


def test_compaction_keeps_model_and_cursor(spark, tmp_path):
    log = views(spark, [(i, JAN1 if i % 2 else JAN2, i % 3, 0.1) for i in range(1, 13)])
    st = V.view_store(spark, str(tmp_path))
    for cut in (3, 6, 9):
        V.run_view_counts(st, log, upto=cut)
    before, cursor = model(st), st.cursor()
    assert len(st.state().live_runs) == 3
    st.compact()
    assert st.state().live_runs == (st.state().run,)
    assert model(st) == before and st.cursor() == cursor
    V.run_view_counts(st, log)
    assert model(st) == sorted(tuple(r) for r in V.count_views(log).collect())


def test_side_outputs_restart_after_a_drop(spark, tmp_path):
    st, _ = reg_model(spark, tmp_path, [(1, "UserRegistered", {"user_id": 1}, 0)])
    assert [tuple(r) for r in st.read_side("quarantine", R.QUARANTINE).collect()] == [(1, "no_source")]
    R.rebuild(st, store(spark, [reg(1, 7)]))
    assert st.read_side("quarantine", R.QUARANTINE).collect() == []
    assert [(s, t) for _, s, t in model(st)] == [("linkedin", 1)]


def test_runs_stop_at_the_safe_frontier(spark, tmp_path):
    noted = dt.datetime(2025, 3, 1)
    visible = store(spark, [reg(1, 1), reg(2, 2), reg(4, 4)])
    held = spark.createDataFrame([(3, "pending", noted)], SEQ_HOLDS)
    st = R.registration_store(spark, str(tmp_path))
    R.run_registrations(st, visible, upto=A.safe_upto(visible, held))
    assert st.cursor() == 2
    # The slow writer commits id 3; the next run picks it up with id 4.
    everything = store(spark, [reg(1, 1), reg(2, 2), reg(3, 3), reg(4, 4)])
    R.run_registrations(st, everything, upto=A.safe_upto(everything, held))
    assert st.cursor() == 4 and sum(r[2] for r in model(st)) == 4


def test_frontier_of_an_empty_log_is_one_row(spark):
    holds = spark.createDataFrame([], SEQ_HOLDS)
    log = store(spark, [reg(1, 1)]).where("id < 0")
    assert [tuple(r) for r in A.frontier(log, holds).collect()] == [(None, None, None)]
    assert A.safe_upto(log, holds) is None


def test_late_views_with_a_stray_event_id(spark):
    log = views(spark, [(1, JAN2, 1, 0.1), (2, JAN1, 2, 0.1), (2 ** 62, JAN1, 3, 0.1)])
    assert sorted(r["event_id"] for r in V.late_views(log).collect()) == [2, 2 ** 62]


def test_a_stray_number_leaves_the_other_buckets_apart(spark):
    ids = spark.range(1000).union(spark.createDataFrame([(2 ** 62,)], "id long"))
    assert bucket_width(ids, "id", rows_per_bucket=100)[1] < 200


def test_gaps_between_large_ids_are_exact(spark):
    top = 1 << 60
    log = store(spark, [(top + 1, "UserRenamed", {}, 0, "a"), (top + 5, "UserRenamed", {}, 0, "b")])
    holds = spark.createDataFrame([(top + 3, "pending", dt.datetime(2025, 3, 1))], SEQ_HOLDS)
    assert [tuple(r) for r in A.gaps(log, holds).collect()] == [(top + 2, top + 4, 3, "mixed")]
