"""Activity reports, SQL rollups and erasure, against plain versions; payloads in the made-up logs are invented."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seqroll.functions.payload import without_fields
from seqroll.plans import activity, erasure
from seqroll.plans import incremental as I
from seqroll.plans import registrations as R
from seqroll.plans import users as U
from seqroll.sources.schemas import STREAM_LINKS
from seqroll.sources.tables import read_table
from tests import bruteforce as brute
from tests.builders import reg, store, unreg, views
from tests.helpers import assert_same_rows, plan_text

UTC = dt.timezone.utc
WEEK = dt.timedelta(days=7)


def distinct_views(folder):
    return list({r["event_id"]: r for r in brute.load(folder, "view_events")}.values())


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_views_by_status(spark, folder):
    status = dict(brute.projection(brute.load(folder, "store_events")))
    seen = defaultdict(list)
    for r in distinct_views(folder):
        if r["event_time"] and r["user_id"] is not None:
            day = r["event_time"].replace(hour=0, minute=0, second=0, microsecond=0)
            seen[day, status.get(r["user_id"], "unknown")].append(r["user_id"])
    expected = [(*key, len(users), len(set(users))) for key, users in seen.items()]
    assert_same_rows(activity.views_by_status(spark, folder).collect(), [(d.replace(tzinfo=None), *x) for d, *x in expected])


def test_retention_by_source(spark, folder):
    first = {}
    for r in brute.unique_events(brute.load(folder, "store_events"), {"UserRegistered"}):
        valid, _, source, user = brute.registration(r)
        if valid and user is not None:
            first.setdefault(user, (source, r["created_at"].replace(tzinfo=UTC)))
    seen = [(r["user_id"], r["event_time"]) for r in distinct_views(folder) if r["event_time"] and r["user_id"] is not None]
    latest = max(at for _, at in seen)
    eligible, active = defaultdict(int), defaultdict(set)
    for source, start in first.values():
        for week in range(max(0, (latest - start) // WEEK)):
            eligible[source, week] += 1
    for user, at in seen:
        if user in first and at >= first[user][1]:
            source, start = first[user]
            active[source, (at - start) // WEEK].add(user)
            if (at - start) // WEEK >= (latest - start) // WEEK:
                active[source, (at - start) // WEEK].discard(user)
    found = activity.retention_by_source(spark, folder).collect()
    assert_same_rows(found, [(*key, n, len(active[key])) for key, n in eligible.items()])


def test_hourly_response_times_for_any_ranges(spark, folder):
    expected = defaultdict(lambda: [0, 0, 0.0])
    rows = distinct_views(folder)
    for r in rows:
        if r["event_time"]:
            hour = expected[r["event_time"].replace(minute=0, second=0, microsecond=0, tzinfo=None)]
            hour[0] += 1
            if r["response_time"] is not None and 0 <= r["response_time"] <= 3600:
                hour[1] += 1
                hour[2] += r["response_time"]
    top = max(r["event_id"] for r in rows)
    for cuts in ((), (1, top // 2, top // 2 + 3)):
        found = [(r[0], r[1], r[2], round(r[3], 6)) for r in I.custom_range_rollup(spark, folder, cuts=cuts).collect()]
        assert_same_rows(found, [(h, n, timed, round(s, 6)) for h, (n, timed, s) in expected.items()], str(cuts))


def test_null_keys_are_set_aside_and_a_failing_query_changes_nothing(spark, tmp_path):
    log = views(spark, [(1, None, 7, 0.1), (2, dt.datetime(2025, 3, 1), 7, 0.1), (2, dt.datetime(2025, 3, 1), 7, 0.1),
                        (3, dt.datetime(2025, 3, 1), None, 0.1)])
    job = I.RangeRollup("by_user", "event_id", "SELECT user_id, count(*) AS n, sum(1 / (5 - event_id)) AS s FROM {source} GROUP BY 1", ["user_id"])
    st = job.store(log, str(tmp_path))
    I.run_rollup(job, st, log)
    assert [(r.user_id, r.n) for r in st.read().collect()] == [(7, 2)]
    assert [r.n for r in st.read_side("null_keys", st.schema).collect()] == [1]
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        I.run_rollup(job, st, log.union(views(spark, [(5, dt.datetime(2025, 3, 1), 7, 0.1)])))
    assert st.cursor() == 3 and [r.n for r in st.read().collect()] == [2]


def test_the_range_reaches_the_scan(spark, sf0001):
    job = I.RangeRollup("hours", "event_id", I.HOURLY_RESPONSE_TIMES, ["hour"])
    plan = plan_text(job.delta(read_table(spark, sf0001, "view_events"), 10, 20))
    assert "GreaterThanOrEqual(event_id,10)" in plan and "LessThanOrEqual(event_id,20)" in plan


def test_fields_are_removed_from_json(spark):
    texts = ['{"user_id": 5, "name":"a\\"b", "x":[1, {"name": 2}], "n": null, "d": 1.50, "user_id": "7"}', '{"k": "<\\u00e9>\\n", "email": null}',
             '{"a b\\t": true, "name": 1, "name": 2}', '{}', '{"name": "x"}']
    broken = ['{"a": 1', '[1]', '7', '{"a": 1} x', '', None]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts + broken], "data string").select(without_fields("data", ["name", "email"])).collect()]
    for text, result in zip(texts, found, strict=False):
        assert json.loads(result) == {k: v for k, v in json.loads(text).items() if k not in ("name", "email")}
    assert found[len(texts):] == ["{}"] * len(broken)


def test_erasure_keeps_every_event_and_both_models(spark, folder):
    old = read_table(spark, folder, "store_events")
    new = erasure.erase_unregistered_users(spark, folder).persist()
    for model in (R.registration_model, U.user_status_projection):
        assert_same_rows(model(new).collect(), model(old).collect(), model.__name__)
    rows = brute.load(folder, "store_events")
    gone = {user for user, status in brute.projection(rows) if status == "unregistered"}
    linked = {r["event_id"] for r in brute.load(folder, "stream_links") if r["stream"] in {f"User${user}" for user in gone}}
    expected = []
    for r in rows:
        ok, obj = brute.parse(r["data"])
        if r["event_id"] in linked or ok and brute.uid_value(brute.field(obj, "user_id")) in gone:
            obj = {k: v for k, v in obj.items() if k not in ("name", "email")} if isinstance(obj, dict) else {}
            r = r | {"metadata": None, "data": json.dumps(obj, sort_keys=True)}
        expected.append((r["id"], r["event_id"], r["metadata"], r["data"], r["created_at"]))
    erased = {e[:2] for e in expected if e[2] is None}
    found = [(r.id, r.event_id, r.metadata, json.dumps(json.loads(r.data), sort_keys=True)
              if (r.id, r.event_id) in erased and brute.parse(r.data)[0] else r.data, r.created_at) for r in new.collect()]
    expected = [e[:3] + (json.dumps(json.loads(e[3]), sort_keys=True) if e[2] is None and brute.parse(e[3])[0] else e[3],) + e[4:] for e in expected]
    assert_same_rows(found, expected)
    new.unpersist()


def test_a_second_erasure_changes_nothing(spark):
    log = store(spark, [reg(1, 5), unreg(2, 5), reg(3, 6), (4, "UserRenamed", {"name": "made up"}, 0)])
    links = spark.createDataFrame([(1, "User$5", 0, log.where("id = 4").first()["event_id"], dt.datetime(2025, 3, 1))], STREAM_LINKS)
    users = spark.createDataFrame([(5,)], "user_id long")
    once = erasure.erase_users(log, links, users)
    assert {r.id: "made up" in r.data or "User 5" in r.data for r in once.collect()} == dict.fromkeys((1, 2, 3, 4), False)
    assert_same_rows(erasure.erase_users(once, links, users).collect(), once.collect())
    assert once.where(F.col("id") == 3).first()["data"] == log.where("id = 3").first()["data"]
