"""Churn scores: exact features and outcomes, no look ahead, and better than chance in the week that follows."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seqroll.functions.buckets import ntz_literal
from seqroll.plans import risk
from seqroll.sources.tables import read_table
from tests import bruteforce as brute
from tests.builders import T0, reg, store, unreg, views

DAY = dt.timedelta(days=1)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_features_outcomes_and_quality(spark, folder):
    rows = risk.unregister_risk_scores(spark, folder).collect()
    log = brute.load(folder, "store_events")
    newest = max(r["created_at"] for r in log)
    as_of = (newest - 7 * DAY).replace(hour=0, minute=0, second=0, microsecond=0)
    registered = {u for u, status in brute.projection([r for r in log if r["created_at"] < as_of]) if status == "registered"}
    assert {r["user_id"] for r in rows} == registered and len(rows) == len(registered)

    seen = defaultdict(set)
    for r in brute.load(folder, "view_events"):
        if r["event_time"] and as_of - 7 * DAY <= r["event_time"].astimezone(dt.timezone.utc).replace(tzinfo=None) < as_of:
            seen[r["user_id"]].add(r["event_id"])
    assert all(r["views_7d"] == len(seen[r["user_id"]]) for r in rows)

    leavers, stayers = ([r["score"] for r in rows if r["left_7d"] is left] for left in (True, False))
    assert len(leavers) >= 50
    wins = sum((a > b) + (a == b) / 2 for a in leavers for b in stayers) / len(leavers) / len(stayers)
    assert wins >= 0.75, wins
    assert abs(sum(leavers + stayers) / len(rows) - len(leavers) / len(rows)) < 0.04


def test_later_rows_change_nothing(spark, sf0001):
    log, seen = read_table(spark, sf0001, "store_events"), read_table(spark, sf0001, "view_events")
    as_of = dt.datetime(2025, 3, 20)
    columns = ["user_id", "days_registered", "source", "views_7d", "score"]
    whole = risk.scores_and_outcomes(log, seen, as_of).select(columns)
    earlier = risk.scores_and_outcomes(log.where(F.col("created_at") < ntz_literal(as_of)),
                                       seen.where("event_time < timestamp'2025-03-20 00:00:00 UTC'"), as_of).select(columns)
    assert whole.count() and {r[:4] for r in whole.collect()} == {r[:4] for r in earlier.collect()}
    score = dict(earlier.select("user_id", "score").collect())
    assert all(r["score"] == pytest.approx(score[r["user_id"]], abs=1e-6) for r in whole.collect())


def test_small_logs(spark):
    day = 24 * 60
    log = store(spark, [reg(1, 1), reg(2, 2, source=None), reg(3, 3), reg(4, 3, minute=5), reg(5, 4), unreg(6, 4, 9), unreg(7, 2, 3 * day),
                        reg(8, 5, minute=20 * day)])
    no_views = views(spark, [])
    as_of = T0 + 2 * DAY - dt.timedelta(hours=12)       # a midnight; nobody was there a week before
    rows = sorted(tuple(r) for r in risk.scores_and_outcomes(log, no_views, as_of).collect())
    assert rows == [(1, 1, "linkedin", 0, False, 0.5), (2, 1, None, 0, True, 0.5)]
    # A week later there is one week to learn from, or with the other user gone only a single outcome.
    assert all(0 <= r["score"] <= 1 for r in risk.scores_and_outcomes(log, no_views, as_of + 7 * DAY).collect())
    stayed = risk.scores_and_outcomes(log.where("id in (1, 8)"), no_views, as_of + 7 * DAY).collect()
    assert [r["user_id"] for r in stayed] == [1] and stayed[0]["score"] < 0.5
    assert not risk.scores_and_outcomes(log.where("false"), no_views).count()


def test_scores_at_the_end_of_the_log(spark, sf0001):
    rows = risk.unregister_risk(spark, sf0001).collect()
    registered = {u for u, status in brute.projection(brute.load(sf0001, "store_events")) if status == "registered"}
    assert {r["user_id"] for r in rows} == registered and all(0 <= r["score"] <= 1 for r in rows)
