"""Laws: run boundaries do not change the user projection or the view rollup;
the closed-form status fold equals a step-by-step replay."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seqroll.operators import lifecycle as L
from seqroll.plans import users as U
from seqroll.plans import views as V
from tests import bruteforce as brute
from tests.builders import reg, store, unreg, views


def random_log(rng: random.Random, users: int, events: int):
    rows = []
    for ident in range(1, events + 1):
        user = rng.randrange(users)
        rows.append(reg(ident, user) if rng.random() < 0.5 else unreg(ident, user))
    return rows


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(0, 10_000), cuts=st.lists(st.integers(1, 59), max_size=3, unique=True))
def test_projection_ignores_run_boundaries(spark, tmp_path_factory, seed, cuts):
    rng = random.Random(seed)
    rows = random_log(rng, users=12, events=60)
    st_ = U.user_store(spark, str(tmp_path_factory.mktemp("users")))
    log = store(spark, rows)
    for cut in sorted(cuts):
        U.run_user_status(st_, log, upto=cut)
    U.run_user_status(st_, log)
    got = sorted(tuple(r) for r in L.public(st_.read()).collect())
    as_dicts = [{"id": r[0], "event_id": f"e{r[0]}", "event_type": r[1], "data": __import__("json").dumps(r[2]),
                 "created_at": None} for r in rows]
    assert got == brute.projection(as_dicts)


def test_fold_matches_step_by_step_on_many_users(spark):
    rng = random.Random(7)
    rows = random_log(rng, users=400, events=3000)
    got = sorted(tuple(r) for r in U.user_status_projection(store(spark, rows)).collect())
    as_dicts = [{"id": r[0], "event_id": f"e{r[0]}", "event_type": r[1], "data": __import__("json").dumps(r[2]),
                 "created_at": None} for r in rows]
    assert got == brute.projection(as_dicts)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(0, 10_000), cuts=st.lists(st.integers(1, 199), max_size=3, unique=True))
def test_view_rollup_ignores_run_boundaries(spark, tmp_path_factory, seed, cuts):
    rng = random.Random(seed)
    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, base + dt.timedelta(hours=rng.randrange(96)), rng.randrange(5), 0.1) for i in range(1, 201)]
    rows += [rows[i] for i in rng.sample(range(200), 10)]          # copies
    log = views(spark, rows)
    st_ = V.view_store(spark, str(tmp_path_factory.mktemp("views")))
    for cut in sorted(cuts):
        V.run_view_counts(st_, log, upto=cut)
    V.run_view_counts(st_, log)
    got = sorted(tuple(r) for r in st_.read().collect())
    assert got == sorted(tuple(r) for r in V.count_views(log).collect())
