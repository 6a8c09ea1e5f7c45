"""View-count rollup and the reports read from it, against DuckDB oracle queries."""

import pytest

from seqroll.plans import views as V
from tests.helpers import assert_same_rows, duck, sql_text

EXACT = [
    ("view_counts_backfill", "daily_view_counts"),
    ("view_counts_increment", "resumed_view_counts"),
    ("most_active_users", "most_active_users"),
    ("top_users_each_day", "top_users_each_day"),
    ("view_totals_by_user", "view_totals_by_user"),
    ("daily_active_users", "daily_active_users"),
    ("validate_view_events", "view_violations"),
    ("reconcile_views", "reconcile_views"),
    ("late_view_events", "late_view_events"),
]


@pytest.mark.parametrize("query,sql", EXACT)
@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_matches_oracle(spark, data_dir, query, sql, table_set):
    folder = f"{data_dir}/{table_set}"
    actual = getattr(V, query)(spark, folder).collect()
    assert_same_rows(actual, duck(folder, sql_text(sql)), query)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_approx_daily_active_users_within_five_percent(spark, data_dir, table_set):
    folder = f"{data_dir}/{table_set}"
    exact = {r[0]: r[1] for r in duck(folder, sql_text("daily_active_users"))}
    approx = {r["day"]: r["users"] for r in V.approx_daily_active_users(spark, folder).collect()}
    from tests.helpers import norm_value
    exact = {norm_value(k): v for k, v in exact.items()}
    approx = {norm_value(k): v for k, v in approx.items()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_top_viewers_within_bounds(spark, data_dir, table_set):
    folder = f"{data_dir}/{table_set}"
    exact = dict(duck(folder, """SELECT user_id, count(DISTINCT event_id) FROM view_events
                                 WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1"""))
    total = sum(exact.values())
    v10 = sorted(exact.values(), reverse=True)[9]
    rows = V.approx_top_viewers(spark, folder).collect()
    assert [r["rank"] for r in rows] == list(range(1, 11)) and len({r["user_id"] for r in rows}) == 10
    reported = {r["user_id"] for r in rows}
    assert all(exact[r["user_id"]] >= v10 - 0.001 * total for r in rows)
    assert all(abs(r["views"] - exact[r["user_id"]]) <= 0.001 * total for r in rows)
    assert all(u in reported for u, c in exact.items() if c > v10 + 0.001 * total)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_response_time_quantiles_rank_within_one_percent(spark, data_dir, table_set):
    import math
    from collections import defaultdict
    from tests.helpers import norm_value
    folder = f"{data_dir}/{table_set}"
    values = defaultdict(list)
    for day, rt in duck(folder, """
            SELECT date_trunc('day', event_time AT TIME ZONE 'UTC') AS day, response_time
            FROM (SELECT DISTINCT event_id, event_time, response_time FROM view_events)
            WHERE event_time IS NOT NULL AND response_time IS NOT NULL AND NOT isnan(response_time)
              AND response_time BETWEEN 0 AND 3600"""):
        values[norm_value(day)].append(rt)
    rows = V.response_time_quantiles(spark, folder).collect()
    assert {norm_value(r["day"]) for r in rows} == set(values)
    for r in rows:
        vs = sorted(values[norm_value(r["day"])])
        n = len(vs)
        assert r["n_valid"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (q, got)
