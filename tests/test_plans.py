"""Physical plans: filters reach the scan, columns are pruned, and the hot paths stay in the JVM."""

import re

from seqroll.plans import registrations as R
from seqroll.plans import users as U
from seqroll.plans import views as V
from seqroll.sources.logs import range_scan
from seqroll.sources.tables import read_table
from tests.helpers import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas",
                "MapInPandas", "PythonUDF")


def test_range_scan_bounds_reach_parquet(spark, sf001):
    plan = plan_text(range_scan(read_table(spark, sf001, "store_events"), 100, 200, "id"))
    assert "PushedFilters: [IsNotNull(id), GreaterThanOrEqual(id,100), LessThanOrEqual(id,200)]" in plan


def test_rollup_reads_three_columns_and_pushes_not_null(spark, sf001):
    plan = plan_text(V.count_views(read_table(spark, sf001, "view_events")))
    assert "ReadSchema: struct<event_id:bigint,event_time:timestamp,user_id:bigint>" in plan
    assert "IsNotNull(event_time)" in plan and "IsNotNull(user_id)" in plan


def test_day_filter_reaches_parquet(spark, sf001):
    views = read_table(spark, sf001, "view_events")
    plan = plan_text(V.views_on_day(views, V.latest_day(views)))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(event_time,.*LessThan\(event_time,", plan)


def test_pipelines_run_without_python(spark, sf001):
    log = read_table(spark, sf001, "store_events")
    for df in (V.count_views(read_table(spark, sf001, "view_events")), R.registration_model(log),
               U.user_status_projection(log), U.profiles(log)):
        plan = plan_text(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_registration_scan_pushes_the_type_filter(spark, sf001):
    plan = plan_text(R.registration_model(read_table(spark, sf001, "store_events")))
    assert "EqualTo(event_type,UserRegistered)" in plan


def test_top_k_keeps_k_rows_per_task(spark, sf001):
    plan = plan_text(V.approx_top_viewers(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_late_view_scan_windows_rows_per_bucket(spark, sf001):
    plan = plan_text(V.late_views(read_table(spark, sf001, "view_events")))
    windows = re.findall(r"\(\d+\) Window\nInput \[\d+\]: \[(.*?)\]\nArguments: (.*)", plan)
    row_level = [args for inputs, args in windows if "event_id" in inputs]
    assert row_level and all("windowspecdefinition(_b" in args for args in row_level)


def test_status_trail_windows_rows_per_user_and_bucket(spark, sf001):
    plan = plan_text(U.status_history(read_table(spark, sf001, "store_events")))
    windows = re.findall(r"\(\d+\) Window\nInput \[\d+\]: \[(.*?)\]\nArguments: (.*)", plan)
    row_level = [args for inputs, args in windows if "event_type" in inputs]
    assert row_level and all(re.search(r"windowspecdefinition\(user_id#\d+L?, _b", args) for args in row_level)
