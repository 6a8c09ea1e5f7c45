"""The rollup of view counts declared with SQL, and the column fold against the status fold."""

import random

from pyspark.sql import functions as F

from seqroll.operators import lifecycle as L
from seqroll.operators.replay import fold_with_columns
from seqroll.plans import users as U
from seqroll.plans import views as V
from seqroll.plans.events import valid
from seqroll.plans.incremental import RangeRollup, run_rollup
from seqroll.sources.tables import read_table
from tests.builders import reg, store, unreg
from tests.helpers import assert_same_rows

VIEW_COUNTS_SQL = """
SELECT timestamp_seconds(floor(unix_seconds(event_time) / 86400) * 86400) AS day, user_id,
       count(DISTINCT event_id) AS count
FROM {source}
WHERE event_id BETWEEN :lo AND :hi
GROUP BY 1, 2
"""


def test_sql_job_over_several_runs_equals_rollup(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "view_events")
    job = RangeRollup("views", "event_id", VIEW_COUNTS_SQL, ["day", "user_id"])
    st = job.store(log, str(tmp_path))
    top = log.agg(F.max("event_id")).first()[0]
    for cut in (top // 3, 2 * top // 3, None):
        run_rollup(job, st, log, upto=cut)
    assert run_rollup(job, st, log) is None
    assert_same_rows(st.read().collect(), V.count_views(log).collect(), "sql job")


def status_step(acc, e):
    return (F.when(acc == "conflict", acc)
            .when(e["kind"] == "R", F.when(acc == "none", F.lit("registered")).otherwise(F.lit("conflict")))
            .otherwise(F.when(acc == "none", acc).otherwise(F.lit("unregistered"))))


def test_the_column_fold_equals_the_closed_form(spark):
    rng = random.Random(11)
    rows = [reg(i, rng.randrange(60)) if rng.random() < 0.5 else unreg(i, rng.randrange(60)) for i in range(1, 400)]
    events = valid(U.lifecycle_events(store(spark, rows))).select("id", "kind", "user_id")
    expected = [tuple(r) for r in L.public(L.fold(events)).collect()]

    by_columns = fold_with_columns(events, "user_id", "id", ["kind"], F.lit("none"), status_step)
    got = by_columns.where(F.col("state").isin("registered", "unregistered")).collect()
    assert_same_rows(got, expected, "column fold")
