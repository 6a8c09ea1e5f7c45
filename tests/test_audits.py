"""Checks and housekeeping queries against DuckDB oracle queries."""

import pytest

from seqroll.plans import audits as A
from seqroll.plans import users as U
from tests.helpers import assert_same_rows, duck, sql_text

EXACT = [
    (A.run_marks_check, "run_marks_audit"),
    (A.read_model_lag, "read_model_lag"),
    (A.validate_stored_models, "stored_model_violations"),
    (A.event_type_minute_counts, "event_type_minute_counts"),
    (A.dedupe_store_log, "first_occurrences"),
    (A.check_unique_event_ids, "repeated_event_ids"),
    (A.check_stream_links, "link_violations"),
    (A.dangling_stream_links, "dangling_stream_links"),
    (A.safe_frontier, "safe_frontier"),
    (A.log_gaps, "log_gaps"),
    (A.sequence_range_scan, "crashed_range_scan"),
    (A.compact_log, "store_log"),
    (U.unhandled_event_types, "unhandled_event_types"),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_matches_oracle(spark, data_dir, query, sql, table_set):
    folder = f"{data_dir}/{table_set}"
    assert_same_rows(query(spark, folder).collect(), duck(folder, sql_text(sql)), query.__name__)
