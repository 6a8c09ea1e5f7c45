"""Declared schemas of the logs, the stored read models and the run markers.

Parquet keeps no NOT NULL or key constraints, so these are read-time schemas;
`seqroll.operators.checks` enforces the keys and required columns.
"""

from pyspark.sql import types as T

VIEW_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),        # sequence, assigned on insert
    T.StructField("event_time", T.TimestampType()),  # UTC instant of the view
    T.StructField("user_id", T.LongType()),
    T.StructField("response_time", T.DoubleType()),
])

STORE_EVENTS = T.StructType([
    T.StructField("id", T.LongType()),               # sequence and primary key
    T.StructField("event_id", T.StringType()),       # uuid, unique
    T.StructField("event_type", T.StringType()),
    T.StructField("metadata", T.StringType()),       # JSON text
    T.StructField("data", T.StringType()),           # JSON payload text
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("valid_at", T.TimestampNTZType()),
])

STREAM_LINKS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("stream", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

SEQ_HOLDS = T.StructType([
    T.StructField("id", T.LongType()),               # reserved sequence number
    T.StructField("state", T.StringType()),          # 'pending' or 'aborted'
    T.StructField("noted_at", T.TimestampNTZType()),
])

VIEW_ROLLUP = T.StructType([
    T.StructField("day", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("count", T.LongType()),
])

REGISTRATION_ROLLUP = T.StructType([
    T.StructField("minute", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("total", T.IntegerType()),
])

USER_STATES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("status", T.StringType()),
])

RUN_MARKS = T.StructType([
    T.StructField("pipeline", T.StringType()),
    T.StructField("run", T.LongType()),
    T.StructField("lo", T.LongType()),
    T.StructField("hi", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])

TABLES = {
    "view_events": VIEW_EVENTS,
    "store_events": STORE_EVENTS,
    "stream_links": STREAM_LINKS,
    "seq_holds": SEQ_HOLDS,
    "view_rollup": VIEW_ROLLUP,
    "registration_rollup": REGISTRATION_ROLLUP,
    "user_states": USER_STATES,
    "run_marks": RUN_MARKS,
}

# Keys and required columns of each table, as its DDL declares them.
KEYS = {
    "view_events": {"sequence": "event_id", "not_null": ["event_id"]},
    "store_events": {"sequence": "id", "not_null": ["id", "event_id", "event_type", "data", "created_at"],
                     "unique": [["id"], ["event_id"]]},
    "stream_links": {"not_null": ["id", "stream", "event_id", "created_at"],
                     "unique": [["id"], ["stream", "event_id"], ["stream", "position"]]},
    "view_rollup": {"not_null": ["day", "user_id"], "unique": [["day", "user_id"]]},
    "registration_rollup": {"not_null": ["minute", "source", "total"], "unique": [["minute", "source"]]},
    "user_states": {"not_null": ["id", "status"], "unique": [["id"]]},
}
