"""Checks and housekeeping over the logs, the stored models and the run markers.

Constraint reports list every violation as rows (nothing fails here); the
pipelines use the same checks to refuse a bad batch before committing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqroll.functions import payload as P
from seqroll.functions.buckets import ntz_minute
from seqroll.operators.checks import repeated_keys
from seqroll.operators.dedupe import first_occurrences
from seqroll.operators.sequence import Scan, next_value, prefix_scan
from seqroll.plans import events as E
from seqroll.session import work_root
from seqroll.sources.logs import compact, range_scan
from seqroll.sources.schemas import STORE_EVENTS
from seqroll.sources.tables import read_table

ALL_COLUMNS = STORE_EVENTS.fieldNames()

# Which log and sequence column each pipeline reads.
PIPELINE_LOGS = {
    "view_counts": ("view_events", "event_id"),
    "registrations": ("store_events", "id"),
    "user_status": ("store_events", "id"),
}


# ---------------------------------------------------------------- run markers


def marks_audit(marks: DataFrame) -> DataFrame:
    """(pipeline, cursor, committed, crashed, contiguous) per pipeline.

    Markers are a handful of rows per pipeline, so ordering them by `lo`
    inside a window partitioned by pipeline is cheap.
    """
    marks = marks.dropDuplicates(["pipeline", "run"])
    done = F.col("committed_at").isNotNull()
    checked = marks.withColumn("_done", done).withColumn(
        "_prev", F.lag("hi").over(Window.partitionBy("pipeline", "_done").orderBy("lo", "hi", "run")))
    ok_link = F.when(F.col("_prev").isNull(), F.col("lo") == 1).otherwise(F.col("lo") == F.col("_prev") + 1)
    ok = ok_link & (F.col("lo") <= F.col("hi"))
    return checked.groupBy("pipeline").agg(
        F.max(F.when(F.col("_done"), F.col("hi"))).alias("cursor"),
        F.count(F.when(F.col("_done"), F.lit(1))).alias("committed"),
        F.count(F.when(~F.col("_done"), F.lit(1))).alias("crashed"),
        F.coalesce(F.bool_and(F.when(F.col("_done"), ok)), F.lit(False)).alias("contiguous"))


def run_marks_check(spark: SparkSession, folder: str) -> DataFrame:
    return marks_audit(read_table(spark, folder, "run_marks"))


def read_model_lag(spark: SparkSession, folder: str) -> DataFrame:
    """(pipeline, cursor, log_max, pending): how far each read model trails its log."""
    marks = read_table(spark, folder, "run_marks")
    cursors = (marks.where(F.col("committed_at").isNotNull()).groupBy("pipeline").agg(F.max("hi").alias("cursor"))
               .unionByName(marks.select("pipeline", F.lit(None).cast("long").alias("cursor")))
               .groupBy("pipeline").agg(F.max("cursor").alias("cursor")))
    frames = []
    for table in sorted({t for t, _ in PIPELINE_LOGS.values()}):
        pipes = [p for p, (t, _) in PIPELINE_LOGS.items() if t == table]
        seq = PIPELINE_LOGS[pipes[0]][1]
        frames.append(read_table(spark, folder, table).select(
            F.explode(F.array(*[F.lit(p) for p in pipes])).alias("pipeline"), F.col(seq).alias("seq")))
    ids = frames[0]
    for f in frames[1:]:
        ids = ids.unionByName(f)
    # One row per pipeline: a handful of rows, so the cursors are broadcast.
    joined = ids.join(F.broadcast(cursors), "pipeline")
    above = F.when(F.col("cursor").isNull() | (F.col("seq") > F.col("cursor")), F.col("seq"))
    stats = joined.groupBy("pipeline").agg(F.max("seq").alias("log_max"),
                                            F.count_distinct(above).alias("pending"))
    return cursors.join(stats, "pipeline", "left").select(
        "pipeline", "cursor", "log_max", F.coalesce("pending", F.lit(0)).alias("pending"))


# ---------------------------------------------------------------- stored models


def _key_text(*cols: Column) -> Column:
    parts = []
    for c in cols:
        parts.append(F.coalesce(c, F.lit("")))
    return F.concat_ws("|", *parts)


def _iso(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")


def model_violations(view_rollup: DataFrame, registration_rollup: DataFrame, user_states: DataFrame) -> DataFrame:
    """(table_name, rule, key_text) for broken keys and required columns of the stored models."""
    out = []

    def add(name: str, df: DataFrame, keys: list[str], texts: list[Column], extra: list[tuple[str, Column]]):
        t = _key_text(*texts)
        nulls = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
        out.append(df.where(nulls).select(F.lit(name).alias("table_name"), F.lit("null_key").alias("rule"),
                                          t.alias("key_text")))
        rep = repeated_keys(df, keys)
        out.append(rep.select(F.lit(name).alias("table_name"), F.lit("repeated_key").alias("rule"),
                              _key_text(*[_text_of(rep, k) for k in keys]).alias("key_text")))
        for rule, cond in extra:
            out.append(df.where(cond).select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
                                             t.alias("key_text")))

    add("view_rollup", view_rollup, ["day", "user_id"],
        [_iso(F.col("day")), F.col("user_id").cast("string")], [])
    add("registration_rollup", registration_rollup, ["minute", "source"],
        [_iso(F.col("minute")), F.col("source")], [("null_total", F.col("total").isNull())])
    add("user_states", user_states, ["id"], [F.col("id").cast("string")],
        [("bad_status", F.col("status").isNull() | ~F.col("status").isin("registered", "unregistered"))])
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result.distinct()


def _text_of(df: DataFrame, name: str) -> Column:
    dtype = dict(df.dtypes)[name]
    if dtype.startswith("timestamp"):
        return _iso(F.col(name))
    return F.col(name).cast("string")


def validate_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    return model_violations(read_table(spark, folder, "view_rollup"),
                            read_table(spark, folder, "registration_rollup"),
                            read_table(spark, folder, "user_states"))


# ---------------------------------------------------------------- event store


def event_type_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(minute, event_type, events): distinct ids per created_at minute and exact type."""
    log = read_table(spark, folder, "store_events")
    return (log.groupBy(ntz_minute("created_at").alias("minute"), "event_type")
            .agg(F.count_distinct("id").alias("events")))


def payload_fields(log: DataFrame) -> DataFrame:
    """(id, event_type, json_ok, user_id, source, name) for each distinct id."""
    rows = E.with_payload(log.select("id", "event_type", "data"))
    ok = F.col("json_ok")
    # Copies of an id parse to the same fields; collapse them after parsing.
    return rows.select(
        "id", "event_type", "json_ok",
        F.when(ok, P.user_id_value(F.col("_p.user_id"))).alias("user_id"),
        F.when(ok, P.text_value(F.col("_p.source"))).alias("source"),
        F.when(ok, P.text_value(F.col("_p.name"))).alias("name")).distinct()


def extract_payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    return payload_fields(read_table(spark, folder, "store_events"))


def dedupe_store_log(spark: SparkSession, folder: str) -> DataFrame:
    """The store log with one row per event: the row with the smallest id for each uuid."""
    log = read_table(spark, folder, "store_events")
    return first_occurrences(log, ALL_COLUMNS, seq="id", uid="event_id").select(*ALL_COLUMNS)


def store_violations(log: DataFrame) -> DataFrame:
    """(id, rule) for every broken envelope or payload rule, copies of an id once."""
    rows = E.with_payload(log)
    uid, src = F.col("_p.user_id"), F.col("_p.source")
    ok = F.col("json_ok")
    reg = F.col("event_type") == E.REGISTERED
    unreg = F.col("event_type") == E.UNREGISTERED
    rules = [
        (F.col("event_id").isNull(), "null_event_id"),
        (F.col("event_type").isNull(), "null_event_type"),
        (F.col("data").isNull(), "null_data"),
        (F.col("created_at").isNull(), "null_created_at"),
        (F.col("data").isNotNull() & ~ok, "bad_json"),
        (ok & reg & (P.user_id_state(uid) != "ok"), "bad_user_id"),
        (ok & reg & P.is_absent(src), "no_source"),
        (ok & unreg & (P.user_id_state(uid) == "bad"), "bad_user_id"),
    ]
    found = F.array_compact(F.array(*[F.when(c, F.lit(r)) for c, r in rules]))
    # Copies of an id break the same rules; the distinct keeps one row each.
    return rows.select("id", F.explode(found).alias("rule")).distinct()


def validate_store_events(spark: SparkSession, folder: str) -> DataFrame:
    return store_violations(read_table(spark, folder, "store_events"))


def check_unique_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """(event_id, ids, first_id, last_id) for uuids stored under two or more ids."""
    log = read_table(spark, folder, "store_events")
    return (log.groupBy("event_id").agg(F.count_distinct("id").alias("ids"), F.min("id").alias("first_id"),
                                        F.max("id").alias("last_id"))
            .where(F.col("ids") >= 2))


def link_violations(links: DataFrame) -> DataFrame:
    """(stream, kind, value, links, first_link) for repeated (stream, event_id) and (stream, position)."""
    by_event = (links.groupBy("stream", "event_id")
                .agg(F.count(F.lit(1)).alias("links"), F.min("id").alias("first_link"))
                .where(F.col("links") >= 2)
                .select("stream", F.lit("event").alias("kind"), F.col("event_id").alias("value"),
                        "links", "first_link"))
    by_position = (links.where(F.col("position").isNotNull()).groupBy("stream", "position")
                   .agg(F.count(F.lit(1)).alias("links"), F.min("id").alias("first_link"))
                   .where(F.col("links") >= 2)
                   .select("stream", F.lit("position").alias("kind"), F.col("position").cast("string").alias("value"),
                           "links", "first_link"))
    return by_event.unionByName(by_position)


def check_stream_links(spark: SparkSession, folder: str) -> DataFrame:
    return link_violations(read_table(spark, folder, "stream_links"))


def dangling_stream_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links whose event uuid is not in the store (an anti-join on the uuid)."""
    links = read_table(spark, folder, "stream_links")
    events = read_table(spark, folder, "store_events").select("event_id")
    return links.join(events, "event_id", "left_anti").select("id", "stream", "event_id")


# ---------------------------------------------------------------- sequence gaps


def current_holds(holds: DataFrame) -> DataFrame:
    """(id, state): each reserved id's note with the latest noted_at."""
    return holds.groupBy("id").agg(F.max_by("state", "noted_at").alias("state"))


def frontier(log: DataFrame, holds: DataFrame) -> DataFrame:
    """(frontier, blocking_id, blocking_state): the highest id with every number below it settled.

    Settled numbers are visible ids and currently aborted holds.  The first
    unsettled number is the smallest n above the lowest visible id with n-1
    settled and n not: one anti-join on n, no ordering of the log.  An empty
    log gives one row of nulls.
    """
    ids = log.select(F.col("id").alias("n")).distinct()
    lo, hi = ids.agg(F.min("n"), F.max("n")).first()
    if lo is None:
        return log.sparkSession.createDataFrame(
            [(None, None, None)], "frontier bigint, blocking_id bigint, blocking_state string")
    cur = current_holds(holds)
    aborted = cur.where(F.col("state") == "aborted").select(F.col("id").alias("n"))
    settled = ids.unionByName(aborted).where(F.col("n").between(F.lit(lo), F.lit(hi))).distinct()
    candidates = settled.select((F.col("n") + 1).alias("n")).where(F.col("n") <= F.lit(hi))
    unsettled = candidates.join(settled, "n", "left_anti")
    first = unsettled.agg(F.min("n").alias("blocking_id"))
    pending = cur.where(F.col("state") == "pending").select(F.col("id").alias("blocking_id"),
                                                             F.lit("pending").alias("_st"))
    res = first.join(pending, "blocking_id", "left")
    return res.select(
        F.when(F.col("blocking_id").isNull(), F.lit(hi)).otherwise(F.col("blocking_id") - 1).alias("frontier"),
        "blocking_id",
        F.when(F.col("blocking_id").isNull(), F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.col("_st"), F.lit("unnoted"))).alias("blocking_state"))


def safe_upto(log: DataFrame, holds: DataFrame) -> int | None:
    """The frontier as a scalar, to pass as `upto` so a run never passes an id a writer still holds."""
    return frontier(log, holds).first()["frontier"]


def safe_frontier(spark: SparkSession, folder: str) -> DataFrame:
    return frontier(read_table(spark, folder, "store_events"), read_table(spark, folder, "seq_holds"))


def gaps(log: DataFrame, holds: DataFrame) -> DataFrame:
    """(gap_lo, gap_hi, size, state): maximal runs of missing ids with the writers' notes.

    Gap starts (v+1 missing) and ends (v-1 missing) come from anti-joins;
    each start is paired with the next end by a bucketed scan, and each
    hold is matched to the gap before it the same way.
    """
    ids = log.select(F.col("id").alias("n")).distinct()
    lo, hi = ids.agg(F.min("n"), F.max("n")).first()
    if lo is None:
        return log.sparkSession.createDataFrame([], "gap_lo bigint, gap_hi bigint, size bigint, state string")
    starts = (ids.select((F.col("n") + 1).alias("n")).where(F.col("n") <= F.lit(hi))
              .join(ids, "n", "left_anti"))
    ends = (ids.select((F.col("n") - 1).alias("n")).where(F.col("n") >= F.lit(lo))
            .join(ids, "n", "left_anti"))
    # Starts and ends interleave: s1 <= e1 < s2 <= e2 ...; ordering by 2n (+1 for ends), counted from
    # the first id so that it fits a bigint, makes each start's successor its own end.
    marks = (starts.select(((F.col("n") - lo) * 2).alias("_o"), F.lit(True).alias("_start"))
             .unionByName(ends.select(((F.col("n") - lo) * 2 + 1).alias("_o"), F.lit(False).alias("_start"))))
    paired = next_value(marks, "_o", "_next").where(F.col("_start")).select(
        F.expr(f"_o div 2 + {lo}L").alias("gap_lo"), F.expr(f"_next div 2 + {lo}L").alias("gap_hi"))

    cur = current_holds(holds).join(ids, F.col("id") == F.col("n"), "left_anti")
    located = (paired.select(((F.col("gap_lo") - lo) * 2).alias("_o"), F.col("gap_lo").alias("_g"),
                             F.lit(None).cast("string").alias("state"))
               .unionByName(cur.where(F.col("id") >= lo).select(((F.col("id") - lo) * 2 + 1).alias("_o"), F.lit(None).cast("long").alias("_g"),
                                       "state")))
    owner = prefix_scan(located, "_o", [Scan("_gap", "max", "_g", inclusive=True)])
    notes = (owner.where(F.col("state").isNotNull() & F.col("_gap").isNotNull())
             .groupBy(F.col("_gap").alias("gap_lo"))
             .agg(F.count(F.when(F.col("state") == "aborted", F.lit(1))).alias("_ab"),
                  F.count(F.when(F.col("state") == "pending", F.lit(1))).alias("_pe")))
    size = F.col("gap_hi") - F.col("gap_lo") + 1
    g = paired.join(notes, "gap_lo", "left").withColumn("size", size)
    ab, pe = F.coalesce(F.col("_ab"), F.lit(0)), F.coalesce(F.col("_pe"), F.lit(0))
    # Holds beyond gap_hi (ids between gaps are visible and were removed) cannot reach here.
    state = (F.when(ab == F.col("size"), F.lit("aborted"))
             .when(pe == F.col("size"), F.lit("pending"))
             .when(ab + pe == 0, F.lit("unnoted"))
             .otherwise(F.lit("mixed")))
    return g.select("gap_lo", "gap_hi", "size", state.alias("state"))


def log_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return gaps(read_table(spark, folder, "store_events"), read_table(spark, folder, "seq_holds"))


# ---------------------------------------------------------------- log housekeeping


def crashed_range(marks: DataFrame, pipeline: str) -> tuple[int, int] | None:
    """(lo, hi) of the pipeline's latest uncommitted attempt, if any."""
    row = (marks.where((F.col("pipeline") == pipeline) & F.col("committed_at").isNull())
           .orderBy(F.col("run").desc()).select("lo", "hi").first())
    return None if row is None else (row["lo"], row["hi"])


def sequence_range_scan(spark: SparkSession, folder: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Store events with lo <= id <= hi (each by default that of the crashed registrations attempt), copies kept."""
    if lo is None or hi is None:
        found = crashed_range(read_table(spark, folder, "run_marks"), "registrations")
        if found is None:
            return spark.createDataFrame([], STORE_EVENTS)
        lo, hi = found[0] if lo is None else lo, found[1] if hi is None else hi
    return range_scan(read_table(spark, folder, "store_events"), lo, hi, "id")


def compact_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the store log clustered by id, with Bloom filters on its uuids; returns its rows."""
    return compact(read_table(spark, folder, "store_events"), "id", work_root(spark, "store_log"), lookup="event_id")
