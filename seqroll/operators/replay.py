"""Fold a log's events, in order, through handlers of the user's own into a keyed table.

A handler gets the current row of the event's key, or None, and the event, and
returns what to do: `Insert` a row, `Update` columns of it, or None for nothing.  Inserting over a row that exists is a
conflict, after which the key is left alone; updating a missing row does nothing.

A handler touches only the row of its own key, so keys are folded in parallel.  Events are sorted by key and
sequence within partitions and pass through one at a time, with one row
in memory, so that a key may have any number of them.

`fold_with_columns` is for handlers that can be written as a Column expression: it needs no
Python workers, but holds the events of one key in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

ROWS_AT_ONCE = 10_000


@dataclass(frozen=True)
class Insert:
    values: dict


@dataclass(frozen=True)
class Update:
    values: dict


Handler = Callable[[dict | None, dict], Insert | Update | None]


def folded_schema(row: T.StructType, key: str) -> T.StructType:
    """The key and columns of a row, the last event that inserted or set something, and the event that conflicts."""
    return T.StructType([T.StructField(key, T.LongType()), *row.fields, T.StructField("last_id", T.LongType()),
                         T.StructField("conflict_id", T.LongType())])


def fold_rows(events: DataFrame, handlers: Mapping[str, Handler], row: T.StructType, key: str, order: str,
              prior: DataFrame | None = None, kind: str = "event_type") -> DataFrame:
    """The rows, by `folded_schema`, of all keys in `events` that have or had one.

    `handlers` names the handler for each value of the column `kind`; events of other kinds are passed over, as are
    those without a key.  `prior` holds earlier rows by the same schema.  A key in conflict has nulls for its row.
    """
    schema, names = folded_schema(row, key), row.fieldNames()
    known = events.where(F.col(kind).isin(*handlers) & F.col(key).isNotNull())
    stream = known.select(key, F.col(order).alias("_order"), F.struct("*").alias("_event"))
    if prior is not None:
        touched = prior.join(known.select(key).distinct(), key, "left_semi")
        stream = stream.unionByName(touched.select(key, F.struct(*schema.fieldNames()).alias("_row")), allowMissingColumns=True)
    stream = stream.repartition(key).sortWithinPartitions(key, F.col("_order").asc_nulls_first())

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, done, state = to_arrow_schema(schema), [], None
        for batch in batches:
            for record in batch.to_pylist():
                if state is None or state[key] != record[key]:
                    if state and (state["last_id"] is not None or state["conflict_id"] is not None):
                        done.append(state)
                    state = dict.fromkeys(schema.fieldNames()) | {key: record[key]}
                if record.get("_row"):
                    state = record["_row"]
                elif state["conflict_id"] is None:
                    _apply(state, record["_event"])
            if len(done) >= ROWS_AT_ONCE:
                yield pa.RecordBatch.from_pylist(done, arrow)
                done = []
        if state and (state["last_id"] is not None or state["conflict_id"] is not None):
            done.append(state)
        yield pa.RecordBatch.from_pylist(done, arrow)

    def _apply(state: dict, event: dict) -> None:
        exists = state["last_id"] is not None
        change = handlers[event[kind]]({name: state[name] for name in names} if exists else None, event)
        if isinstance(change, Insert) and exists:
            state.update(dict.fromkeys(names), last_id=None, conflict_id=event[order])
        elif isinstance(change, Insert) or change is not None and exists:
            state.update(change.values, last_id=event[order])

    return stream.mapInArrow(fold, schema)


def fold_with_columns(events: DataFrame, key: str, order: str, fields: Sequence[str], init: Column,
                      step: Callable[[Column, Column], Column]) -> DataFrame:
    """(key, state) for every key in `events`.

    `step(acc, e)` returns the new state from the state so far and one
    event struct with `order` and `fields`.
    """
    sorted_events = F.array_sort(F.collect_list(F.struct(F.col(order), *[F.col(f) for f in fields])))
    return events.groupBy(key).agg(sorted_events.alias("_events")).select(key, F.aggregate("_events", init, step).alias("state"))
