"""Time buckets computed in UTC whatever the session time zone is.

Instants (TIMESTAMP) are bucketed with integer arithmetic on epoch
microseconds; wall times (TIMESTAMP_NTZ) are rebuilt from their own fields.
Both stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """Midnight UTC of an instant, as a TIMESTAMP."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_DAY)))


def ntz_minute(ts) -> Column:
    """Start of the minute of a wall time, as a TIMESTAMP_NTZ."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0))


def seconds_between(later, earlier) -> Column:
    """Whole seconds from `earlier` to `later`, rounded down."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / F.lit(MICROS_PER_SECOND)).cast("bigint")


def ntz_epoch_micros(ts) -> Column:
    """Epoch microseconds of a wall time read as UTC (no session time zone involved)."""
    c = _col(ts)
    days = F.unix_date(F.to_date(c)).cast("bigint")
    seconds = days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * MICROS_PER_SECOND + (F.second(c) * MICROS_PER_SECOND).cast("bigint") + _sub_second_micros(c)


def _sub_second_micros(c: Column) -> Column:
    # date_format gives the fraction digits without touching the time zone for a wall time.
    return F.date_format(c, "SSSSSS").cast("bigint")


def ntz_day(micros) -> Column:
    """The UTC calendar day of epoch microseconds, as the TIMESTAMP_NTZ of its midnight."""
    return F.date_from_unix_date(F.floor(_col(micros) / MICROS_PER_DAY).cast("int")).cast("timestamp_ntz")


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal built from a naive datetime's fields (no time zone involved).

    It folds to a constant, so a comparison with it still reaches the Parquet scan.
    """
    seconds = value.second + value.microsecond / 1_000_000
    return F.make_timestamp_ntz(F.lit(value.year), F.lit(value.month), F.lit(value.day), F.lit(value.hour),
                                F.lit(value.minute), F.lit(seconds).cast("decimal(8,6)"))
