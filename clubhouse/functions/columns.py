"""Column expressions used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp, exact and zone independent."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), col_of(ts))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in minutes, as a fractional double."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)) / F.lit(60_000_000.0)


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its clock hour, staying zone-free."""
    t = col_of(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's calendar month."""
    return F.trunc(F.to_date(col_of(ts)), "month")
