"""Epoch-millisecond event times turned into zone-free calendar values.

Log times are epoch milliseconds on a UTC wall clock. A play's time is the whole second
(remainder of ts / 1000 dropped) counted from 1970-01-01 00:00:00, as a timestamp without
time zone, so the session time zone never shifts a result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
DAY_MS = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts="ts") -> Column:
    """Whole seconds of an epoch-ms value; like integer division, it truncates toward zero."""
    c = _col(ts).cast("long")
    return ((c - c % 1000) / 1000).cast("long")


def start_time(ts="ts") -> Column:
    """Epoch ms to TIMESTAMP_NTZ of the whole second, independent of the session zone."""
    return F.timestamp_add("SECOND", epoch_seconds(ts), F.expr(EPOCH))


def event_date(ts="ts") -> Column:
    """Calendar date of start_time."""
    return start_time(ts).cast("date")


def weekday(t: Column) -> Column:
    """Day of week, Sunday 0 to Saturday 6."""
    return (F.dayofweek(t) - 1).cast("int")


def week_start(d: Column) -> Column:
    """Monday on or before a date."""
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def time_parts(t: Column) -> list[Column]:
    """hour, day, ISO week, month, calendar year and weekday of a timestamp."""
    return [
        F.hour(t).cast("int").alias("hour"),
        F.dayofmonth(t).cast("int").alias("day"),
        F.weekofyear(t).cast("int").alias("week"),
        F.month(t).cast("int").alias("month"),
        F.year(t).cast("int").alias("year"),
        weekday(t).alias("weekday"),
    ]


def file_date(log_file="log_file") -> Column:
    """Delivery date written in a log file name: the YYYY-MM-DD before '-events'."""
    return F.to_date(F.regexp_extract(_col(log_file), r"(\d{4}-\d{2}-\d{2})-events", 1), "yyyy-MM-dd")
