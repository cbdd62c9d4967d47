"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def day_after(path: Column | str, marker: str) -> Column:
    """The ``YYYY-MM-DD`` that follows ``marker`` in a file path, as a date."""
    pattern = marker + r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
    text = F.regexp_extract(_col(path), pattern, 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, as double, with microsecond precision."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / 1e6
