"""Time expressions on ``TIMESTAMP_NTZ`` columns.

All arithmetic is in integer microseconds on wall-clock (NTZ) values, so it
never depends on the session time zone and keeps fractions of a second.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def ntz(value: datetime | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal (constant-folded, so filters push down)."""
    if isinstance(value, datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: date | str) -> Column:
    return F.lit(str(value)).cast("date")


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    """``later - earlier`` in microseconds (NULL if either is NULL)."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    return micros_between(ntz(_EPOCH), ts)


def time_bucket(ts: Column | str, bucket_us: int) -> Column:
    """Index of the fixed-width time bucket holding ``ts``."""
    return F.floor(epoch_micros(ts) / F.lit(bucket_us)).cast("long")


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a UTC wall-clock timestamp."""
    return F.to_date(_col(ts))


def week_start(ts: Column | str) -> Column:
    """Monday of the ISO week holding ``ts`` (no time-zone conversion)."""
    day = F.to_date(_col(ts))
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))


def hour_start(ts: Column | str) -> Column:
    """``ts`` truncated to the hour, as ``TIMESTAMP_NTZ``."""
    micros = epoch_micros(ts)
    hour_us = 3_600_000_000
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(hour_us)), ntz(_EPOCH))


def sync_stamp(as_of: Column | datetime | str) -> Column:
    """ISO-8601 UTC text with milliseconds, e.g. ``2025-01-31T10:00:00.000Z``."""
    ts = as_of if isinstance(as_of, Column) else ntz(as_of)
    # from the value's own text: formatting would pass through the session's zone
    text = ts.cast("timestamp_ntz").cast("string")
    millis = F.rpad(F.substring(text, 21, 3), 3, "0")
    return F.concat(F.translate(F.substring(text, 1, 19), " ", "T"), F.lit("."), millis, F.lit("Z"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
