"""Time since the same user's previous heartbeat, without a hot-user task.

A plain ``lag(time) OVER (PARTITION BY user_id ORDER BY time)`` sends all of
a user's rows to one task; an automated account that pings every second
would then hold a large share of the table in a single sort.  Instead rows
are windowed per ``(user_id, time bucket)``:

1. ``lag`` inside each bucket gives every row's predecessor except for the
   first row of the bucket;
2. a per-bucket table ``(user_id, bucket, last time)`` -- at most one row
   per user and bucket, so its size per user is bounded by the span of time
   covered, not by the number of heartbeats -- is windowed per user to find
   the last time of the previous non-empty bucket;
3. that value fills in the first row of each bucket.

All steps partition by ``(user_id, bucket)``.  Jobs that only need totals use
:func:`pulsesync.operators.activity.credit_totals`, which needs no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsesync.functions.credit import row_credit
from pulsesync.functions.timefns import micros_between, time_bucket
from pulsesync.settings import SummarySettings

BUCKET = "bucket"


def with_previous_time(
    rows: DataFrame,
    bucket_us: int,
    key: str = "user_id",
    time: str = "time",
    prev: str = "prev_time",
    tie: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``prev``: the time of the previous row of the same ``key``.

    Rows with equal times are consecutive, so every row after the first at
    a given time sees that same time as its predecessor; ``tie`` names the
    columns that say which is first.  The first row of each key gets NULL.  Adds the ``bucket`` column used for partitioning.
    """
    bucketed = rows.withColumn(BUCKET, time_bucket(time, bucket_us))
    local = bucketed.withColumn(
        "_prev_local", F.lag(time).over(Window.partitionBy(key, BUCKET).orderBy(time, *tie))
    )
    edges = local.groupBy(key, BUCKET).agg(F.max(time).alias("_bucket_last"))
    edges = edges.withColumn(
        "_prev_bucket_last",
        F.lag("_bucket_last").over(Window.partitionBy(key).orderBy(BUCKET)),
    ).select(key, BUCKET, "_prev_bucket_last")
    joined = local.join(edges, [key, BUCKET], "inner")
    return joined.withColumn(prev, F.coalesce("_prev_local", "_prev_bucket_last")).drop(
        "_prev_local", "_prev_bucket_last"
    )


def with_gaps(rows: DataFrame, settings: SummarySettings, key: str = "user_id", time: str = "time", tie: tuple[str, ...] = ()) -> DataFrame:
    """Add ``prev_time`` and ``gap_us`` (microseconds since ``prev_time``)."""
    out = with_previous_time(rows, settings.bucket_us, key=key, time=time, tie=tie)
    return out.withColumn("gap_us", micros_between("prev_time", time))


def credited(rows: DataFrame, settings: SummarySettings, key: str = "user_id", time: str = "time", tie: tuple[str, ...] = ()) -> DataFrame:
    """Add ``gap_us`` and ``credit_us``: each row's clamped gap.

    The first row of a user earns the cap (or nothing without
    ``credit_first``); a repeated time is a gap of 0 and earns the floor.
    """
    out = with_gaps(rows, settings, key=key, time=time, tie=tie)
    return out.withColumn(
        "credit_us",
        row_credit(F.col("gap_us"), settings.floor_us, settings.cap_us, settings.credit_first),
    )


def distinct_time_gaps(rows: DataFrame, settings: SummarySettings, key: str = "user_id", time: str = "time") -> DataFrame:
    """One row per key and distinct time: ``rows``, ``gap_us`` and ``credit_us``.

    ``gap_us`` is the time since the key's previous *distinct* time (NULL for
    its first); ``credit_us`` sums the credits of all rows at that time (the
    extra rows are gaps of 0 and earn the floor each).  Grouping by
    ``(key, bucket, time)`` reuses the window's partitioning, so no further
    shuffle is needed.
    """
    scored = credited(rows.select(key, time), settings, key=key, time=time)
    return scored.groupBy(key, BUCKET, time).agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(~F.bool_or(F.col("prev_time").isNull()), F.max("gap_us")).alias("gap_us"),
        F.sum("credit_us").alias("credit_us"),
    )
