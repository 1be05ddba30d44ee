"""Work sessions: maximal runs of a user's heartbeats with no gap above a cap.

A row starts a session when it is the user's first or its gap exceeds the
cap.  Rows are labelled with their session's start inside the (user, time
bucket) partitions of the gap window; the only per-user window runs over
one row per user and bucket, never over all of a user's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsesync.functions.timefns import micros_between
from pulsesync.operators.gaps import with_gaps
from pulsesync.settings import SummarySettings


def sessions(rows: DataFrame, settings: SummarySettings, key: str = "user_id", time: str = "time") -> DataFrame:
    """One row per session: ``key, session_start, session_end, heartbeats``.

    A gap of exactly ``cap`` continues the session; repeated times stay in
    the session of their first row.  Every row is labelled with the start
    of its session (see :func:`_label_sessions`); a session's end is the
    latest time among its rows, so one aggregation gives all three values.
    """
    gapped = with_gaps(rows.select(key, time), settings, key=key, time=time)
    starts_flag = F.col("prev_time").isNull() | (F.col("gap_us") > F.lit(settings.cap_us))
    labelled = _label_sessions(gapped.withColumn("_start", starts_flag), key, time)
    return labelled.groupBy(key, "session_start").agg(
        F.max(time).alias("session_end"), F.count(F.lit(1)).alias("heartbeats")
    ).select(key, "session_start", "session_end", "heartbeats")


def _label_sessions(flagged: DataFrame, key: str, time: str) -> DataFrame:
    """Add ``session_start``: the last start at or before each row.

    Inside each bucket a running max of start times labels every row with
    the last start at or before it; rows before a bucket's first start
    belong to the session begun in an earlier bucket, which the per-bucket
    table of "last start so far" supplies.  Everything stays keyed by
    ``(key, bucket)``, the partitioning of the gap window, so a busy user is
    still spread over many tasks and no further shuffle of rows is needed.
    """
    w = Window.partitionBy(key, "bucket").orderBy(time, F.col("_start").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    labelled = flagged.withColumn(
        "_local_start", F.max(F.when(F.col("_start"), F.col(time))).over(w)
    )
    per_bucket = flagged.groupBy(key, "bucket").agg(
        F.max(F.when(F.col("_start"), F.col(time))).alias("_bucket_last_start")
    )
    carried = per_bucket.withColumn(
        "_carried",
        F.max("_bucket_last_start").over(
            Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(key, "bucket", "_carried")
    return labelled.join(carried, [key, "bucket"]).withColumn(
        "session_start", F.coalesce("_local_start", "_carried")
    )


def session_stats(sess: DataFrame, key: str = "user_id") -> DataFrame:
    """Per key: ``sessions``, ``longest_session_us`` and ``heartbeats``."""
    return sess.groupBy(key).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.max(micros_between("session_start", "session_end")).alias("longest_session_us"),
        F.sum("heartbeats").alias("heartbeats"),
    )
