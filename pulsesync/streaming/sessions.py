"""Work sessions kept current as heartbeats stream in.

Each micro-batch is cut into session fragments with the batch sessions
operator and the fragments are written (exactly once) to the state folder.
Fragments of one user from different batches are merged when they overlap
or come within the cap of each other -- a late row that closes a gap joins
the two sessions around it.  Merging maximal runs by that rule gives the
sessions of all rows together: two rows share a session exactly when no
gap above the cap lies between them, and such a gap separates every
fragment on one side from every fragment on the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from pulsesync.functions.timefns import micros_between
from pulsesync.operators.sessions import sessions
from pulsesync.settings import SummarySettings
from pulsesync.streaming.batchlog import BatchLog
from pulsesync.streaming.source import heartbeat_stream, run_batches

FRAGMENTS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("session_start", TimestampNTZType()),
        StructField("session_end", TimestampNTZType()),
        StructField("heartbeats", LongType()),
    ]
)


def track_sessions(
    spark: SparkSession,
    source: str,
    state_dir: str,
    settings: SummarySettings | None = None,
    max_files_per_trigger: int = 1000,
):
    """Drain arrived files into session fragments under ``state_dir``."""
    s = (settings or SummarySettings()).validate()
    log = BatchLog(spark, state_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        attempt = log.begin(batch_id)
        if attempt is None:
            return
        rows = batch.where(F.col("user_id").isNotNull()).select("user_id", "time")
        log.write("fragments", sessions(rows, s), batch_id, attempt)
        log.commit(batch_id, attempt)

    stream = heartbeat_stream(spark, source, max_files_per_trigger)
    return run_batches(stream, process, f"{state_dir}/_checkpoint", "sessions")


def merge_fragments(fragments: DataFrame, cap_us: int) -> DataFrame:
    """Merge per-user fragments lying within ``cap_us`` of each other."""
    w = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reach = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (micros_between(reach, F.col("session_start")) > F.lit(cap_us)), 1).otherwise(0)
    flagged = fragments.withColumn("_opens", opens)
    grouped = flagged.withColumn("_group", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("user_id", "_group").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("heartbeats").cast("long").alias("heartbeats"),
    ).drop("_group")


def current_sessions(spark: SparkSession, state_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """``user_id, session_start, session_end, heartbeats`` over all batches."""
    s = (settings or SummarySettings()).validate()
    return merge_fragments(BatchLog(spark, state_dir).read("fragments", FRAGMENTS), s.cap_us)
