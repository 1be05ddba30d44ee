"""Streaming ingest and arrival monitors.

* :func:`ingest` appends each micro-batch's new heartbeat ids to the clean,
  day-partitioned table and its user-less rows to the quarantine, exactly
  like the batch loader, so the table equals a one-shot load of the same
  files.  Redeliveries are found against the table itself, reading only the
  id column of the days the batch touches, so no unbounded state store is
  kept in the checkpoint.
* The monitors (arrivals per hour, late rows per day, redelivered copies per
  day) write small per-batch partial counts keyed by their group and the
  user or heartbeat id; the current result folds the committed partials.
  Partials are additive, so a copy or a late row arriving days later still
  lands in its own hour or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from pulsesync.functions.timefns import hour_start, micros_between, utc_day
from pulsesync.sources import schemas
from pulsesync.sources.loaders import append_new_ids, clean_heartbeats
from pulsesync.streaming.batchlog import BatchLog
from pulsesync.streaming.source import heartbeat_stream, run_batches

LATE_AFTER_US = 3_600_000_000

ARRIVALS = StructType(
    [StructField("window_start", TimestampNTZType()), StructField("user_id", StringType()), StructField("rows", LongType())]
)
LATE = StructType(
    [
        StructField("day", DateType()),
        StructField("user_id", StringType()),
        StructField("rows", LongType()),
        StructField("max_lag_us", LongType()),
    ]
)
COPIES = StructType([StructField("day", DateType()), StructField("id", LongType()), StructField("rows", LongType())])


# ---------------------------------------------------------------- ingest


def ingest_batch(spark: SparkSession, table_dir: str):
    """The ``foreachBatch`` function of the ingest stream."""

    def process(batch: DataFrame, batch_id: int) -> None:
        # both outputs read the batch's files; a copy of a large batch would
        # take the memory that sorting needs
        clean, quarantined = clean_heartbeats(batch)
        append_new_ids(spark, quarantined, f"{table_dir}/quarantine")
        append_new_ids(spark, clean, f"{table_dir}/heartbeats", partition_by=["day"])

    return process


def ingest(spark: SparkSession, source: str, table_dir: str, max_files_per_trigger: int = 1000):
    """Drain the arrived files into ``table_dir/heartbeats`` and
    ``table_dir/quarantine``; progress is kept in ``table_dir/_checkpoint``."""
    stream = heartbeat_stream(spark, source, max_files_per_trigger)
    return run_batches(stream, ingest_batch(spark, table_dir), f"{table_dir}/_checkpoint", "ingest_heartbeats")


def ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean table: the 14 heartbeat columns and ``day``."""
    full = StructType(list(schemas.HEARTBEATS.fields) + [StructField("day", DateType())])
    return spark.read.schema(full).parquet(f"{table_dir}/heartbeats")


def quarantined(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(schemas.HEARTBEATS).parquet(f"{table_dir}/quarantine")


# ---------------------------------------------------------------- monitors


def _monitor(spark: SparkSession, source: str, state_dir: str, name: str, partial, max_files_per_trigger: int):
    log = BatchLog(spark, state_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        attempt = log.begin(batch_id)
        if attempt is None:
            return
        log.write(name, partial(batch), batch_id, attempt)
        log.commit(batch_id, attempt)

    stream = heartbeat_stream(spark, source, max_files_per_trigger)
    return run_batches(stream, process, f"{state_dir}/_checkpoint", name)


def arrival_partial(batch: DataFrame) -> DataFrame:
    return batch.groupBy(hour_start("created_at").alias("window_start"), "user_id").agg(
        F.count(F.lit(1)).alias("rows")
    )


def late_partial(batch: DataFrame) -> DataFrame:
    lag = micros_between("time", "created_at")
    late = batch.where(lag > F.lit(LATE_AFTER_US)).withColumn("_lag", lag)
    return late.groupBy(utc_day("created_at").alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("_lag").alias("max_lag_us")
    )


def copies_partial(batch: DataFrame) -> DataFrame:
    return batch.groupBy(utc_day("created_at").alias("day"), "id").agg(F.count(F.lit(1)).alias("rows"))


def monitor_arrivals(spark, source, state_dir, max_files_per_trigger=1000):
    return _monitor(spark, source, state_dir, "arrivals", arrival_partial, max_files_per_trigger)


def monitor_late(spark, source, state_dir, max_files_per_trigger=1000):
    return _monitor(spark, source, state_dir, "late", late_partial, max_files_per_trigger)


def monitor_copies(spark, source, state_dir, max_files_per_trigger=1000):
    return _monitor(spark, source, state_dir, "copies", copies_partial, max_files_per_trigger)


def arrival_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """``window_start, heartbeats, accounts`` per hour of arrival."""
    parts = BatchLog(spark, state_dir).read("arrivals", ARRIVALS)
    per_user = parts.groupBy("window_start", "user_id").agg(F.sum("rows").alias("rows"))
    return per_user.groupBy("window_start").agg(
        F.sum("rows").cast("long").alias("heartbeats"), F.count("user_id").alias("accounts")
    )


def late_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """``day, late_rows, late_accounts, max_lag_us`` per arrival day."""
    parts = BatchLog(spark, state_dir).read("late", LATE)
    per_user = parts.groupBy("day", "user_id").agg(F.sum("rows").alias("rows"), F.max("max_lag_us").alias("lag"))
    return per_user.groupBy("day").agg(
        F.sum("rows").cast("long").alias("late_rows"),
        F.count("user_id").alias("late_accounts"),
        F.max("lag").alias("max_lag_us"),
    )


def redelivery_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """``day, copies, ids``: surplus copies and redelivered ids per arrival day."""
    parts = BatchLog(spark, state_dir).read("copies", COPIES)
    per_id = parts.groupBy("day", "id").agg(F.sum("rows").alias("rows"))
    per_day = per_id.groupBy("day").agg(
        (F.sum("rows") - F.count(F.lit(1))).cast("long").alias("copies"),
        F.count(F.when(F.col("rows") > 1, True)).alias("ids"),
    )
    return per_day.where(F.col("ids") > 0)
