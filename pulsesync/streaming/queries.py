"""Stream jobs over a folder of tables: drain the heartbeat files that have
arrived and return the maintained result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsesync.runtime import new_output_dir
from pulsesync.sources.readers import Tables
from pulsesync.streaming import counters, credit_state
from pulsesync.streaming import sessions as stream_sessions
from pulsesync.streaming.target import track_target


def _arriving(source_dir: str) -> str:
    """The heartbeat table as a stream source, one file or a folder of them."""
    return f"{source_dir.rstrip('/')}/heartbeats.parquet*"


def ingest_heartbeats(spark: SparkSession, source_dir: str) -> DataFrame:
    state = new_output_dir(spark, "ingest")
    counters.ingest(spark, _arriving(source_dir), state)
    return counters.ingested(spark, state)


def arrival_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    state = new_output_dir(spark, "arrivals")
    counters.monitor_arrivals(spark, _arriving(source_dir), state)
    return counters.arrival_counts(spark, state)


def late_heartbeats(spark: SparkSession, source_dir: str) -> DataFrame:
    state = new_output_dir(spark, "late")
    counters.monitor_late(spark, _arriving(source_dir), state)
    return counters.late_counts(spark, state)


def redeliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    state = new_output_dir(spark, "copies")
    counters.monitor_copies(spark, _arriving(source_dir), state)
    return counters.redelivery_counts(spark, state)


def sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    state = new_output_dir(spark, "sessions")
    stream_sessions.track_sessions(spark, _arriving(source_dir), state)
    return stream_sessions.current_sessions(spark, state)


def daily_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    state = new_output_dir(spark, "daily")
    accounts = Tables(spark, source_dir).accounts
    return credit_state.track_credit(spark, _arriving(source_dir), state, accounts).daily_hours(accounts)


def summary(spark: SparkSession, source_dir: str) -> DataFrame:
    accounts = Tables(spark, source_dir).accounts
    state = credit_state.track_credit(spark, _arriving(source_dir), new_output_dir(spark, "summary"), accounts)
    return state.write_summary(accounts)


def target(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = Tables(spark, source_dir)
    state = new_output_dir(spark, "target")
    return track_target(spark, _arriving(source_dir), state, tables.accounts, tables.sync_records).snapshot()
