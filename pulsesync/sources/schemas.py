"""Declared schemas of the input tables.

Every reader applies one of these instead of inferring types, so a file that
drifts from the expected layout fails loudly at read time.  Timestamps are
``TIMESTAMP_NTZ`` holding UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACCOUNTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("last_logged_in_at", T.TimestampNTZType()),
        T.StructField("location", T.StringType()),
    ]
)

HEARTBEATS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("entity", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("is_write", T.BooleanType()),
        T.StructField("editor", T.StringType()),
        T.StructField("operating_system", T.StringType()),
        T.StructField("machine", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

# The thirteen fields a summary publishes to a target record, in order.
PUBLISHED_FIELDS = [
    "last_synced_from_db",
    "first_heartbeat",
    "last_heartbeat",
    "known_machine_count",
    "known_machines",
    "thirty_day_active_machine_count",
    "thirty_day_active_machines",
    "known_installation_count",
    "known_installations",
    "thirty_day_active_installation_count",
    "thirty_day_active_installations",
    "total_hours_logged",
    "thirty_day_hours_logged",
]

COUNT_FIELDS = [
    "known_machine_count",
    "thirty_day_active_machine_count",
    "known_installation_count",
    "thirty_day_active_installation_count",
]
LIST_FIELDS = [
    "known_machines",
    "thirty_day_active_machines",
    "known_installations",
    "thirty_day_active_installations",
]
HOURS_FIELDS = ["total_hours_logged", "thirty_day_hours_logged"]

SYNC_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("created_time", T.TimestampNTZType()),
        T.StructField("slack_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("last_synced_from_db", T.StringType()),
        T.StructField("first_heartbeat", T.TimestampNTZType()),
        T.StructField("last_heartbeat", T.TimestampNTZType()),
        T.StructField("known_machine_count", T.DoubleType()),
        T.StructField("known_machines", T.StringType()),
        T.StructField("thirty_day_active_machine_count", T.DoubleType()),
        T.StructField("thirty_day_active_machines", T.StringType()),
        T.StructField("known_installation_count", T.DoubleType()),
        T.StructField("known_installations", T.StringType()),
        T.StructField("thirty_day_active_installation_count", T.DoubleType()),
        T.StructField("thirty_day_active_installations", T.StringType()),
        T.StructField("total_hours_logged", T.DoubleType()),
        T.StructField("thirty_day_hours_logged", T.DoubleType()),
    ]
)

SYNC_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("range_start", T.TimestampNTZType()),
        T.StructField("range_end", T.TimestampNTZType()),
        T.StructField("window_days", T.IntegerType()),
        T.StructField("gap_floor_seconds", T.DoubleType()),
        T.StructField("gap_cap_seconds", T.DoubleType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("field_prefix", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

# The summary table: account columns, then the twelve metrics.
SUMMARY = T.StructType(
    [
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("first_heartbeat", T.TimestampNTZType()),
        T.StructField("last_heartbeat", T.TimestampNTZType()),
        T.StructField("known_machine_count", T.LongType()),
        T.StructField("known_machines", T.ArrayType(T.StringType())),
        T.StructField("thirty_day_active_machine_count", T.LongType()),
        T.StructField("thirty_day_active_machines", T.ArrayType(T.StringType())),
        T.StructField("known_installation_count", T.LongType()),
        T.StructField("known_installations", T.ArrayType(T.StringType())),
        T.StructField("thirty_day_active_installation_count", T.LongType()),
        T.StructField("thirty_day_active_installations", T.ArrayType(T.StringType())),
        T.StructField("total_hours_logged", T.DoubleType()),
        T.StructField("thirty_day_hours_logged", T.DoubleType()),
    ]
)

TABLES = {
    "accounts": ACCOUNTS,
    "heartbeats": HEARTBEATS,
    "sync_records": SYNC_RECORDS,
    "sync_runs": SYNC_RUNS,
}
