"""Per-user rollups of in-range heartbeats and the activity summary.

The summary is assembled from two independent aggregations of the
in-range rows, each shaped for its own cost:

* **credit totals** need time order, so they are added up per user and time
  bucket, which shuffles only ``(user_id, time)``;
* **device sets** (distinct machines and installations, first and last
  heartbeat) need no order: partial aggregation collapses rows to one per
  user, installation and task before the shuffle, so even a user holding a
  third of all rows sends only its distinct values.

Both results have one row per user id; orphan ids are dropped by the final
join to the accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsesync.functions.credit import hours_or_zero, row_credit
from pulsesync.functions.keys import installation_key
from pulsesync.functions.timefns import micros_between, time_bucket
from pulsesync.operators.gaps import BUCKET
from pulsesync.operators.ranges import activity_rows
from pulsesync.settings import SummarySettings

ACCOUNT_COLUMNS = ["created_at", "id", "name", "email"]


def credit_totals(rows: DataFrame, settings: SummarySettings) -> DataFrame:
    """``user_id, total_us, recent_us`` from in-range rows with ``recent``.

    A gap that straddles the window cutoff is credited wholly to the later
    row, so it counts as recent exactly when that row is.

    The rows are read and shuffled once.  Each (user, time bucket) adds up its
    own gaps; the gap before its first row comes from the small table of
    buckets.
    """
    credit = lambda gap: row_credit(gap, settings.floor_us, settings.cap_us, settings.credit_first)
    in_bucket = Window.partitionBy("user_id", BUCKET).orderBy("time")
    scored = rows.select("user_id", "time", "recent", time_bucket("time", settings.bucket_us).alias(BUCKET))
    scored = scored.withColumn("_prev", F.lag("time").over(in_bucket))
    earned = F.when(F.col("_prev").isNotNull(), credit(micros_between("_prev", "time")))
    buckets = scored.groupBy("user_id", BUCKET).agg(
        F.min("time").alias("_first"),
        F.max("time").alias("_last"),
        F.sum(earned).alias("_us"),
        F.sum(F.when(F.col("recent"), earned)).alias("_recent_us"),
        F.bool_and("recent").alias("_all_recent"),  # true when the first row is recent
    )
    before = F.lag("_last").over(Window.partitionBy("user_id").orderBy(BUCKET))
    buckets = buckets.withColumn("_before", before).withColumn("_first_us", credit(micros_between("_before", "_first")))
    or_zero = lambda value: F.coalesce(value, F.lit(0).cast("long"))
    return buckets.groupBy("user_id").agg(
        F.sum(or_zero(F.col("_us")) + F.col("_first_us")).alias("total_us"),
        F.sum(or_zero(F.col("_recent_us")) + F.when(F.col("_all_recent"), F.col("_first_us")).otherwise(0)).alias("recent_us"),
    )


def device_sets(rows: DataFrame) -> DataFrame:
    """Per user: span, row count and distinct machines and installations.

    Rows are first reduced to one per user and installation, so the sets are
    built from few rows.  Lists are sorted by byte order.  Recent lists are
    NULL when the user has no recent row, and ``[]`` when its recent values are
    all NULL.
    """
    devices = rows.groupBy("user_id", "editor", "operating_system", "machine").agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("n"), F.bool_or("recent").alias("recent")
    )
    keyed = devices.withColumn("installation", installation_key())
    recent = F.col("recent")
    agg = keyed.groupBy("user_id").agg(
        F.min("first").alias("first_heartbeat"),
        F.max("last").alias("last_heartbeat"),
        F.sum("n").alias("heartbeats"),
        F.bool_or(recent).alias("any_recent"),
        F.collect_set("machine").alias("_m"),
        F.collect_set(F.when(recent, F.col("machine"))).alias("_rm"),
        F.collect_set("installation").alias("_i"),
        F.collect_set(F.when(recent, F.col("installation"))).alias("_ri"),
    )
    any_recent = F.col("any_recent")
    return agg.select(
        "user_id",
        "first_heartbeat",
        "last_heartbeat",
        "heartbeats",
        "any_recent",
        F.size("_m").cast("long").alias("known_machine_count"),
        F.array_sort("_m").alias("known_machines"),
        F.size("_rm").cast("long").alias("thirty_day_active_machine_count"),
        F.when(any_recent, F.array_sort("_rm")).alias("thirty_day_active_machines"),
        F.size("_i").cast("long").alias("known_installation_count"),
        F.array_sort("_i").alias("known_installations"),
        F.size("_ri").cast("long").alias("thirty_day_active_installation_count"),
        F.when(any_recent, F.array_sort("_ri")).alias("thirty_day_active_installations"),
    )


def user_metrics(heartbeats: DataFrame, settings: SummarySettings) -> DataFrame:
    """One row per user id with in-range rows: device sets and credit totals."""
    rows = activity_rows(heartbeats, settings)
    sets = device_sets(rows)
    totals = credit_totals(rows, settings)
    return sets.join(totals, "user_id", "inner")


def summarize(accounts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Attach per-user metrics to every account (inactive ones included)."""
    acc = accounts.select(*ACCOUNT_COLUMNS)
    joined = acc.join(metrics, acc["id"] == metrics["user_id"], "left")
    active = F.col("user_id").isNotNull()
    return joined.select(
        "created_at",
        "id",
        "name",
        "email",
        "first_heartbeat",
        "last_heartbeat",
        "known_machine_count",
        "known_machines",
        F.when(active, F.col("thirty_day_active_machine_count")).alias("thirty_day_active_machine_count"),
        "thirty_day_active_machines",
        "known_installation_count",
        "known_installations",
        F.when(active, F.col("thirty_day_active_installation_count")).alias(
            "thirty_day_active_installation_count"
        ),
        "thirty_day_active_installations",
        hours_or_zero(F.col("total_us")).alias("total_hours_logged"),
        hours_or_zero(F.col("recent_us")).alias("thirty_day_hours_logged"),
    )


def activity_summary(accounts: DataFrame, heartbeats: DataFrame, settings: SummarySettings | None = None) -> DataFrame:
    """The 16-column per-account summary over the range and its trailing window."""
    settings = (settings or SummarySettings()).validate()
    return summarize(accounts, user_metrics(heartbeats, settings))
