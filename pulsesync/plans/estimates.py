"""Approximate dashboards: sketch-based distinct counts and quantiles.

Each estimate is one aggregation whose partial state per task is a small
fixed-size sketch (HyperLogLog++ for distinct counts, a Greenwald-Khanna
summary for quantiles).  Rows are first reduced per user, and only then checked
against the accounts, so the heartbeats are never shuffled to drop a few ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsesync.functions.credit import to_hours
from pulsesync.functions.keys import installation_key
from pulsesync.functions.timefns import utc_day
from pulsesync.operators.activity import credit_totals
from pulsesync.operators.gaps import distinct_time_gaps
from pulsesync.operators.ranges import activity_rows
from pulsesync.settings import SummarySettings
from pulsesync.sources.readers import Tables

# Relative standard deviation of the distinct-count sketches: about 1%, so
# an estimate within 5% of the exact count is a 5-sigma event.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]


def _of_accounts(df: DataFrame, accounts: DataFrame, key: str = "user_id") -> DataFrame:
    return df.join(accounts.select(F.col("id").alias(key)), key, "left_semi")


def approx_daily_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """``day, active_accounts``: estimated distinct accounts per UTC day of
    heartbeat time, over every heartbeat of a known account."""
    tables = Tables(spark, source_dir)
    days = tables.heartbeats.select("user_id", utc_day("time").alias("day")).distinct()
    return _of_accounts(days, tables.accounts).groupBy("day").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("active_accounts")
    )


def approx_distinct_installations(
    spark: SparkSession, source_dir: str, settings: SummarySettings | None = None
) -> DataFrame:
    """One row: estimated distinct machines and installations in the range."""
    s = (settings or SummarySettings()).validate()
    tables = Tables(spark, source_dir)
    devices = activity_rows(tables.heartbeats, s).select("user_id", "editor", "operating_system", "machine").distinct()
    return _of_accounts(devices, tables.accounts).agg(
        F.approx_count_distinct("machine", DISTINCT_RSD).cast("double").alias("machines"),
        F.approx_count_distinct(installation_key(), DISTINCT_RSD).cast("double").alias("installations"),
    )


def _quantile_row(values: DataFrame, column: str, names: list[str], count_name: str) -> DataFrame:
    q = F.percentile_approx(F.col(column).cast("double"), QUANTILES, QUANTILE_ACCURACY)
    agg = values.agg(q.alias("_q"), F.count(F.col(column)).alias(count_name))
    return agg.select(*[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)], count_name)


def approx_gap_quantiles(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Estimated 50th/90th/99th percentile of the gaps between a user's
    distinct in-range heartbeat times, and the exact number of gaps."""
    s = (settings or SummarySettings()).validate()
    tables = Tables(spark, source_dir)
    gaps = distinct_time_gaps(activity_rows(tables.heartbeats, s, columns=["user_id", "time"]), s)
    gaps = _of_accounts(gaps.where(F.col("gap_us").isNotNull()), tables.accounts)
    return _quantile_row(gaps, "gap_us", ["p50_us", "p90_us", "p99_us"], "gaps")


def approx_hours_quantiles(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Estimated 50th/90th/99th percentile of hours logged over accounts with
    in-range activity, and the exact number of such accounts."""
    s = (settings or SummarySettings()).validate()
    tables = Tables(spark, source_dir)
    totals = credit_totals(activity_rows(tables.heartbeats, s), s)
    hours = _of_accounts(totals, tables.accounts).select(to_hours(F.col("total_us")).alias("hours"))
    return _quantile_row(hours, "hours", ["p50", "p90", "p99"], "active_accounts")


def heavy_hitter_machines(
    spark: SparkSession, source_dir: str, k: int = 20, settings: SummarySettings | None = None
) -> DataFrame:
    """The ``k`` machine names carrying the most in-range heartbeats.

    Counting per machine is exact: the partial aggregation leaves one
    counter per machine and task before the shuffle, which is what a
    frequency sketch would ship too, and the top ``k`` is taken without a
    global sort.
    """
    s = (settings or SummarySettings()).validate()
    tables = Tables(spark, source_dir)
    rows = activity_rows(tables.heartbeats, s, columns=["user_id", "time", "machine"]).where(F.col("machine").isNotNull())
    per_user = rows.groupBy("user_id", "machine").agg(F.count(F.lit(1)).alias("n"))
    counts = _of_accounts(per_user, tables.accounts).groupBy("machine").agg(F.sum("n").alias("heartbeats"))
    return counts.orderBy(F.col("heartbeats").desc(), F.col("machine")).limit(k)
