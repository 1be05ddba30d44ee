"""How long activity takes to reach a sync run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsesync.functions.timefns import epoch_micros, utc_day
from pulsesync.operators.asof import with_next_index
from pulsesync.operators.ranges import activity_rows, positioned
from pulsesync.operators.ranks import exact_percentiles
from pulsesync.settings import MICROS_PER_SECOND, SummarySettings
from pulsesync.sources.readers import Tables
from pulsesync.sources.tables import publish


def _starts(runs: DataFrame) -> DataFrame:
    """Each distinct start of a run with ``pick_us``, the first start from then on
    that did not fail."""
    worked = F.bool_or(~F.col("status").eqNullSafe("failed"))
    starts = positioned(runs.groupBy("started_at").agg(worked.alias("worked")), order=("started_at",))
    starts = starts.select(epoch_micros("started_at").alias("point_us"), (F.col("position") - 1).alias("k"), "worked")
    # one row per run, whatever the amount of activity
    later = Window.orderBy("k").rowsBetween(0, Window.unboundedFollowing)
    return starts.select("point_us", "k", F.min(F.when(F.col("worked"), F.col("point_us"))).over(later).alias("pick_us"))


def publication_delay(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Per UTC day: heartbeats, how many no run picked up or a failed run postponed,
    and the median, 99th percentile and maximum of the time until they were picked up.

    The first run that starts after a heartbeat arrived and does not fail picks it up.
    """
    settings = (settings or SummarySettings()).validate()
    tables = Tables(spark, source_dir)
    starts = publish(spark, _starts(tables.sync_runs), "run_starts")
    rows = activity_rows(tables.heartbeats, settings, columns=["id", "user_id", "time", "created_at"])
    rows = rows.join(tables.accounts.select(F.col("id").alias("user_id")), "user_id", "left_semi").dropDuplicates(["id"])
    rows = rows.select(utc_day("time").alias("day"), epoch_micros("time").alias("at"), epoch_micros("created_at").alias("arrived"))
    if starts.isEmpty():
        rows = rows.withColumns({"point_us": F.lit(None).cast("bigint"), "pick_us": F.lit(None).cast("bigint")})
    else:
        rows = with_next_index(rows, F.col("arrived"), starts).join(starts, "k", "left")
    # a run that started earlier, but did not pick the row up, failed
    postponed = F.count(F.when(F.col("point_us") < F.col("pick_us"), 1))
    counts = rows.groupBy("day", (F.col("pick_us") - F.col("at")).alias("delay_us")).agg(F.count("*").alias("n"), postponed.alias("postponed"))
    counts = publish(spark, counts, "delays")

    days = counts.groupBy("day").agg(
        F.sum("n").alias("heartbeats"),
        F.coalesce(F.sum(F.when(F.col("delay_us").isNull(), F.col("n"))), F.lit(0)).alias("not_picked_up"),
        F.sum("postponed").alias("postponed"),
        F.max("delay_us").alias("max_delay_us"),
    )
    percentiles = exact_percentiles(counts, "day", "delay_us", "n", {"median_delay_us": 50, "p99_delay_us": 99}, MICROS_PER_SECOND)
    return days.join(percentiles, "day", "left").select("day", "heartbeats", "not_picked_up", "postponed", "median_delay_us", "p99_delay_us", "max_delay_us")
