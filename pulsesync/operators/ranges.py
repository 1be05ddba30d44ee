"""Row filters on the reporting range, the trailing window and cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsesync.runtime import new_output_dir
from pulsesync.functions.timefns import ntz
from pulsesync.settings import SummarySettings

# Columns the activity jobs read from the heartbeat table.
ACTIVITY_COLUMNS = ["user_id", "time", "editor", "operating_system", "machine"]


def in_range(df: DataFrame, settings: SummarySettings, time: str = "time") -> DataFrame:
    """Rows with ``start <= time <= end``.

    The predicate is on the raw column against constant literals, so it
    reaches the Parquet scan as a pushed filter.
    """
    return df.where((F.col(time) >= ntz(settings.start)) & (F.col(time) <= ntz(settings.end)))


def is_recent(settings: SummarySettings, time: str = "time") -> Column:
    """True for rows inside the trailing window: ``time >= as_of - window``."""
    return F.col(time) >= ntz(settings.cutoff)


def activity_rows(heartbeats: DataFrame, settings: SummarySettings, columns=None) -> DataFrame:
    """In-range heartbeats with a user id, with a ``recent`` flag.

    Whether ``user_id`` names an account is checked later, after the rows
    have been reduced per user, so the large table is never shuffled just to
    drop a few orphans.
    """
    cols = list(columns or ACTIVITY_COLUMNS)
    rows = in_range(heartbeats, settings).where(F.col("user_id").isNotNull())
    return rows.select(*cols).withColumn("recent", is_recent(settings))


def cohort(accounts: DataFrame, limit: int = 500, offset: int = 0) -> DataFrame:
    """Accounts at positions ``offset+1 .. offset+limit`` in sign-up order."""
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must be >= 0")
    return positioned(accounts).where(
        (F.col("position") > F.lit(offset)) & (F.col("position") <= F.lit(offset + limit))
    )


def positioned(accounts: DataFrame, order=("created_at", "id")) -> DataFrame:
    """Every account column plus its sign-up ``position`` (1-based rank by
    ``order``, which must be unique per row).

    The rank comes from ``zipWithIndex``-style numbering of a globally sorted
    frame: sort (range-partitioned), count rows per partition, then add the
    running offset of earlier partitions.  This never gathers all accounts
    into one task, unlike an un-partitioned window.
    """
    ordered = accounts.orderBy(*order)
    with_part = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id()
    )
    # a second sort may cut its partitions elsewhere, so both steps below read
    # this one copy
    path = new_output_dir(accounts.sparkSession, "positions")
    with_part.write.parquet(path)
    with_part = accounts.sparkSession.read.schema(with_part.schema).parquet(path)
    # monotonically_increasing_id encodes the partition in its upper bits;
    # the row's place inside its partition is the id minus the partition base.
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_before")
    base = F.shiftleft(F.col("_part").cast("long"), 33)
    numbered = with_part.join(F.broadcast(offsets), "_part").withColumn(
        "position", F.col("_before") + (F.col("_local") - base) + F.lit(1)
    )
    return numbered.drop("_part", "_local", "_before")
