"""As-of lookup: for each row, the last point of a small sorted schedule at
or before a value of the row.

A schedule (run clocks, say) is a short table of ``(point, index)`` sorted
by both.  Finding, for every one of billions of rows, the last point at or
before ``x`` is an inequality join; done naively it pairs each row with
every earlier point.  Here the schedule is turned into an hourly calendar
instead -- one row per hour between its first and last point, carrying the
index of the last point at or before the start of that hour -- and rows are
matched to it by an equality on their hour.  Points that do not fall on the
hour are kept per hour in a short list and checked against the exact value.
The calendar grows with the span of the schedule, not with the data, and is
broadcast once its row count is checked; the big side is never shuffled for
the lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


HOUR_US = 3_600_000_000


def _hour_floor(us: Column) -> Column:
    return F.floor(us / F.lit(HOUR_US)).cast("long")


def _hour_ceil(us: Column) -> Column:
    return F.ceil(us / F.lit(HOUR_US)).cast("long")


def hourly_calendar(points: DataFrame, point_us: str = "point_us", index: str = "k") -> DataFrame:
    """``hour, k_at, inside`` for every hour from the first point's to the
    last point's: ``k_at`` is the index of the last point at or before the
    hour's start (NULL before the first point); ``inside`` lists the points
    strictly inside that hour as ``(point_us, k)`` structs."""
    p = points.select(F.col(point_us).alias("_a"), F.col(index).alias("_k"))
    nxt = p.select(F.col("_a").alias("_next_a"), (F.col("_k") - 1).alias("_k"))
    spans = p.join(nxt, "_k", "left")
    start = _hour_ceil(F.col("_a"))
    stop = F.coalesce(_hour_ceil(F.col("_next_a")) - 1, start)
    owned = spans.select(
        F.col("_k").alias("k_at"),
        F.explode(F.when(start <= stop, F.sequence(start, stop)).otherwise(F.array().cast("array<long>"))).alias(
            "hour"
        ),
    )
    off_hour = p.where(F.col("_a") % F.lit(HOUR_US) != 0).groupBy(_hour_floor(F.col("_a")).alias("hour")).agg(
        F.collect_list(F.struct(F.col("_a").alias("point_us"), F.col("_k").alias("k"))).alias("inside")
    )
    return owned.join(off_hour, "hour", "full")


def with_asof_index(
    df: DataFrame,
    x_us: Column,
    points: DataFrame,
    point_us: str = "point_us",
    index: str = "k",
    out: str = "k",
) -> DataFrame:
    """Add ``out``: the index of the last schedule point ``<= x_us``.

    Rows before the first point are dropped (no point applies to them);
    rows after the last point get the last index.  ``points`` must be sorted
    consistently (index ascending with the point).  Spark's size
    threshold decides whether the hourly calendar is broadcast.
    """
    bounds = points.agg(F.max(point_us).alias("_last_us"), F.max(index).alias("_last_k"))
    calendar = hourly_calendar(points, point_us, index)
    staged = df.withColumn("_x", x_us).crossJoin(F.broadcast(bounds))
    staged = staged.withColumn("_xc", F.least(F.col("_x"), F.col("_last_us"))).withColumn(
        "_hour", _hour_floor(F.col("_xc"))
    )
    joined = staged.join(calendar.withColumnRenamed("hour", "_hour"), "_hour", "left")
    inside_k = F.array_max(
        F.transform(F.filter(F.col("inside"), lambda s: s["point_us"] <= F.col("_xc")), lambda s: s["k"])
    )
    k = F.when(F.col("_x") >= F.col("_last_us"), F.col("_last_k")).otherwise(
        F.coalesce(inside_k, F.col("k_at"))
    )
    kept = joined.withColumn("_k_out", k).where(F.col("_k_out").isNotNull())
    return kept.drop("_x", "_xc", "_hour", "_last_us", "_last_k", "k_at", "inside").withColumnRenamed("_k_out", out)


def with_next_index(df: DataFrame, x_us: Column, points: DataFrame, out: str = "k") -> DataFrame:
    """Add ``out``: the index, from 0, of the first schedule point ``>= x_us``; one
    more than the last index if there is none.  ``points`` is not empty."""
    first_us = points.agg(F.min("point_us")).first()[0]
    # the last point before x comes just before the one wanted
    staged = with_asof_index(df.withColumn("_value", x_us), F.greatest(F.col("_value") - 1, F.lit(first_us)), points, out="_before")
    k = F.when(F.col("_value") <= first_us, F.lit(0).cast("bigint")).otherwise(F.col("_before") + 1)
    return staged.withColumn(out, k).drop("_value", "_before")
