"""How long several intervals of one owner are open at once.

Intervals are cut at the borders of time buckets, and each (owner, bucket) is
swept on its own: +1 where an interval starts, -1 where one ends, and a running
sum in between.  An owner with very many intervals is thus spread over as many
tasks as it has active buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlaps(intervals: DataFrame, owner: str, start_us: str, end_us: str, bucket_us: int) -> DataFrame:
    """Per owner: ``active_us`` with at least one interval open, ``overlap_us``
    with at least two, and the most open at once for longer than an instant
    (``peak``).  Intervals without length count for nothing."""
    start, end = F.col(start_us), F.col(end_us)
    buckets = F.sequence(F.floor(start / bucket_us), F.floor((end - 1) / bucket_us))
    cut = intervals.where(start < end).select(owner, start.alias("_s"), end.alias("_e"), F.explode(buckets).alias("_bucket"))
    opened = F.struct(F.greatest(F.col("_s"), F.col("_bucket") * bucket_us).alias("at"), F.lit(1).alias("change"))
    closed = F.struct(F.least(F.col("_e"), (F.col("_bucket") + 1) * bucket_us).alias("at"), F.lit(-1).alias("change"))
    events = cut.select(owner, "_bucket", F.inline(F.array(opened, closed)))
    events = events.groupBy(owner, "_bucket", "at").agg(F.sum("change").alias("change"))
    order = Window.partitionBy(owner, "_bucket").orderBy("at")
    swept = events.withColumn("open", F.sum("change").over(order)).withColumn("us", F.lead("at").over(order) - F.col("at"))
    lasting = lambda least: F.coalesce(F.sum(F.when(F.col("open") >= least, F.col("us"))), F.lit(0)).cast("bigint")
    return swept.groupBy(owner).agg(lasting(1).alias("active_us"), lasting(2).alias("overlap_us"), F.max("open").cast("bigint").alias("peak"))
