"""Exact percentiles of grouped values, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(counts: DataFrame, key: str, value: str, weight: str, percents: dict[str, int], width: int) -> DataFrame:
    """``key`` and, per entry of ``percents``, the smallest value that at least that
    percentage of the key's rows do not exceed.

    ``counts`` has one row per key and whole-number ``value`` with its number of rows,
    ``weight``.  Counts per span of ``width`` values tell in which span each percentile
    lies, and only the values of those spans are ordered.
    """
    counts = counts.where(F.col(value).isNotNull()).withColumn("_span", F.floor(F.col(value) / F.lit(width)))
    whole = Window.partitionBy(key)
    spans = counts.groupBy(key, "_span").agg(F.sum(weight).alias("_n"))
    spans = spans.withColumn("_upto", F.sum("_n").over(whole.orderBy("_span"))).withColumn("_total", F.sum("_n").over(whole))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p).cast("long").alias("percent")) for name, p in percents.items()]))
    spans = spans.withColumn("_p", wanted).withColumn("_rank", F.expr("(_p.percent * _total + 99) div 100"))
    spans = spans.where("_rank <= _upto and _rank > _upto - _n").select(key, "_span", F.col("_p.name").alias("_name"), (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank"))
    inside = counts.join(spans, [key, "_span"])
    upto = F.sum(weight).over(Window.partitionBy(key, "_name").orderBy(value))
    reached = inside.withColumn("_reached", upto).where("_reached >= _rank")
    return reached.groupBy(key).agg(*[F.min(F.when(F.col("_name") == name, F.col(value))).alias(name) for name in percents])
