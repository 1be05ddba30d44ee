"""How each account's published hours grew from run to run, late heartbeats included.

Hours have two time axes: when the work was done, and by which run its heartbeats
had arrived.  Nothing is recomputed per run.  A heartbeat that arrives changes the
total only by what it does to its neighbours of that moment: it earns its own gap
and shortens the next one.  So every heartbeat gets one change, dated with the first
run that could see it, and a running sum gives the total at every run.

Neighbours further away than the cap act like none at all.  Heartbeats are
therefore streamed per account and time bucket, with a margin of one cap on both
sides, and a busy account is spread over its active buckets.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsesync.functions.credit import to_hours
from pulsesync.functions.timefns import epoch_micros
from pulsesync.operators.asof import with_next_index
from pulsesync.operators.ranges import activity_rows, positioned
from pulsesync.settings import SummarySettings
from pulsesync.sources.readers import Tables
from pulsesync.sources.tables import publish

HISTORY = "id string, valid_from timestamp_ntz, valid_to timestamp_ntz, total_hours_logged double, new_heartbeats bigint, late_heartbeats bigint"

def _changes(rows: Iterator[tuple], floor_us: int, cap_us: int) -> Iterator[tuple[str, int, int]]:
    """(account, run, change of its credit) for every heartbeat outside the margins.

    ``rows`` (account, bucket, time, run, copies, inside) come sorted by account,
    bucket and time."""
    credit = lambda gap: max(floor_us, min(gap, cap_us))
    for (user, _), group in groupby(rows, itemgetter(0, 1)):
        # those that a later row may still follow directly, in order of time and of arrival
        waiting: deque[tuple] = deque()
        for _, _, at, run, copies, inside in chain(group, [(None, None, math.inf, -1, 0, False)]):
            while waiting:
                first = waiting[0][0] < at - cap_us
                # rows that arrived later than this one went in before it
                if not first and waiting[-1][1] <= run:
                    break
                time, arrived, number, counts, before = waiting.popleft() if first else waiting.pop()
                change = cap_us if before is None else credit(time - before)
                if not first:
                    change += credit(at - time) - (cap_us if before is None else credit(at - before))
                if counts:
                    yield user, arrived, change + (number - 1) * floor_us
            waiting.append((at, run, copies, inside, waiting[-1][0] if waiting else None))


def _change_batches(floor_us: int, cap_us: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
        changes = _changes(rows, floor_us, cap_us)
        while some := list(islice(changes, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some, strict=True)], names=["user_id", "k", "change"])

    return run


def published_hours_history(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None, output_dir: str | None = None) -> DataFrame:
    """One row per account and stretch of run clocks with equal total hours, with
    the heartbeats that arrived for its first clock and how many of them were late."""
    settings = (settings or SummarySettings()).validate()
    tables = Tables(spark, source_dir)
    clocks = positioned(tables.sync_runs.select("as_of").distinct(), order=("as_of",))
    clocks = publish(spark, clocks.select("as_of", epoch_micros("as_of").alias("point_us"), (F.col("position") - 1).alias("k")), "run_clocks")
    last_k = clocks.agg(F.max("k")).first()[0]
    if last_k is None:
        return spark.createDataFrame([], HISTORY)

    # the first clock at or after a row's arrival
    rows = activity_rows(tables.heartbeats, settings, columns=["user_id", "time", "created_at"])
    rows = rows.select("user_id", epoch_micros("time").alias("at"), epoch_micros("created_at").alias("arrived"))
    rows = with_next_index(rows, F.col("arrived"), clocks).where(F.col("k") <= last_k)
    rows = publish(spark, rows.groupBy("user_id", "at", "k").agg(F.count("*").alias("copies")), "arrivals")

    cap, width = settings.cap_us, settings.bucket_us
    buckets = F.sequence(F.floor((F.col("at") - cap) / width), F.floor((F.col("at") + cap) / width))
    spread = rows.select("user_id", F.explode(buckets).alias("bucket"), "at", "k", "copies")
    spread = spread.withColumn("inside", F.col("bucket") == F.floor(F.col("at") / width))
    changes = spread.repartition("user_id", "bucket").sortWithinPartitions("user_id", "bucket", "at", "k").mapInArrow(
        _change_batches(settings.floor_us, cap), "user_id string, k bigint, change bigint"
    )
    credit = changes.groupBy("user_id", "k").agg(F.sum("change").alias("us"))

    before = clocks.select((F.col("k") + 1).alias("k"), F.col("point_us").alias("previous_us"))
    late = F.sum(F.when(F.col("at") <= F.col("previous_us"), F.col("copies")))
    counts = rows.join(before, "k", "left").groupBy("user_id", "k").agg(F.sum("copies").alias("new"), late.alias("late"))
    # every account has a value at the first clock
    zero = F.lit(0).cast("bigint")
    accounts = tables.accounts.select(F.col("id").alias("user_id"))
    known = credit.join(counts, ["user_id", "k"]).join(accounts, "user_id", "left_semi").unionByName(accounts.select("user_id", zero.alias("k"), zero.alias("us"), zero.alias("new"), zero.alias("late")))
    steps = known.groupBy("user_id", "k").agg(F.sum("us").alias("us"), F.sum("new").alias("new"), F.coalesce(F.sum("late"), zero).alias("late"))

    order = Window.partitionBy("user_id").orderBy("k")
    steps = steps.withColumn("hours", to_hours(F.sum("us").over(order))).withColumn("earlier", F.lag("hours").over(order))
    steps = steps.where(F.col("earlier").isNull() | (F.col("earlier") != F.col("hours"))).join(clocks.select("k", "as_of"), "k")
    history = steps.select(
        F.col("user_id").alias("id"),
        F.col("as_of").alias("valid_from"),
        F.lead("as_of").over(order).alias("valid_to"),
        F.col("hours").alias("total_hours_logged"),
        F.col("new").alias("new_heartbeats"),
        F.col("late").alias("late_heartbeats"),
    )
    return publish(spark, history, "hours_history", output_dir)
