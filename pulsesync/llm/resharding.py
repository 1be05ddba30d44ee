"""Resharding that moves the fewest bytes.

Old shard sizes and new capacities form a transport problem: a byte that stays
costs nothing, one that moves costs one.  A shard can keep at most the smaller
of its size and its capacity, so keeping exactly that is a minimum-cost flow,
and any match of what is left over with what is free completes it.  The match
takes the largest first, so that few pairs of shards exchange data.

Only the shards' totals reach the driver.  Inside an old shard, documents are
ordered by hashed blocks; a document's place in that order, in bytes, decides
whether it stays or where it goes, so a shard of any size is cut by many tasks.
The shards that gain or lose data are written anew; the others are left alone.

Defined cases: a null text has no bytes.  Every document counts one byte more
than its text, so that even empty ones spread out.  A null old shard is new
data, which always moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsesync.llm.tables import written
from pulsesync.runtime import new_output_dir

BLOCK_ROWS = 20_000  # documents that one task orders, on average


def transfers(sizes: dict[int, int], capacities: dict[int, int]) -> list[tuple[int, int, int]]:
    """(old shard, new shard, bytes) of a flow that moves the fewest bytes.

    Both sides must have the same total.
    """
    if sum(sizes.values()) != sum(capacities.values()):
        raise ValueError("sizes and capacities differ in total")
    flow = [(s, s, min(n, capacities.get(s, 0))) for s, n in sizes.items()]
    spare = {s: n - min(n, capacities.get(s, 0)) for s, n in sizes.items()}
    free = {s: n - min(n, sizes.get(s, 0)) for s, n in capacities.items()}
    while any(spare.values()):
        old = max(spare, key=lambda s: (spare[s], -s))
        new = max(free, key=lambda s: (free[s], -s))
        moved = min(spare[old], free[new])
        flow.append((old, new, moved))
        spare[old] -= moved
        free[new] -= moved
    return [f for f in flow if f[2]]


def even_capacities(total: int, shards: int) -> dict[int, int]:
    return {s: total * (s + 1) // shards - total * s // shards for s in range(shards)}


def resharded(docs: DataFrame, old_shard_col: str, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents' columns with ``size``, the new ``shard`` and ``slot``, the
    place in the shard, counted from zero.

    Changed shards are written below the shared folder, one folder each, and
    the result reads them from there.
    """
    names = docs.columns
    rows = docs.select(
        F.struct(*names).alias("doc"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.col(old_shard_col).cast("int"), F.lit(-1)).alias("old"),
        F.xxhash64(id_col, text_col).alias("hash"),
    )
    count = rows.count()
    blocks = max(1, count // BLOCK_ROWS)
    rows = rows.withColumn("block", F.pmod("hash", F.lit(blocks)).cast("int"))
    sums = written(rows.groupBy("old", "block").agg(F.sum("size").alias("bytes")), "resharding/blocks")
    sizes = {r[0]: r[1] for r in sums.groupBy("old").agg(F.sum("bytes")).collect()}  # one row per old shard
    flow = transfers(sizes, even_capacities(sum(sizes.values()), shards))

    # one interval of an old shard's bytes for every transfer, the kept ones first
    ends, intervals = dict.fromkeys(sizes, 0), []
    for old, new, moved in flow:
        intervals.append((old, ends[old], ends[old] + moved, new))
        ends[old] += moved
    routes = docs.sparkSession.createDataFrame(intervals, "old int, low long, high long, shard int")
    before = Window.partitionBy("old").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("old", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base"))

    in_block = Window.partitionBy("old", "block").orderBy("hash")
    placed = rows.withColumn("upto", F.sum("size").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(bases, ["old", "block"]).withColumn("middle", F.col("base") + F.col("upto") - F.expr("size div 2") - 1)
    # fewer routes than old and new shards together
    placed = placed.join(F.broadcast(routes), ["old"]).where("middle >= low and middle < high")
    place = Window.partitionBy("old", "block", "shard").orderBy("hash")
    placed = placed.select("doc", "size", "old", "block", "shard", (F.row_number().over(place) - 1).alias("place"))

    changed = sorted({s for old, new, _ in flow if old != new for s in (old, new)})
    path = new_output_dir(docs.sparkSession, "resharding/shards")
    placed.where(F.col("shard").isin(changed)).write.partitionBy("shard").parquet(path)
    stored = docs.sparkSession.read.schema(placed.schema).parquet(path) if changed else placed.limit(0)
    stored = stored.select(placed.columns).unionByName(placed.where(~F.col("shard").isin(changed)))

    held = stored.groupBy("shard", "old", "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("old", "block").rowsBetween(Window.unboundedPreceding, -1)
    first = held.select("shard", "old", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    first = written(first, "resharding/slots")  # Spark then sees how small it is and leaves the texts in place
    return stored.join(first, ["shard", "old", "block"]).select("doc.*", "size", "shard", (F.col("first") + F.col("place")).alias("slot"))


def evenly_sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """The corpus, laid out by source in ten shards, moved to equal ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    docs = docs.select("doc_id", "text", F.pmod(F.xxhash64("source"), F.lit(10)).alias("source_shard"))
    return resharded(docs, "source_shard", shards).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
