"""Exactly-once micro-batch writes on plain Parquet folders.

Structured Streaming may run a micro-batch again after a failure: the
checkpoint records a batch as done only after ``foreachBatch`` returns.  A
batch therefore writes its rows tagged with ``(batch, attempt)`` and, when
every write of the batch has finished, one commit marker row.  Readers see
only rows whose ``(batch, attempt)`` has a marker; a replayed batch that
finds its marker does nothing, and one that does not writes a new attempt,
the unmarked rows of the failed attempt staying invisible.

Markers are one tiny row per batch, so the marker table stays small next to
the data; readers broadcast it into their semi-join while its row count is
under the broadcast limit.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pulsesync.sources.files import names_in

MARKERS = "_commits"
TAGS = [StructField("batch", LongType()), StructField("attempt", StringType())]


class BatchLog:
    """Tables written by micro-batches under ``root``, with commit markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: StructType) -> DataFrame | None:
        full = StructType(list(schema.fields) + TAGS)
        try:
            return self.spark.read.schema(full).parquet(self.path(name))
        except AnalysisException:
            return None

    def markers(self) -> DataFrame:
        found = self._read(MARKERS, StructType([]))
        if found is None:
            return self.spark.createDataFrame([], StructType(TAGS))
        return found

    def committed(self, batch_id: int) -> bool:
        """Batches commit in order, so a later one stands for all before it."""
        return not self.markers().where(F.col("batch") >= F.lit(batch_id)).isEmpty()

    def begin(self, batch_id: int) -> str | None:
        """A new attempt token, or None when the batch is already committed."""
        if self.committed(batch_id):
            return None
        return "a" + uuid.uuid4().hex

    def write(
        self,
        name: str,
        df: DataFrame,
        batch_id: int,
        attempt: str,
        partition_by: list[str] | None = None,
    ) -> None:
        if partition_by:  # a few files a folder, and several tasks for a large one
            df = df.hint("rebalance", *partition_by)
        tagged = df.withColumn("batch", F.lit(batch_id).cast("long")).withColumn("attempt", F.lit(attempt))
        tagged.write.mode("append").partitionBy(*(partition_by or []), "batch", "attempt").parquet(self.path(name))

    def commit(self, batch_id: int, attempt: str) -> None:
        marker = self.spark.createDataFrame([(batch_id, attempt)], StructType(TAGS))
        marker.coalesce(1).write.mode("append").parquet(self.path(MARKERS))

    def read(self, name: str, schema: StructType, keep_tags: bool = False) -> DataFrame:
        """Committed rows of table ``name`` (empty if nothing was written)."""
        found = self._read(name, schema)
        if found is None:
            empty = self.spark.createDataFrame([], StructType(list(schema.fields) + (TAGS if keep_tags else [])))
            return empty.limit(0)  # tells the optimizer, which then drops joins with it
        rows = found.join(self.markers(), ["batch", "attempt"], "left_semi")
        return rows if keep_tags else rows.drop("batch", "attempt")


def newest_log(spark: SparkSession, parent: str) -> BatchLog | None:
    """The log in the last folder of ``parent`` that holds a committed batch."""
    for name in reversed(names_in(spark, parent)):
        log = BatchLog(spark, f"{parent}/{name}")
        if any(part.startswith("part-") for part in names_in(spark, log.path(MARKERS))):
            return log
    return None
