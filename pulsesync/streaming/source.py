"""The heartbeat stream and the runner shared by the streaming jobs."""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulsesync.sources import schemas
from pulsesync.sources.readers import read_heartbeats


def heartbeat_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1000, fmt: str = "parquet") -> DataFrame:
    """Heartbeat files arriving under ``path`` (a folder or a glob), read
    with the declared schema, oldest file first.

    Files that are there already must have every declared column with its type;
    otherwise the stream does not start."""
    try:
        read_heartbeats(spark, path, fmt=fmt)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # nothing has arrived yet
            raise
    return (
        spark.readStream.format(fmt)
        .schema(schemas.HEARTBEATS)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .option("latestFirst", "false")
        .load(path)
    )


def run_batches(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Apply ``process`` to every micro-batch, keeping progress in
    ``checkpoint``.

    With ``available_now`` the query drains what has arrived and stops
    (scheduled runs); otherwise it keeps running on ``processing_time``
    triggers and the caller owns the returned query.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()
