"""Writing job outputs as Parquet tables.

Each run writes a new folder and readers are handed that folder only after
the write job has committed, so an older output stays readable while a new
one is being written.  Existing folders are never overwritten or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsesync.runtime import new_output_dir


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` to a new Parquet folder ``path`` (fails if it exists)."""
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish(
    spark: SparkSession,
    df: DataFrame,
    job: str,
    output_dir: str | None = None,
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` as the output of ``job`` and return the written table.

    ``output_dir`` defaults to a fresh folder under the shared checkpoint
    folder.  The returned frame reads the committed files, so later actions
    on it do not recompute the job.
    """
    path = output_dir or new_output_dir(spark, job)
    schema = df.schema
    write_table(df, path, partition_by=partition_by, options=options)
    read = spark.read.parquet(path)
    # restore the column order of the computed frame (partition columns
    # are appended last by the reader)
    return read.select(*[c.name for c in schema.fields])
