"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pulsesync.runtime import new_output_dir


def written(frame: DataFrame, step: str) -> DataFrame:
    """``frame`` written below the shared folder and read back.

    Later steps then start from files that outlive lost executors, and Spark
    knows the table's real size when it plans their joins.
    """
    path = new_output_dir(frame.sparkSession, step)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
