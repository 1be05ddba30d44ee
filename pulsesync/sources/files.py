"""Listing folders, and removing those that a run has made itself."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _located(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of what ``folder`` holds; none if it does not exist."""
    files, path = _located(spark, folder)
    return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []


class OwnFolders:
    """Folders named and made in this run, of which only the newest ``keep`` stay.

    The one before the newest stays for readers that still use it.  Folders of
    earlier runs are never removed.
    """

    def __init__(self, spark: SparkSession, keep: int = 2):
        self.spark = spark
        self.keep = keep
        self.made: list[str] = []

    def new(self, parent: str, number: int) -> str:
        """A folder name that sorts by ``number``."""
        self.made.append(f"{parent}/{number:012d}-{uuid.uuid4().hex}")
        return self.made[-1]

    def trim(self) -> None:
        """To be called once the newest folder is complete."""
        while len(self.made) > self.keep:
            files, path = _located(self.spark, self.made.pop(0))
            files.delete(path, True)
