"""Readers for the input tables.

Each reader takes a location and returns a DataFrame with the declared
schema.  Parquet (one file or a folder of files) is the default; any other
Spark source works through ``fmt``/``options``, and relational sources go
through :func:`read_jdbc`, which reads in parallel slices of a numeric or
time column instead of one serial cursor.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsesync.sources import schemas


TEXT_FORMATS = ("csv", "json")


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    path: str,
    schema,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``path`` with ``schema``.

    Files that carry a schema must have every declared column with its type;
    text files must parse in every row.  Anything else raises an error, because
    a missing column would otherwise read as NULL.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt in TEXT_FORMATS:
        return reader.option("mode", "FAILFAST").schema(schema).load(path)
    stored = {f.name: f.dataType for f in reader.load(path).schema.fields}
    wrong = [f.name for f in schema.fields if stored.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{path}: columns missing or of another type: {', '.join(wrong)}")
    return reader.schema(schema).load(path)


def read_accounts(spark: SparkSession, path: str, **kw) -> DataFrame:
    return read_table(spark, path, schemas.ACCOUNTS, **kw)


def read_heartbeats(spark: SparkSession, path: str, **kw) -> DataFrame:
    return read_table(spark, path, schemas.HEARTBEATS, **kw)


def read_sync_records(spark: SparkSession, path: str, **kw) -> DataFrame:
    return read_table(spark, path, schemas.SYNC_RECORDS, **kw)


def read_sync_runs(spark: SparkSession, path: str, **kw) -> DataFrame:
    return read_table(spark, path, schemas.SYNC_RUNS, **kw)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema,
    partition_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int = 1,
    properties: dict[str, str] | None = None,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read a database table in ``num_partitions`` parallel range slices, or in
    one per condition of ``predicates``, which then also filter the rows.

    With ``partition_column`` (a numeric, date or timestamp column) and its
    bounds, each task reads one slice; the bounds only shape the slices, no
    row is filtered out.  The result is cast to ``schema``.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    # zone-less times need no cast, so filters on them reach the database; Spark
    # cannot cut slices by them, though
    by_time = partition_column in [f.name for f in schema.fields if f.dataType.typeName() == "timestamp_ntz"]
    reader = reader.option("preferTimestampNTZ", str(not by_time).lower())
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", str(num_partitions))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.jdbc(url, table, predicates=predicates) if predicates else reader.load()
    return conform(df, schema)


def time_slices(column: str, start: datetime, end: datetime, n: int) -> list[str]:
    """``n`` conditions that cut ``start <= column <= end`` into equal spans."""
    stamp = lambda k: f"{{ts '{start + (end - start) * k / n}'}}"
    return [f"{column} >= {stamp(k)} AND {column} {'<=' if k == n - 1 else '<'} {stamp(k + 1)}" for k in range(n)]


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast ``df``'s columns to ``schema`` (case-insensitive names)."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            raise ValueError(f"missing column {field.name!r}")
        cols.append(F.col(source).cast(field.dataType).alias(field.name))
    return df.select(*cols)


@dataclass(frozen=True)
class TableFrames:
    """Input tables that are frames already, such as those of :func:`read_jdbc`."""

    accounts: DataFrame
    heartbeats: DataFrame
    sync_records: DataFrame


def database_tables(spark: SparkSession, url: str, start: datetime, end: datetime, slices: int = 8, properties: dict[str, str] | None = None) -> TableFrames:
    """The tables of a database: only the heartbeats of the range are read, in
    ``slices`` parallel spans of time."""
    read = lambda name, schema, **how: read_jdbc(spark, url, name, schema, properties=properties, **how)
    return TableFrames(
        read("accounts", schemas.ACCOUNTS),
        read("heartbeats", schemas.HEARTBEATS, predicates=time_slices('"time"', start, end, slices)),
        read("sync_records", schemas.SYNC_RECORDS),
    )


class Tables:
    """The input tables of one source folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def path(self, name: str) -> str:
        return table_path(self.source_dir, name)

    @property
    def accounts(self) -> DataFrame:
        return read_accounts(self.spark, self.path("accounts"))

    @property
    def heartbeats(self) -> DataFrame:
        return read_heartbeats(self.spark, self.path("heartbeats"))

    @property
    def sync_records(self) -> DataFrame:
        return read_sync_records(self.spark, self.path("sync_records"))

    @property
    def sync_runs(self) -> DataFrame:
        return read_sync_runs(self.spark, self.path("sync_runs"))
