"""Shaping summaries into published fields and writing them to the target.

* :func:`to_payload` maps a summary row to the thirteen published fields.
* :func:`apply_updates` is the update-only merge into a target snapshot.
* :func:`send_batches` delivers updates in calls of bounded size and
  returns one delivery status per record.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsesync.functions.payload import clean_json_list, zero_to_null
from pulsesync.functions.timefns import sync_stamp
from pulsesync.sources.schemas import COUNT_FIELDS, HOURS_FIELDS, LIST_FIELDS, PUBLISHED_FIELDS


def to_payload(summary: DataFrame, as_of: datetime, prefix: str = "") -> DataFrame:
    """``id`` and the thirteen published fields of each summary row.

    Counts and hours publish 0 as NULL; lists are cleaned and serialized as
    indented JSON text (NULL when empty); every row carries the sync stamp
    of ``as_of``.
    """
    cols = [F.col("id")]
    for field in PUBLISHED_FIELDS:
        if field == "last_synced_from_db":
            value = sync_stamp(as_of)
        elif field in COUNT_FIELDS or field in HOURS_FIELDS:
            value = zero_to_null(F.col(field))
        elif field in LIST_FIELDS:
            value = clean_json_list(F.col(field))
        else:
            value = F.col(field)
        cols.append(value.alias(prefix + field))
    return summary.select(*cols)


def apply_updates(
    snapshot: DataFrame,
    updates: DataFrame,
    fields: list[str] = PUBLISHED_FIELDS,
    key: str = "record_id",
) -> DataFrame:
    """Update-only merge: records in ``updates`` take its values for
    ``fields`` (a NULL overwrites); every other column and record is kept.

    Never inserts or deletes: the result has exactly the snapshot's rows.
    Applying the same updates twice gives the same snapshot.  ``updates``
    must be unique on ``key``.
    """
    upd = updates.select(
        F.col(key).alias("_key"),
        F.lit(True).alias("_hit"),
        *[F.col(f).alias(f"_new_{f}") for f in fields],
    )
    joined = snapshot.join(upd, snapshot[key] == upd["_key"], "left")
    out = []
    for field in snapshot.schema.fields:
        if field.name in fields:
            new = F.col(f"_new_{field.name}").cast(field.dataType)
            out.append(F.when(F.col("_hit"), new).otherwise(F.col(field.name)).alias(field.name))
        else:
            out.append(F.col(field.name))
    return joined.select(*out)


STATUS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("call_size", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)
SENT = "sent"
WRITE_FAILED = "write_failed"

Sender = Callable[[list[dict]], None]


class WriteRefused(Exception):
    """The target's own words for why it wrote nothing."""


class DryRunSender:
    """A sender that accepts every call except those holding a record in
    ``failing``, which it rejects like a target answering with an error."""

    def __init__(self, failing: Iterable[str] = ()):
        self.failing = frozenset(failing)

    def __call__(self, records: list[dict]) -> None:
        bad = [r["id"] for r in records if r["id"] in self.failing]
        if bad:
            raise RuntimeError(f"target rejected {len(bad)} record(s)")


def _delivery(send: Sender, batch_size: int, fields: list[str], whole: frozenset[str]):
    def deliver(call: pd.DataFrame) -> pd.DataFrame:
        records = [
            {"id": rid, "fields": {f: _plain(v, f in whole) for f, v in zip(fields, values)}}
            for rid, *values in call[["record_id", *fields]].itertuples(index=False, name=None)
        ]
        try:
            send(records)
            status, reason = SENT, None
        except Exception as error:
            status, reason = WRITE_FAILED, str(error) if isinstance(error, WriteRefused) else f"{type(error).__name__}: {error}"
        n = len(call)
        return pd.DataFrame(
            {"record_id": call["record_id"].to_numpy(), "status": [status] * n, "call_size": [n] * n, "reason": [reason] * n}
        )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for batch in batches:
            pending = batch if pending is None else pd.concat([pending, batch], ignore_index=True)
            full = len(pending) - len(pending) % batch_size
            for start in range(0, full, batch_size):
                yield deliver(pending.iloc[start : start + batch_size])
            pending = pending.iloc[full:]
        if pending is not None and len(pending):
            yield deliver(pending)

    return run


def _plain(value, whole: bool):
    """A plain Python value; pandas holds integer columns with NULLs as floats."""
    if value is None:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        value = value.item()
    return int(value) if whole else value


def send_batches(
    updates: DataFrame,
    send: Sender,
    batch_size: int = 10,
    parallel_calls: int = 8,
    fields: list[str] | None = None,
) -> DataFrame:
    """Deliver ``updates`` (``record_id`` plus fields) in calls of at most
    ``batch_size`` records; one ``record_id, status, call_size, reason``
    row each.

    Records are hash-partitioned by id into ``parallel_calls`` partitions,
    which bounds how many calls are in flight at once; inside a partition
    they are sorted by id and cut into consecutive calls, so a retried task
    sends exactly the same calls again.  A failing call marks its records
    ``write_failed`` with the error as ``reason``, and delivery continues.  Only a partition's last call
    can be short, and no call is empty.

    The result has side effects: write it once (see :func:`publish`) and
    report from the written copy.
    """
    import sys

    from pulsesync.runtime import ship_by_value

    ship_by_value(sys.modules[__name__])
    fields = fields or [c for c in updates.columns if c != "record_id"]
    spread = updates.repartition(parallel_calls, "record_id").sortWithinPartitions("record_id")
    whole = frozenset(name for name, kind in updates.dtypes if kind in ("tinyint", "smallint", "int", "bigint"))
    return spread.mapInPandas(_delivery(send, batch_size, fields, whole), STATUS_SCHEMA)


class RefusingSender:
    """A sender for trial runs: a call with a record marked ``refused`` writes
    nothing and names the smallest of them."""

    def __call__(self, records: list[dict]) -> None:
        bad = min((r["id"] for r in records if r["fields"]["refused"]), default=None)
        if bad is not None:
            raise WriteRefused(f"refused: {bad}")


def send_recovering(updates: DataFrame, send: Sender, keep: Callable[[DataFrame, str], DataFrame], batch_size: int = 10, parallel_calls: int = 8) -> tuple[DataFrame, DataFrame]:
    """Deliver ``updates`` so that a refused record costs no other its update.

    Records of failed calls are sent again in calls of half the size, down to
    single records.  What still fails then was refused for its own sake.  Returns
    the final statuses (``record_id, status, reason``) and one row per record and
    failed call (``record_id, call_size, reason``).  ``keep`` writes a frame once and
    returns the written copy, so that nothing is sent twice.
    """
    pending, sent, failures, size = updates, [], [], batch_size
    while True:
        statuses = keep(send_batches(pending, send, size, parallel_calls), f"calls_of_{size}")
        failed = statuses.where(F.col("status") == WRITE_FAILED)
        sent.append(statuses.where(F.col("status") == SENT))
        failures.append(failed.select("record_id", "call_size", "reason"))
        if size == 1:
            break
        pending = updates.join(failed.select("record_id"), "record_id", "left_semi").select(*updates.columns)
        size //= 2
    final = [s.select("record_id", F.lit("written").alias("status"), F.lit(None).cast("string").alias("reason")) for s in sent]
    final.append(failures[-1].select("record_id", F.lit("refused").alias("status"), "reason"))
    return reduce(DataFrame.unionByName, final), reduce(DataFrame.unionByName, failures)
