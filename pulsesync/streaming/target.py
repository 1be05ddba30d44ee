"""Keeping the target records current while heartbeats arrive.

Every micro-batch updates the incremental credit state, plans the sync from it and
compares the planned values with the last snapshot of the target.  Accounts compete
for emails and records, so a batch can change records of accounts that sent nothing;
a record that no account owns any more gets its first values back.  Only records that
differ are sent.

The snapshot takes the updates that the target accepted, so refused ones are sent
again with the next batch.  A batch that runs again after a stop compares with the same
snapshot and sends the same values.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsesync.operators.publish import SENT, DryRunSender, Sender, apply_updates, send_batches
from pulsesync.plans.sync import SyncPlan
from pulsesync.settings import SummarySettings, SyncSettings
from pulsesync.sources.files import OwnFolders
from pulsesync.sources.schemas import COUNT_FIELDS, PUBLISHED_FIELDS
from pulsesync.sources.tables import publish
from pulsesync.streaming.batchlog import BatchLog, newest_log
from pulsesync.streaming.credit_state import FOLD_EVERY, CreditState
from pulsesync.streaming.source import heartbeat_stream, run_batches


def differing(wanted: DataFrame, current: DataFrame) -> DataFrame:
    """``record_id`` and published fields of the rows of ``wanted`` that differ from ``current``."""
    old = current.select(F.col("record_id").alias("_id"), *[F.col(f).alias(f"_{f}") for f in PUBLISHED_FIELDS])
    changed = reduce(or_, [~F.col(f).eqNullSafe(F.col(f"_{f}")) for f in PUBLISHED_FIELDS])
    return wanted.join(old, wanted["record_id"] == old["_id"]).where(changed).select("record_id", *PUBLISHED_FIELDS)


class TargetState:
    """The target's records as the last micro-batch left them, below ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, records: DataFrame, sync: SyncSettings | None = None, sender: Sender | None = None):
        self.spark = spark
        self.records = records
        self.sync = (sync or SyncSettings()).validate()
        self.sender = sender or DryRunSender()
        self.snapshots, self.work = f"{state_dir}/snapshots", f"{state_dir}/work"
        self.own_snapshots, self.own_work = OwnFolders(spark), OwnFolders(spark, keep=1)

    def snapshot(self) -> DataFrame:
        """All records with their current values."""
        log = newest_log(self.spark, self.snapshots)
        return log.read("records", self.records.schema).select(self.records.columns) if log else self.records

    def refresh(self, summary: DataFrame, as_of, batch_id: int) -> DataFrame:
        """Bring the target to the plan of ``summary``; returns one status per record sent."""
        work = self.own_work.new(self.work, batch_id)
        summary = publish(self.spark, summary, "summary", f"{work}/summary")
        current = self.snapshot()
        wanted = apply_updates(self.records, SyncPlan(summary, self.records, as_of).updates)
        changes = publish(self.spark, differing(wanted, current), "changes", f"{work}/changes")
        fields = [(F.col(f).cast("long") if f in COUNT_FIELDS else F.col(f)).alias(self.sync.prefix + f) for f in PUBLISHED_FIELDS]
        sent = send_batches(changes.select("record_id", *fields), self.sender, self.sync.batch_size, self.sync.parallel_calls)
        statuses = publish(self.spark, sent, "statuses", f"{work}/statuses")

        accepted = changes.join(statuses.where(F.col("status") == SENT), "record_id", "left_semi")
        log = BatchLog(self.spark, self.own_snapshots.new(self.snapshots, batch_id))
        attempt = log.begin(batch_id)
        log.write("records", apply_updates(current, accepted), batch_id, attempt)
        log.commit(batch_id, attempt)
        self.own_snapshots.trim()
        self.own_work.trim()
        return statuses


def track_target(
    spark: SparkSession,
    source: str,
    state_dir: str,
    accounts: DataFrame,
    records: DataFrame,
    settings: SummarySettings | None = None,
    sync: SyncSettings | None = None,
    sender: Sender | None = None,
    max_files_per_trigger: int = 1000,
    fold_every: int = FOLD_EVERY,
) -> TargetState:
    """Drain arrived files, updating the target after every micro-batch.

    Without a ``sender`` every update counts as accepted and none leaves Spark."""
    credit = CreditState(spark, f"{state_dir}/credit", settings, fold_every)
    target = TargetState(spark, state_dir, records, sync, sender)

    def process(batch: DataFrame, batch_id: int) -> None:
        credit.apply(batch, batch_id)
        target.refresh(credit.summary(accounts), credit.settings.as_of, batch_id)

    stream = heartbeat_stream(spark, source, max_files_per_trigger)
    run_batches(stream, process, f"{state_dir}/_checkpoint", "target")
    return target
