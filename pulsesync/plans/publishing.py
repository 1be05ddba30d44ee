"""Publishing a sync plan: batched delivery, the update-only snapshot merge,
the per-account outcome report, and the whole hourly run.

Delivery has side effects, so its statuses are written once and every
report reads that written copy; nothing downstream re-runs the sends.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsesync.operators.activity import activity_summary
from pulsesync.operators.publish import DryRunSender, RefusingSender, Sender, apply_updates, send_batches, send_recovering
from pulsesync.plans.sync import SyncPlan, outcome_totals
from pulsesync.runtime import ensure_checkpoint_dir, new_output_dir
from pulsesync.settings import SummarySettings, SyncSettings
from pulsesync.sources.readers import TableFrames, Tables
from pulsesync.sources.schemas import PUBLISHED_FIELDS
from pulsesync.sources.tables import publish


def _planned(spark, source_dir, settings, sync) -> SyncPlan:
    settings = settings or SummarySettings()
    tables = Tables(spark, source_dir)
    ensure_checkpoint_dir(spark)
    # every step reads the summary: compute it once (one row per account)
    summary = activity_summary(tables.accounts, tables.heartbeats, settings).checkpoint()
    return SyncPlan(summary, tables.sync_records, settings.as_of, sync)


def apply_target_updates(
    spark: SparkSession,
    source_dir: str,
    settings: SummarySettings | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the planned updates into the target snapshot and write the new
    snapshot to a new folder; the old snapshot is left untouched."""
    plan = _planned(spark, source_dir, settings, None)
    merged = apply_updates(plan.records, plan.updates)
    return publish(spark, merged, "target_snapshot", output_dir)


def send_update_batches(
    spark: SparkSession,
    source_dir: str,
    failing: Iterable[str] = (),
    settings: SummarySettings | None = None,
    sync: SyncSettings | None = None,
    sender: Sender | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Send the planned updates in calls of at most ``batch_size`` records
    and write one delivery status per record; the written table also holds
    the reason of every failure.

    ``sender`` defaults to a dry run that rejects calls holding a record in
    ``failing``.  No call is made when the plan is empty.
    """
    sync = (sync or SyncSettings()).validate()
    plan = _planned(spark, source_dir, settings, sync)
    updates = plan.updates.drop("account_id", "matched_on")
    statuses = send_batches(updates, sender or DryRunSender(failing), sync.batch_size, sync.parallel_calls)
    return publish(spark, statuses, "write_statuses", output_dir).select("record_id", "status", "call_size")


def recover_failed_writes(
    spark: SparkSession,
    source_dir: str,
    sender: Sender | None = None,
    refused: DataFrame | None = None,
    settings: SummarySettings | None = None,
    sync: SyncSettings | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Send the planned updates until every record that the target accepts is
    written; one row per record, with the reason if it was refused.

    The reason of every failed call is written beside the statuses.  Without a
    ``sender``, a trial run refuses the records in ``refused`` (``record_id``), by
    default those of former members (status ``Alumni``).
    """
    sync = (sync or SyncSettings()).validate()
    out = output_dir or new_output_dir(spark, "recovered_writes")
    plan = _planned(spark, source_dir, settings, sync)
    updates = publish(spark, plan.updates, "plan", f"{out}/plan")
    sent = updates.drop("account_id", "matched_on")
    if sender is None:
        refused = plan.records.where(F.col("status") == "Alumni") if refused is None else refused
        marked = refused.select("record_id").distinct().withColumn("refused", F.lit(True))
        sent, sender = sent.join(marked, "record_id", "left").fillna(False, ["refused"]), RefusingSender()
    keep = lambda frame, name: publish(spark, frame, name, f"{out}/{name}")
    statuses, failures = send_recovering(sent, sender, keep, sync.batch_size, sync.parallel_calls)
    keep(failures, "failed_calls")
    final = statuses.join(updates.select("record_id", "account_id"), "record_id")
    return keep(final.select("record_id", "account_id", "status", "reason"), "statuses")


def sync_report(
    spark: SparkSession,
    source_dir: str,
    failing: Iterable[str] = (),
    settings: SummarySettings | None = None,
) -> DataFrame:
    """One outcome per account (``id, outcome, record_id, matched_on``),
    from the plan and the delivery statuses of a send.

    The summary and the statuses are written once and read back, so the
    report neither recomputes the summary nor re-sends anything.
    """
    settings = (settings or SummarySettings()).validate()
    out = new_output_dir(spark, "sync_report")
    tables = Tables(spark, source_dir)
    summary = publish(spark, activity_summary(tables.accounts, tables.heartbeats, settings), "summary", f"{out}/summary")
    plan = SyncPlan(summary, tables.sync_records, settings.as_of)
    updates = plan.updates.drop("account_id", "matched_on")
    statuses = publish(spark, send_batches(updates, DryRunSender(failing)), "statuses", f"{out}/statuses")
    return plan.outcomes(statuses)


def sync_outcome_totals(
    spark: SparkSession,
    source_dir: str,
    failing: Iterable[str] = (),
    settings: SummarySettings | None = None,
) -> DataFrame:
    """Accounts per outcome (all five listed) and whether the run failed."""
    return outcome_totals(sync_report(spark, source_dir, failing, settings))


@dataclass
class SyncRun:
    """Where one run wrote its tables, and whether any write failed."""

    summary: DataFrame
    plan: DataFrame
    statuses: DataFrame
    snapshot: DataFrame
    report: DataFrame
    totals: DataFrame
    output_dir: str
    failed: bool


def run_hourly_sync(
    spark: SparkSession,
    source: str | TableFrames,
    settings: SummarySettings | None = None,
    sync: SyncSettings | None = None,
    sender: Sender | None = None,
    failing: Iterable[str] = (),
    output_dir: str | None = None,
) -> SyncRun:
    """The whole run: summarize, plan, send, merge and report.

    Every step writes its table under ``output_dir`` and the next step reads
    the written copy, so the summary is computed once and the sends happen
    once even though several reports use them.  ``source`` is a folder of
    tables, or the tables themselves, for example from a database.  A source that cannot be
    read as declared raises and nothing is sent.
    """
    settings = (settings or SummarySettings()).validate()
    sync = (sync or SyncSettings()).validate()
    out = output_dir or new_output_dir(spark, "hourly_sync")
    tables = Tables(spark, source) if isinstance(source, str) else source

    summary = publish(spark, activity_summary(tables.accounts, tables.heartbeats, settings), "summary", f"{out}/summary")
    records = tables.sync_records
    plan = SyncPlan(summary, records, settings.as_of, sync)
    updates = publish(spark, plan.updates, "plan", f"{out}/plan")

    fields = [sync.prefix + f for f in PUBLISHED_FIELDS]
    statuses = publish(
        spark,
        send_batches(updates.select("record_id", *fields), sender or DryRunSender(failing), sync.batch_size, sync.parallel_calls),
        "statuses",
        f"{out}/statuses",
    )
    delivered = updates.join(statuses.where(F.col("status") == "sent").select("record_id"), "record_id", "left_semi")
    renamed = delivered.select("record_id", *[F.col(sync.prefix + f).alias(f) for f in PUBLISHED_FIELDS])
    snapshot = publish(spark, apply_updates(records, renamed), "snapshot", f"{out}/snapshot")

    report = publish(spark, plan.outcomes(statuses), "report", f"{out}/report")
    totals = publish(spark, outcome_totals(report), "totals", f"{out}/totals")
    failed = bool(totals.where(F.col("run_failed")).limit(1).count())
    return SyncRun(summary, updates, statuses, snapshot, report, totals, out, failed)


def hourly_sync(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """The whole run; returns the outcome report ``id, outcome, record_id``."""
    run = run_hourly_sync(spark, source_dir, settings)
    return run.report.select("id", "outcome", "record_id")
