"""Reconciling summaries with target records and planning the updates.

The plan picks, per email, the most recently active account; matches each
kept account to a target record by id, else by email; keeps one account
per record; and shapes that account's summary into the published fields.
The queries here expose each step on its own, for auditing a run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsesync.functions.keys import email_key, present
from pulsesync.functions.payload import clean_json_list, json_list_length
from pulsesync.operators.activity import activity_summary
from pulsesync.operators.publish import to_payload
from pulsesync.operators.ranges import activity_rows
from pulsesync.operators.reconcile import (
    key_index,
    kept_accounts,
    latest_per_email,
    match_by_priority,
    record_winners,
    repeated_keys,
    superseded,
)
from pulsesync.runtime import ensure_checkpoint_dir
from pulsesync.settings import SummarySettings, SyncSettings
from pulsesync.sources.readers import Tables
from pulsesync.sources.schemas import COUNT_FIELDS, LIST_FIELDS, PUBLISHED_FIELDS

COMPARED_FIELDS = [f for f in PUBLISHED_FIELDS if f != "last_synced_from_db"]


def last_heartbeats(accounts: DataFrame, heartbeats: DataFrame, settings: SummarySettings) -> DataFrame:
    """Every account with its latest in-range heartbeat (NULL when none):
    ``id, email, created_at, last_heartbeat``."""
    rows = activity_rows(heartbeats, settings, columns=["user_id", "time"])
    last = rows.groupBy("user_id").agg(F.max("time").alias("last_heartbeat"))
    acc = accounts.select("id", "email", "created_at")
    return acc.join(last, acc["id"] == last["user_id"], "left").select(
        "id", "email", "created_at", "last_heartbeat"
    )


class SyncPlan:
    """The steps of one sync run over a summary and a target snapshot.

    ``summary`` is the activity summary (typically a written table), so the
    steps below share one computation of it.
    """

    def __init__(self, summary: DataFrame, records: DataFrame, as_of: datetime, sync: SyncSettings | None = None):
        self.summary = summary
        self.records = records
        self.as_of = as_of
        self.sync = (sync or SyncSettings()).validate()

    @property
    def candidates(self) -> DataFrame:
        return self.summary.select("id", "email", "created_at", "last_heartbeat")

    @property
    def winners(self) -> DataFrame:
        return latest_per_email(self.candidates)

    @property
    def kept(self) -> DataFrame:
        return kept_accounts(self.candidates, self.winners)

    @property
    def superseded(self) -> DataFrame:
        return superseded(self.candidates, self.winners)

    @property
    def index(self) -> DataFrame:
        return key_index(self.records)

    @property
    def matches(self) -> DataFrame:
        return match_by_priority(self.kept, self.index)

    @property
    def record_winners(self) -> DataFrame:
        return record_winners(self.matches)

    @property
    def payload(self) -> DataFrame:
        return to_payload(self.summary, self.as_of, self.sync.prefix)

    @property
    def updates(self) -> DataFrame:
        """One planned update per record: ``record_id, account_id,
        matched_on`` and the published fields of the chosen account."""
        won = self.record_winners.select("record_id", "account_id", "matched_on")
        payload = self.payload.withColumnRenamed("id", "account_id")
        joined = won.join(payload, "account_id")
        fields = [self.sync.prefix + f for f in PUBLISHED_FIELDS]
        return joined.select("record_id", "account_id", "matched_on", *fields)

    def outcomes(self, statuses: DataFrame | None = None) -> DataFrame:
        """One row per account: ``id, outcome, record_id, matched_on``.

        ``statuses`` (``record_id, status``) marks records whose write
        failed; without it every won record counts as updated.
        """
        matched = self.matches.select("id", "record_id", "matched_on", F.lit(True).alias("_kept"))
        # statuses meet the winners by record, where no key is NULL or repeated
        won = self.record_winners.select("record_id", F.col("account_id").alias("id"))
        won = won.join(self._failed(statuses), "record_id", "left").select("id", F.lit(True).alias("_won"), "_failed")
        j = self.summary.select("id").join(matched, "id", "left").join(won, "id", "left")
        outcome = (
            F.when(F.col("_kept").isNull(), F.lit("superseded"))
            .when(F.col("record_id").isNull(), F.lit("unmatched"))
            .when(F.col("_won").isNull(), F.lit("lost_conflict"))
            .when(F.coalesce(F.col("_failed"), F.lit(False)), F.lit("write_failed"))
            .otherwise(F.lit("updated"))
        )
        return j.select("id", outcome.alias("outcome"), "record_id", "matched_on")

    @staticmethod
    def _failed(statuses: DataFrame | None) -> DataFrame:
        if statuses is None:
            spark = SparkSession.getActiveSession()
            return spark.createDataFrame([], "record_id string, _failed boolean")
        return statuses.groupBy("record_id").agg(F.bool_or(F.col("status") == F.lit("write_failed")).alias("_failed"))


OUTCOMES = ["updated", "superseded", "unmatched", "lost_conflict", "write_failed"]


def outcome_totals(report: DataFrame) -> DataFrame:
    """Accounts per outcome (all five outcomes) and the run's failure flag."""
    counts = report.agg(
        *[F.count(F.when(F.col("outcome") == F.lit(o), 1)).alias(o) for o in OUTCOMES]
    )
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).cast("long").alias("accounts")) for o in OUTCOMES])
        ).alias("r"),
        (F.col("write_failed") > 0).alias("run_failed"),
    )
    return stacked.select("r.outcome", "r.accounts", "run_failed")


def changed_fields(updates: DataFrame, records: DataFrame, prefix: str = "") -> DataFrame:
    """Per planned record, which compared fields differ from the stored value.

    NULL equals NULL; counts compare as numbers; text and timestamps
    exactly.  Returns ``record_id`` and one Boolean ``changed_<field>`` and
    ``cleared_<field>`` (new value NULL) per field.
    """
    stored = records.select("record_id", *[F.col(f).alias(f"_old_{f}") for f in COMPARED_FIELDS])
    j = updates.join(stored, "record_id", "left")
    cols = [F.col("record_id")]
    for f in COMPARED_FIELDS:
        new = F.col(prefix + f)
        old = F.col(f"_old_{f}")
        if f in COUNT_FIELDS:
            new = new.cast("double")
        cols.append((~new.eqNullSafe(old)).alias(f"changed_{f}"))
        cols.append(new.isNull().alias(f"new_null_{f}"))
    return j.select(*cols)


# ---------------------------------------------------------------------------
# Queries: each takes a session and the folder of input tables.
# ---------------------------------------------------------------------------


def _plan(spark, source_dir, settings=None, sync=None) -> SyncPlan:
    """A plan over the summary, computed once.

    Every step of the plan reads the summary (matching, winners, payload),
    so it is checkpointed to the shared folder first: one row per account,
    small next to the heartbeats, and the heartbeats are scanned once.
    """
    settings = settings or SummarySettings()
    tables = Tables(spark, source_dir)
    ensure_checkpoint_dir(spark)
    summary = activity_summary(tables.accounts, tables.heartbeats, settings).checkpoint()
    return SyncPlan(summary, tables.sync_records, settings.as_of, sync)


def _light_plan(spark, source_dir, settings=None) -> SyncPlan:
    """A plan whose summary only carries what matching needs (no gap work)."""
    settings = settings or SummarySettings()
    tables = Tables(spark, source_dir)
    light = last_heartbeats(tables.accounts, tables.heartbeats, settings)
    return SyncPlan(light, tables.sync_records, settings.as_of)


def plan_sync(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None, sync: SyncSettings | None = None) -> DataFrame:
    """One planned update per target record, with the chosen account,
    how it matched and the thirteen published fields."""
    return _plan(spark, source_dir, settings, sync).updates


def payload_fields(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None, sync: SyncSettings | None = None) -> DataFrame:
    """Every account's summary shaped into the thirteen published fields."""
    return _plan(spark, source_dir, settings, sync).payload


def latest_account_per_email(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """For each usable email, the account with the latest in-range heartbeat."""
    return _light_plan(spark, source_dir, settings).winners


def superseded_accounts(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Accounts dropped because another account with their email was active later."""
    return _light_plan(spark, source_dir, settings).superseded


def target_key_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each (kind, key) of the target and the one record it points to."""
    return key_index(Tables(spark, source_dir).sync_records)


def repeated_target_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match keys held by more than one target record."""
    return repeated_keys(Tables(spark, source_dir).sync_records)


def candidate_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target records reachable from any account by id or by email."""
    tables = Tables(spark, source_dir)
    records = tables.sync_records
    ids = tables.accounts.select(F.col("id").alias("_k")).distinct()
    emails = tables.accounts.where(present("email")).select(F.col("email").alias("_e")).distinct()
    j = records.select("record_id", "slack_id", "email")
    j = j.join(ids, j["slack_id"] == ids["_k"], "left").join(emails, j["email"] == emails["_e"], "left")
    out = j.select("record_id", F.col("_k").isNotNull().alias("by_id"), F.col("_e").isNotNull().alias("by_email"))
    return out.where(F.col("by_id") | F.col("by_email"))


def match_by_priority_report(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Each kept account's matched record (by id first, then email)."""
    return _light_plan(spark, source_dir, settings).matches.select("id", "record_id", "matched_on")


def unmatched_accounts(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Kept accounts that no target record holds."""
    m = _light_plan(spark, source_dir, settings).matches
    return m.where(F.col("record_id").isNull()).select("id", "email", "last_heartbeat")


def record_winners_report(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Per matched record, the account whose data will be written."""
    return _light_plan(spark, source_dir, settings).record_winners.select("record_id", "account_id", "candidates")


def lost_conflicts(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Kept, matched accounts whose record went to another account."""
    plan = _light_plan(spark, source_dir, settings)
    m = plan.matches.where(F.col("record_id").isNotNull()).select("id", "record_id")
    w = plan.record_winners.select("record_id", F.col("account_id").alias("winner_id"))
    return m.join(w, "record_id").where(F.col("id") != F.col("winner_id")).select("id", "record_id", "winner_id")


def cleared_records(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Won records whose account has no in-range activity, so their stored
    activity fields will be blanked."""
    plan = _light_plan(spark, source_dir, settings)
    idle = plan.summary.where(F.col("last_heartbeat").isNull()).select(F.col("id").alias("account_id"))
    won = plan.record_winners.select("record_id", "account_id").join(idle, "account_id", "left_semi")
    stored = plan.records.select(
        "record_id",
        (F.col("total_hours_logged").isNotNull() | F.col("last_heartbeat").isNotNull()).alias("had_values"),
    )
    return won.join(stored, "record_id").select("record_id", "account_id", "had_values")


def changed_updates(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Planned updates that change at least one stored value, with the
    names of the changed fields."""
    plan = _plan(spark, source_dir, settings)
    flags = changed_fields(plan.updates, plan.records)
    names = F.array_compact(
        F.array(*[F.when(F.col(f"changed_{f}"), F.lit(f)) for f in sorted(COMPARED_FIELDS)])
    )
    out = flags.select("record_id", names.alias("changed_fields"))
    return out.where(F.size("changed_fields") > 0)


def target_field_drift(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Per compared field: planned updates that change it, clear it, and
    the number of planned records."""
    plan = _plan(spark, source_dir, settings)
    flags = changed_fields(plan.updates, plan.records)
    aggs = [F.count(F.lit(1)).alias("planned")]
    for f in COMPARED_FIELDS:
        aggs.append(F.count(F.when(F.col(f"changed_{f}"), 1)).alias(f"c_{f}"))
        aggs.append(F.count(F.when(F.col(f"changed_{f}") & F.col(f"new_null_{f}"), 1)).alias(f"n_{f}"))
    totals = flags.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.col(f"c_{f}").cast("long").alias("changed"),
                    F.col(f"n_{f}").cast("long").alias("cleared"),
                )
                for f in COMPARED_FIELDS
            ]
        )
    )
    return totals.select(rows.alias("r"), F.col("planned").cast("long").alias("planned")).select(
        "r.field", "r.changed", "r.cleared", "planned"
    )


def match_method_counts(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Planned updates by how they matched (``id`` and ``email`` always listed)."""
    won = _light_plan(spark, source_dir, settings).record_winners
    counts = won.agg(
        F.count(F.when(F.col("matched_on") == "id", 1)).alias("id"),
        F.count(F.when(F.col("matched_on") == "email", 1)).alias("email"),
    )
    rows = F.explode(
        F.array(
            F.struct(F.lit("id").alias("matched_on"), F.col("id").cast("long").alias("records")),
            F.struct(F.lit("email").alias("matched_on"), F.col("email").cast("long").alias("records")),
        )
    )
    return counts.select(rows.alias("r")).select("r.matched_on", "r.records")


def count_list_mismatch(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Accounts whose published count differs from its published list's length."""
    settings = settings or SummarySettings()
    tables = Tables(spark, source_dir)
    summary = activity_summary(tables.accounts, tables.heartbeats, settings)
    pairs = list(zip(COUNT_FIELDS, LIST_FIELDS))
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(lst).alias("field"),
                    F.col(cnt).alias("count"),
                    json_list_length(clean_json_list(F.col(lst))).alias("listed"),
                )
                for cnt, lst in pairs
            ]
        )
    )
    out = summary.select("id", rows.alias("r")).select("id", "r.field", "r.count", "r.listed")
    return out.where(F.col("count").isNotNull() & (F.col("count") != F.col("listed")))


def shared_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of accounts whose emails agree once case and surrounding
    spaces are ignored."""
    accounts = Tables(spark, source_dir).accounts
    keyed = accounts.select("id", "email", email_key("email").alias("email_key")).where(F.col("email_key").isNotNull())
    grouped = keyed.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_distinct("email").alias("spellings"),
        F.array_sort(F.collect_list("id")).alias("account_ids"),
    )
    return grouped.where(F.col("accounts") >= 2)
