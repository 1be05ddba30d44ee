"""Activity-summary jobs: the full summary, a sign-up-order export, a
backfill slice and an incremental refresh of touched accounts.

Each job takes a SparkSession and the folder holding the input tables, plus
keyword parameters with the project's defaults.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsesync.operators.activity import ACCOUNT_COLUMNS, activity_summary
from pulsesync.functions.timefns import ntz
from pulsesync.operators.ranges import cohort, in_range, positioned
from pulsesync.settings import SummarySettings
from pulsesync.sources.readers import Tables
from pulsesync.sources.tables import publish


def summary_frame(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """The summary as a lazy frame (no output written)."""
    tables = Tables(spark, source_dir)
    return activity_summary(tables.accounts, tables.heartbeats, settings)


def activity_summary_table(
    spark: SparkSession,
    source_dir: str,
    settings: SummarySettings | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the per-account summary and write it as the summary table."""
    return publish(spark, summary_frame(spark, source_dir, settings), "activity_summary", output_dir)


def summary_in_signup_order(
    spark: SparkSession,
    source_dir: str,
    settings: SummarySettings | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """The summary with its 1-based sign-up ``position``, written in that order.

    The export is range-partitioned by position, so part files hold
    consecutive positions and each is sorted.
    """
    tables = Tables(spark, source_dir)
    summary = activity_summary(tables.accounts, tables.heartbeats, settings)
    ranks = positioned(tables.accounts.select("id", "created_at")).select("id", "position")
    ordered = summary.join(ranks, "id").select(*summary.columns, "position").orderBy("position")
    return publish(spark, ordered, "summary_in_signup_order", output_dir)


def cohort_backfill(
    spark: SparkSession,
    source_dir: str,
    limit: int = 500,
    offset: int = 0,
    settings: SummarySettings | None = None,
) -> DataFrame:
    """The summary for the accounts at positions ``offset+1 .. offset+limit``.

    Only the cohort's heartbeats are summarized: the slice is semi-joined to
    the heartbeat table before any gap work.
    """
    tables = Tables(spark, source_dir)
    # written first: Spark then knows how few accounts it joins to the heartbeats
    picked = publish(spark, cohort(tables.accounts, limit, offset), "cohort")
    accounts = tables.accounts.join(picked.select("id", "position"), "id")
    heartbeats = tables.heartbeats.join(
        picked.select(F.col("id").alias("user_id")), "user_id", "left_semi"
    )
    summary = activity_summary(accounts, heartbeats, settings)
    return summary.join(picked.select("id", "position"), "id").select(*summary.columns, "position")


DEFAULT_MARK = datetime(2025, 1, 15, 0, 0, 0)
DEFAULT_PREVIOUS_AS_OF = datetime(2025, 1, 30, 10, 0, 0)


def touched_user_ids(heartbeats: DataFrame, settings: SummarySettings, mark: datetime, previous_as_of: datetime) -> DataFrame:
    """User ids whose summary may differ from the one computed at
    ``previous_as_of`` over rows that arrived by ``mark``: ids with rows
    that arrived after ``mark``, and ids with in-range rows that left the
    trailing window between the two clocks."""
    arrived = heartbeats.where(F.col("created_at") > ntz(mark)).select("user_id")
    old_cutoff = settings.with_(as_of=previous_as_of).cutoff
    leaving = in_range(heartbeats, settings).where(
        (F.col("time") >= ntz(old_cutoff)) & (F.col("time") < ntz(settings.cutoff))
    ).select("user_id")
    return arrived.unionByName(leaving).where(F.col("user_id").isNotNull()).distinct()


def refresh_summary(
    accounts: DataFrame,
    heartbeats: DataFrame,
    stored: DataFrame,
    touched: DataFrame,
    settings: SummarySettings,
) -> tuple[DataFrame, DataFrame]:
    """Recompute the summary of the ``touched`` user ids over all of their
    heartbeats and merge it into ``stored`` by id.

    Only the touched users' heartbeats reach the gap window (semi-join
    first).  Names, emails and sign-up times are those of ``accounts`` now;
    accounts that ``stored`` lacks are added, and those that are gone left out.
    Returns ``(merged, fresh)``: the whole merged summary and the recomputed
    rows alone.
    """
    missing = accounts.select("id").join(stored.select("id"), "id", "left_anti")
    ids = touched.select(F.col("user_id").alias("id")).unionByName(missing).distinct()
    picked = accounts.join(ids, "id", "left_semi")
    rows = heartbeats.join(ids.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    fresh = activity_summary(picked, rows, settings)
    current = accounts.select(*ACCOUNT_COLUMNS)
    metrics = stored.select("id", *[c for c in fresh.columns if c not in ACCOUNT_COLUMNS])
    kept = metrics.join(ids, "id", "left_anti").join(current, "id").select(*fresh.columns)
    return kept.unionByName(fresh), fresh


def touched_accounts_refresh(
    spark: SparkSession,
    source_dir: str,
    mark: datetime = DEFAULT_MARK,
    previous_as_of: datetime = DEFAULT_PREVIOUS_AS_OF,
    settings: SummarySettings | None = None,
    stored_dir: str | None = None,
) -> DataFrame:
    """Refresh the stored summary for the accounts touched since the last
    run and return their new rows.

    ``stored_dir`` is the summary the last run wrote; without it, that run
    is rebuilt first (summary at ``previous_as_of`` over the rows that had
    arrived by ``mark``).  The merged summary is written as a new table and
    the touched accounts' rows are read back from it.
    """
    settings = (settings or SummarySettings()).validate()
    tables = Tables(spark, source_dir)
    heartbeats = tables.heartbeats
    if stored_dir:
        stored = spark.read.parquet(stored_dir)
    else:
        earlier = heartbeats.where(F.col("created_at") <= ntz(mark))
        stored = publish(
            spark,
            activity_summary(tables.accounts, earlier, settings.with_(as_of=previous_as_of)),
            "activity_summary",
        )
    touched = touched_user_ids(heartbeats, settings, mark, previous_as_of)
    merged, _ = refresh_summary(tables.accounts, heartbeats, stored, touched, settings)
    written = publish(spark, merged, "activity_summary")
    return written.join(touched.select(F.col("user_id").alias("id")), "id", "left_semi").select(*written.columns)
