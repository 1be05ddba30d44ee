"""Erasing accounts on request, with a log that proves it.

The tables are written anew without the erased data; the old ones are left for their
owner to delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsesync.functions.keys import present
from pulsesync.runtime import new_output_dir
from pulsesync.sources.readers import Tables
from pulsesync.sources.tables import publish

FORMER_MEMBER = "Alumni"


def _marked(rows: DataFrame, column: str, values: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: whether ``column`` is one of the distinct ``values`` (one column)."""
    listed = values.select(F.col(values.columns[0]).alias("_value"), F.lit(True).alias(flag))
    return rows.join(listed, F.col(column) == F.col("_value"), "left").drop("_value").fillna(False, [flag])


def erase_accounts(spark: SparkSession, source_dir: str, requested: DataFrame | None = None, output_dir: str | None = None) -> DataFrame:
    """Write accounts, heartbeats and target records without the requested accounts;
    returns the log, one row per requested id.

    ``requested`` has the account ids in its column ``id``; by default they are those of
    records of former members.  A record is cleared, all but its id and creation time, if
    it names a requested id, or if its email belonged to erased accounts only and it names
    no account that remains.  Raises if a requested id is left in any table.
    """
    tables = Tables(spark, source_dir)
    out = output_dir or new_output_dir(spark, "erasure")
    records = tables.sync_records
    if requested is None:
        requested = records.where(F.col("status") == FORMER_MEMBER).select(F.col("slack_id").alias("id"))
    ids = publish(spark, requested.where(present("id")).select("id").distinct(), "requested", f"{out}/requested")

    accounts = tables.accounts
    removed = accounts.join(ids, "id", "left_semi")
    remaining = publish(spark, accounts.join(ids, "id", "left_anti").select(accounts.columns), "accounts", f"{out}/accounts")
    by_user = ids.withColumnRenamed("id", "user_id")
    heartbeats = tables.heartbeats
    kept = publish(spark, heartbeats.join(by_user, "user_id", "left_anti").select(heartbeats.columns), "heartbeats", f"{out}/heartbeats")

    emails = removed.where(present("email")).select("email").distinct()
    emails = emails.join(remaining.select("email"), "email", "left_anti")
    flagged = _marked(records, "slack_id", ids, "_named")
    flagged = _marked(flagged, "email", emails, "_email")
    flagged = _marked(flagged, "slack_id", remaining.where(present("id")).select("id").distinct(), "_held")
    clear = F.col("_named") | (F.col("_email") & ~F.col("_held"))
    stay = ("record_id", "created_time")
    cleaned = flagged.select(*[F.col(c) if c in stay else F.when(~clear, F.col(c)).alias(c) for c in records.columns])
    cleaned = publish(spark, cleaned, "sync_records", f"{out}/sync_records")

    left = [t.join(ids, t[c] == ids["id"], "left_semi").limit(1) for t, c in ((remaining, "id"), (kept, "user_id"), (cleaned, "slack_id"))]
    if not all(rows.isEmpty() for rows in left):
        raise RuntimeError(f"requested ids are left in {out}")

    # records that name the account, plus those with its email, less those that do both
    cleared = flagged.where(clear).groupBy("slack_id", "email").agg(F.count("*").alias("n"))
    count = lambda column, name: cleared.where(present(column)).groupBy(column).agg(F.sum("n").alias(name))
    both = cleared.where(present("slack_id") & present("email")).select(F.col("slack_id").alias("id"), "email", F.col("n").alias("_both"))
    beats = heartbeats.join(by_user, "user_id", "left_semi").groupBy(F.col("user_id").alias("id")).agg(F.count("*").alias("heartbeats_removed"))
    log = ids.join(removed.select("id", "email", F.lit(True).alias("account_removed")), "id", "left").join(beats, "id", "left")
    log = log.join(count("slack_id", "_by_id").withColumnRenamed("slack_id", "id"), "id", "left").join(count("email", "_by_email"), "email", "left")
    log = log.join(both, ["id", "email"], "left").fillna(0).fillna(False)
    log = log.select("id", "account_removed", "heartbeats_removed", (F.col("_by_id") + F.col("_by_email") - F.col("_both")).alias("records_cleared"))
    return publish(spark, log, "log", f"{out}/log")
