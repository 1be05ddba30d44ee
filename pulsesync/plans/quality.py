"""Loading jobs and data-quality reports over the raw inputs.

Each report has one row per offending key and broken rule, so it can be
joined back to the data or counted per rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsesync.functions.keys import present
from pulsesync.runtime import new_output_dir
from pulsesync.sources import loaders
from pulsesync.sources.readers import Tables, table_path


def load_heartbeats(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the heartbeat files into a clean, day-partitioned table."""
    out = table_dir or new_output_dir(spark, "load_heartbeats")
    return loaders.load_heartbeats(spark, table_path(source_dir, "heartbeats"), out)


def load_accounts(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the account table, refusing NULL or repeated ids."""
    out = table_dir or new_output_dir(spark, "load_accounts")
    return loaders.load_accounts(spark, table_path(source_dir, "accounts"), out)


def load_target_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the target snapshot with key flags, refusing bad record ids."""
    return loaders.load_target_snapshot(spark, table_path(source_dir, "sync_records"))


def _rule_rows(df: DataFrame, rules: dict[str, F.Column], keep: list[str], label: str = "rule") -> DataFrame:
    """One row per input row and rule whose predicate holds."""
    tagged = df.select(
        *keep,
        F.explode(F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules.items()]))).alias(label),
    )
    return tagged


def validate_heartbeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heartbeat ids that break a rule: ``null_user``, ``unknown_user``,
    ``clock_ahead`` or ``redelivered``; one row per id and rule.

    Unknown users are found at the user level (distinct ids, combined
    map-side, minus the account ids) and only then joined back, so the
    account check never reshuffles the whole table.
    """
    tables = Tables(spark, source_dir)
    hb = tables.heartbeats
    per_id = hb.groupBy("id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("user_id").alias("user_id"),
        F.min("time").alias("time"),
        F.min("created_at").alias("created_at"),
    )
    users = hb.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    unknown = users.join(tables.accounts.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    flagged = per_id.join(unknown.withColumn("_unknown", F.lit(True)), "user_id", "left")
    rules = {
        "null_user": F.col("user_id").isNull(),
        "unknown_user": F.col("_unknown").isNotNull(),
        "clock_ahead": F.col("created_at") < F.col("time"),
        "redelivered": F.col("_copies") > 1,
    }
    return _rule_rows(flagged, rules, ["id", "user_id", "time"]).select("id", "rule", "user_id", "time")


def validate_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email issues per account: ``null_email``, ``empty_email``,
    ``untrimmed``, ``malformed`` or ``shared``; case never counts."""
    accounts = Tables(spark, source_dir).accounts.select("id", "email")
    email = F.col("email")
    trimmed = F.trim(email, F.lit(" \t"))
    nonempty = present("email")
    holders = accounts.where(nonempty).groupBy("email").agg(F.count(F.lit(1)).alias("_holders"))
    j = accounts.join(holders, "email", "left")
    rules = {
        "null_email": email.isNull(),
        "empty_email": email == F.lit(""),
        "untrimmed": nonempty & (F.trim(email, F.lit(" \t")) != email),
        "malformed": nonempty & (~trimmed.rlike(r"^[^@]+@[^@]+$") | trimmed.contains(" ")),
        "shared": F.coalesce(F.col("_holders"), F.lit(0)) > 1,
    }
    return _rule_rows(j, rules, ["id", "email"], label="issue").select("id", "issue", "email")


def validate_target_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target record issues: ``no_keys``, ``unknown_account``,
    ``repeated_id_key`` or ``repeated_email_key``."""
    tables = Tables(spark, source_dir)
    records = tables.sync_records.select("record_id", "slack_id", "email")
    has_id, has_email = present("slack_id"), present("email")
    id_holders = records.where(has_id).groupBy("slack_id").agg(F.count(F.lit(1)).alias("_id_holders"))
    email_holders = records.where(has_email).groupBy("email").agg(F.count(F.lit(1)).alias("_email_holders"))
    ids = tables.accounts.select(F.col("id").alias("slack_id"), F.lit(True).alias("_known"))
    j = records.join(id_holders, "slack_id", "left").join(email_holders, "email", "left").join(ids, "slack_id", "left")
    rules = {
        "no_keys": ~has_id & ~has_email,
        "unknown_account": has_id & F.col("_known").isNull(),
        "repeated_id_key": F.coalesce(F.col("_id_holders"), F.lit(0)) > 1,
        "repeated_email_key": F.coalesce(F.col("_email_holders"), F.lit(0)) > 1,
    }
    return _rule_rows(j, rules, ["record_id"], label="issue").select("record_id", "issue")
