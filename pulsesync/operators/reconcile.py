"""Reconciling accounts with target records.

1. Per email (exact text), keep the account with the latest heartbeat.
2. Index the target's match keys, tagged by kind (``id`` or ``email``);
   a key held by several records belongs to the greatest ``record_id``.
3. Match each kept account by id, else by email.
4. Per record, keep one matched account, ordered as in 1.

Every "best row per group" here is an aggregation of ``min(struct(...))``
rather than a window: Spark combines it map-side, so a group holding a
large share of the rows (one email shared by many accounts, one key on many
records) never lands whole in one task.  NULL and empty keys are routed
around the groupings, so they never form a hot group either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsesync.functions.keys import present
from pulsesync.functions.timefns import epoch_micros

ID_KEY = "id"
EMAIL_KEY = "email"


def recency_order(last_heartbeat: str = "last_heartbeat", created_at: str = "created_at", account_id: str = "id") -> Column:
    """Sort key, smallest first: latest heartbeat, accounts with none last,
    then earlier sign-up, then smaller id (byte order)."""
    lh = F.col(last_heartbeat)
    return F.struct(
        lh.isNull().alias("inactive"),
        (-epoch_micros(lh)).alias("neg_last_us"),
        F.col(created_at).alias("created_at"),
        F.col(account_id).alias("id"),
    )


def latest_per_email(candidates: DataFrame) -> DataFrame:
    """One row per usable email: ``email, account_id, last_heartbeat, accounts``.

    ``candidates`` has ``id, email, created_at, last_heartbeat``.  Emails
    compare exactly (case, spaces and Unicode form matter); NULL and ''
    are not emails.
    """
    usable = candidates.where(present("email"))
    ranked = usable.select("email", recency_order().alias("_o"), "last_heartbeat")
    best = ranked.groupBy("email").agg(
        F.min(F.struct("_o", "last_heartbeat")).alias("_best"),
        F.count(F.lit(1)).alias("accounts"),
    )
    return best.select(
        "email",
        F.col("_best._o.id").alias("account_id"),
        F.col("_best.last_heartbeat").alias("last_heartbeat"),
        "accounts",
    )


def kept_accounts(candidates: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Accounts eligible for syncing: each email's winner plus every account
    with a NULL or empty email."""
    winners = winners if winners is not None else latest_per_email(candidates)
    blank = candidates.where(~present("email"))
    chosen = candidates.where(present("email")).join(
        winners.select(F.col("account_id").alias("id")), "id", "left_semi"
    )
    return chosen.unionByName(blank)


def superseded(candidates: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Accounts with a usable email that lost it to another account:
    ``id, email, winner_id``."""
    winners = winners if winners is not None else latest_per_email(candidates)
    holders = candidates.where(present("email")).select("id", "email")
    joined = holders.join(winners.select("email", F.col("account_id").alias("winner_id")), "email")
    return joined.where(F.col("id") != F.col("winner_id")).select("id", "email", "winner_id")


def target_keys(records: DataFrame) -> DataFrame:
    """All usable match keys: ``key_kind, key, record_id`` (one row per holder)."""
    by_id = records.where(present("slack_id")).select(
        F.lit(ID_KEY).alias("key_kind"), F.col("slack_id").alias("key"), "record_id"
    )
    by_email = records.where(present("email")).select(
        F.lit(EMAIL_KEY).alias("key_kind"), F.col("email").alias("key"), "record_id"
    )
    return by_id.unionByName(by_email)


def key_index(records: DataFrame) -> DataFrame:
    """One row per ``(key_kind, key)``: the greatest holder and the holder count."""
    return target_keys(records).groupBy("key_kind", "key").agg(
        F.max("record_id").alias("record_id"),
        F.count(F.lit(1)).alias("records"),
    )


def repeated_keys(records: DataFrame) -> DataFrame:
    """Keys held by two or more records, with all holders and the winner."""
    grouped = target_keys(records).groupBy("key_kind", "key").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_list("record_id")).alias("record_ids"),
        F.max("record_id").alias("winner"),
    )
    return grouped.where(F.col("records") >= 2)


def match_by_priority(kept: DataFrame, index: DataFrame) -> DataFrame:
    """Each kept account's record: by ``id`` key first, else by ``email`` key.

    Two equi-joins (one per key kind) instead of one join on an OR of both
    keys, which Spark could only run as a nested-loop join.  Returns every
    column of ``kept`` plus ``record_id`` and ``matched_on``.
    """
    ids = index.where(F.col("key_kind") == ID_KEY).select(
        F.col("key").alias("_id_key"), F.col("record_id").alias("_by_id")
    )
    emails = index.where(F.col("key_kind") == EMAIL_KEY).select(
        F.col("key").alias("_email_key"), F.col("record_id").alias("_by_email")
    )
    m = kept.join(ids, kept["id"] == ids["_id_key"], "left")
    m = m.join(emails, m["email"] == emails["_email_key"], "left")
    return m.select(
        *kept.columns,
        F.coalesce("_by_id", "_by_email").alias("record_id"),
        F.when(F.col("_by_id").isNotNull(), F.lit(ID_KEY))
        .when(F.col("_by_email").isNotNull(), F.lit(EMAIL_KEY))
        .alias("matched_on"),
    )


def record_winners(matches: DataFrame) -> DataFrame:
    """Per matched record, the first account in recency order.

    ``matches`` has ``id, created_at, last_heartbeat, record_id,
    matched_on``; rows without a record are skipped.  Returns
    ``record_id, account_id, matched_on, candidates``.
    """
    matched = matches.where(F.col("record_id").isNotNull())
    best = matched.groupBy("record_id").agg(
        F.min(F.struct(recency_order().alias("_o"), F.col("matched_on"))).alias("_best"),
        F.count(F.lit(1)).alias("candidates"),
    )
    return best.select(
        "record_id",
        F.col("_best._o.id").alias("account_id"),
        F.col("_best.matched_on").alias("matched_on"),
        "candidates",
    )
