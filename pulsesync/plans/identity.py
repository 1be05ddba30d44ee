"""Identity groups: accounts and target records linked by ids and emails.

An account and a record are linked when the record's ``slack_id`` is the
account id or their emails are equal; accounts sharing an email are linked,
and so are records sharing a ``slack_id`` or an email.  Keys compare
exactly; NULL and the empty string never link.  Groups are the connected
components, so chains (account -> record -> another account) join too.

The graph is built bipartite -- each account and record points at its key
values -- so a key shared by many rows adds one edge per row, never one per
pair.  Key values held by a single row cannot link anything and are pruned
before the component search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsesync.functions.keys import present
from pulsesync.operators.components import component_labels
from pulsesync.sources.readers import Tables

# node prefixes; "A" sorts first, so a group's smallest node is an account
ACCOUNT, RECORD, ID_KEY, EMAIL_KEY = "A:", "R:", "I:", "E:"


def identity_edges(accounts: DataFrame, records: DataFrame) -> DataFrame:
    """``u`` (an account or record node) -> ``v`` (a key node it holds), for
    key values held by at least two rows."""
    acc_node = F.concat(F.lit(ACCOUNT), F.col("id"))
    rec_node = F.concat(F.lit(RECORD), F.col("record_id"))
    holders = (
        accounts.select(acc_node.alias("u"), F.concat(F.lit(ID_KEY), F.col("id")).alias("v"))
        .unionByName(accounts.where(present("email")).select(acc_node.alias("u"), F.concat(F.lit(EMAIL_KEY), F.col("email")).alias("v")))
        .unionByName(records.where(present("slack_id")).select(rec_node.alias("u"), F.concat(F.lit(ID_KEY), F.col("slack_id")).alias("v")))
        .unionByName(records.where(present("email")).select(rec_node.alias("u"), F.concat(F.lit(EMAIL_KEY), F.col("email")).alias("v")))
    )
    shared = holders.groupBy("v").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("v")
    return holders.join(shared, "v", "left_semi")


def account_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account: ``group_id`` (smallest account id of its group) and how
    many accounts and records the group holds."""
    tables = Tables(spark, source_dir)
    accounts = tables.accounts.select("id", "email")
    records = tables.sync_records.select("record_id", "slack_id", "email")
    labels = component_labels(identity_edges(accounts, records))
    members = labels.where(~F.col("node").startswith(ID_KEY) & ~F.col("node").startswith(EMAIL_KEY))
    sizes = members.groupBy("label").agg(
        F.sum(F.col("node").startswith(ACCOUNT).cast("long")).alias("group_accounts"),
        F.sum(F.col("node").startswith(RECORD).cast("long")).alias("group_records"),
    )
    acc = accounts.select("id", F.concat(F.lit(ACCOUNT), F.col("id")).alias("node"))
    placed = acc.join(labels, "node", "left").join(sizes, "label", "left")
    return placed.select(
        "id",
        F.coalesce(F.expr(f"substring(label, {len(ACCOUNT) + 1})"), F.col("id")).alias("group_id"),
        F.coalesce("group_accounts", F.lit(1).cast("long")).alias("group_accounts"),
        F.coalesce("group_records", F.lit(0).cast("long")).alias("group_records"),
    )
