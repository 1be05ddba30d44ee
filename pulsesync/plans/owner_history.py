"""From which account each target record was updated, over all scheduled runs.

Nothing is planned again per run.  An account's last heartbeat only ever grows as more
arrive, so the account that wins an email is a running minimum over the changes of all
accounts with that email.  Accounts match records by fixed keys, so two accounts at most
compete for a record at any time: the one that the record names, and the winner of its
email.  The later one of the two owns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsesync.functions.keys import present
from pulsesync.functions.timefns import epoch_micros
from pulsesync.operators.asof import with_next_index
from pulsesync.operators.ranges import activity_rows, positioned
from pulsesync.operators.reconcile import EMAIL_KEY, ID_KEY, key_index, match_by_priority, recency_order
from pulsesync.settings import SummarySettings
from pulsesync.sources.readers import Tables
from pulsesync.sources.tables import publish

HISTORY = "record_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, account_id string, matched_on string"


def _email_winners(accounts: DataFrame, latest: DataFrame) -> DataFrame:
    """``k, best, before``: at every clock at which the best account of an email
    changes, that account and the one before it."""
    never = accounts.withColumns({"k": F.lit(0).cast("bigint"), "last_heartbeat": F.lit(None).cast("timestamp_ntz")})
    changes = accounts.join(latest, "id").select(never.columns).unionByName(never)
    # accounts without an email compete with no other
    group = F.when(present("email"), F.struct(F.lit(True).alias("shared"), F.col("email").alias("name")))
    group = F.coalesce(group, F.struct(F.lit(False).alias("shared"), F.col("id").alias("name")))
    best = changes.groupBy(group.alias("group"), "k").agg(F.min(F.struct(recency_order().alias("order"), "record_id", "matched_on")).alias("best"))
    by_clock = Window.partitionBy("group").orderBy("k")
    best = best.withColumn("best", F.min("best").over(by_clock.rowsBetween(Window.unboundedPreceding, 0)))
    best = best.withColumn("before", F.lag("best").over(by_clock))
    return best.where(~F.col("best").eqNullSafe(F.col("before"))).select("k", "best", "before")


def _record_changes(winners: DataFrame) -> DataFrame:
    """``record_id, k`` and what changed there: ``by_id`` and ``by_email``, each a
    candidate, or one without an ``order`` for a candidate that left."""
    came = winners.select("k", F.col("best.record_id").alias("record_id"), F.col("best.matched_on").alias("key"), F.col("best.order").alias("order"))
    moved = ~(F.col("best.record_id").eqNullSafe(F.col("before.record_id")) & F.col("best.matched_on").eqNullSafe(F.col("before.matched_on")))
    left = winners.where(moved).select("k", F.col("before.record_id").alias("record_id"), F.col("before.matched_on").alias("key"), F.lit(None).alias("order"))
    both = came.unionByName(left).where(F.col("record_id").isNotNull())
    candidate = lambda key: F.max(F.when(F.col("key") == key, F.struct("order", F.col("key").alias("matched_on"))))
    return both.groupBy("record_id", "k").agg(candidate(ID_KEY).alias("by_id"), candidate(EMAIL_KEY).alias("by_email"))


def record_owner_history(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None, output_dir: str | None = None) -> DataFrame:
    """One row per record and longest stretch of run clocks with the same owner."""
    settings = (settings or SummarySettings()).validate()
    tables = Tables(spark, source_dir)
    clocks = positioned(tables.sync_runs.select("as_of").distinct(), order=("as_of",))
    clocks = publish(spark, clocks.select("as_of", epoch_micros("as_of").alias("point_us"), (F.col("position") - 1).alias("k")), "run_clocks")
    if clocks.isEmpty():
        return spark.createDataFrame([], HISTORY)

    rows = activity_rows(tables.heartbeats, settings, columns=["user_id", "time", "created_at"])
    # rows that no clock saw fall out in the last join
    latest = with_next_index(rows, epoch_micros("created_at"), clocks).groupBy(F.col("user_id").alias("id"), "k").agg(F.max("time").alias("last_heartbeat"))
    accounts = match_by_priority(tables.accounts.select("id", "email", "created_at"), key_index(tables.sync_records))
    winners = publish(spark, _email_winners(accounts, latest), "email_winners")

    order = Window.partitionBy("record_id").orderBy("k")
    current = lambda name: F.last(name, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    steps = _record_changes(winners).join(clocks.select("k", "as_of"), "k").withColumns({"by_id": current("by_id"), "by_email": current("by_email")})
    present_only = lambda name: F.when(F.col(f"{name}.order").isNotNull(), F.col(name))
    steps = steps.withColumn("owner", F.least(present_only("by_id"), present_only("by_email")))
    steps = steps.select("record_id", "as_of", "k", F.col("owner.order.id").alias("account_id"), F.col("owner.matched_on").alias("matched_on"))
    steps = steps.withColumn("earlier", F.lag("account_id").over(order)).where(~F.col("account_id").eqNullSafe(F.col("earlier")))
    steps = steps.withColumn("valid_to", F.lead("as_of").over(order)).where(F.col("account_id").isNotNull())
    history = steps.select("record_id", F.col("as_of").alias("valid_from"), "valid_to", "account_id", "matched_on")
    return publish(spark, history, "owner_history", output_dir)
