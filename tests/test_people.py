"""Reports on people and delivery, against plain Python over the same tables."""

import hashlib
import hmac
import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from pulsesync.plans import hours_history, publishing, sync
from pulsesync.plans.summary import refresh_summary, summary_frame
from pulsesync.settings import SummarySettings
from pulsesync.sources.readers import Tables


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], min(row[j] + 1, row[j + 1] + 1, last + (x != y))
    return row[-1]


def normal(email):
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (email or "").strip(" \t").translate(table)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hours_history_equals_a_replay_of_every_clock(spark, scale):
    source = data_dir(scale)
    tables = Tables(spark, source)
    history = defaultdict(list)
    for r in hours_history.published_hours_history(spark, source).orderBy("valid_from").collect():
        history[r["id"]].append(r)
    clocks = sorted(r[0] for r in tables.sync_runs.select("as_of").distinct().collect())
    rows = tables.heartbeats.where(F.col("time").between("2024-10-29 10:00:00", "2025-02-01 12:00:00")).select("user_id", "time", "created_at").collect()
    sent = defaultdict(list)
    for r in rows:
        sent[r["user_id"]].append((r["time"], r["created_at"]))
    for account in (r[0] for r in tables.accounts.select("id").collect()):
        expected, before = [], None
        beats, known = sorted(sent[account]), -1
        for k, clock in enumerate(clocks):
            times = [t for t, arrived in beats if arrived <= clock]
            if len(times) == known and k:
                continue
            known = len(times)
            us = sum(min(max((b - a) // timedelta(microseconds=1), 10**6), 120 * 10**6) for a, b in zip(times, times[1:])) + (120 * 10**6 if times else 0)
            hours = (us + 18_000_000) // 36_000_000 / 100
            if hours != before:
                new = [t for t, arrived in beats if arrived <= clock and (not k or arrived > clocks[k - 1])]
                expected.append((clock, hours, len(new), sum(t <= clocks[k - 1] for t in new) if k else 0))
                before = hours
        found = history[account]
        assert [(r["valid_from"], r["total_hours_logged"], r["new_heartbeats"], r["late_heartbeats"]) for r in found] == expected
        assert [r["valid_to"] for r in found] == [r["valid_from"] for r in found[1:]] + [None]


def test_recovered_writes_refuse_only_what_the_target_refuses(spark, odd):
    planned = {r["record_id"]: r["account_id"] for r in sync.plan_sync(spark, odd).select("record_id", "account_id").collect()}
    former = {r[0] for r in Tables(spark, odd).sync_records.where("status = 'Alumni'").select("record_id").collect()} & set(planned)
    assert former
    got = sorted(map(tuple, publishing.recover_failed_writes(spark, odd).collect()))
    assert got == sorted((r, a, "refused" if r in former else "written", f"refused: {r}" if r in former else None) for r, a in planned.items())
    nobody = spark.createDataFrame([], "record_id string")
    assert {r["status"] for r in publishing.recover_failed_writes(spark, odd, refused=nobody).collect()} == {"written"}


def test_refreshed_summary_follows_the_accounts(spark, sf0001):
    """A stored summary with an old name, a deleted account and a missing one."""
    tables = Tables(spark, sf0001)
    now = summary_frame(spark, sf0001)
    first, gone = (r["id"] for r in now.orderBy("id").limit(2).collect())
    stored = now.where(F.col("id") != first).withColumn("name", F.lit("old"))
    nobody = spark.createDataFrame([], "user_id string")
    merged, _ = refresh_summary(tables.accounts.where(F.col("id") != gone), tables.heartbeats, stored, nobody, SummarySettings())
    assert sorted(map(str, merged.collect())) == sorted(str(r) for r in now.collect() if r["id"] != gone)
