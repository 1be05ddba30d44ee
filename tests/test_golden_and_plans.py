"""A hand-computed summary, invariants of the credit rule, plan shapes of the
flagship jobs, and a partitioned JDBC read from an in-process database.

The accounts and heartbeats in the golden case are made up for the test.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from pulsesync.operators.activity import activity_summary
from pulsesync.operators.publish import apply_updates
from pulsesync.plans import heartbeat_reports, summary, sync
from pulsesync.sources import schemas
from pulsesync.sources.readers import read_jdbc, read_table


def hb(i, user, t, machine="m1"):
    return (i, user, t, "a.py", "file", "coding", "p", "main", "Python", False, "vscode", "linux", machine, t)


def test_golden_summary(spark):
    accounts = spark.createDataFrame(
        [
            ("UA", datetime(2024, 1, 1), "A", "a@x.test", None, None),
            ("UB", datetime(2024, 1, 2), "B", "b@x.test", None, None),
            ("UC", datetime(2024, 1, 3), "C", None, None, None),
        ],
        schemas.ACCOUNTS,
    )
    rows = [
        hb(1, "UA", datetime(2025, 1, 20, 10, 0, 0)),  # first row: the cap, 120 s
        hb(2, "UA", datetime(2025, 1, 20, 10, 0, 30)),  # 30 s
        hb(3, "UA", datetime(2025, 1, 20, 10, 0, 30)),  # repeated time: the floor, 1 s
        hb(4, "UA", datetime(2025, 1, 20, 10, 5, 0), machine="m2"),  # 270 s gap: the cap, 120 s
        hb(5, "UA", datetime(2025, 3, 1, 0, 0, 0)),  # after the range: ignored
        hb(6, "UB", datetime(2024, 12, 1, 8, 0, 0)),  # in range, before the window: 120 s
        hb(7, "UZ", datetime(2025, 1, 20, 10, 0, 0)),  # no such account: ignored
    ]
    heartbeats = spark.createDataFrame(rows, schemas.HEARTBEATS)
    got = {r["id"]: r.asDict() for r in activity_summary(accounts, heartbeats).collect()}

    a = got["UA"]
    assert (a["first_heartbeat"], a["last_heartbeat"]) == (datetime(2025, 1, 20, 10, 0, 0), datetime(2025, 1, 20, 10, 5, 0))
    assert a["known_machines"] == ["m1", "m2"] and a["known_machine_count"] == 2
    assert a["thirty_day_active_machines"] == ["m1", "m2"]
    assert a["known_installations"] == ["vscode|linux|m1", "vscode|linux|m2"]
    # 120 + 30 + 1 + 120 = 271 s = 0.0753 h, published as 0.08
    assert a["total_hours_logged"] == 0.08 and a["thirty_day_hours_logged"] == 0.08

    b = got["UB"]
    assert b["total_hours_logged"] == 0.03 and b["thirty_day_hours_logged"] == 0.0
    assert b["thirty_day_active_machines"] is None and b["thirty_day_active_machine_count"] == 0

    c = got["UC"]
    assert c["first_heartbeat"] is None and c["known_machine_count"] is None
    assert c["thirty_day_active_machine_count"] is None
    assert c["total_hours_logged"] == 0.0 and c["thirty_day_hours_logged"] == 0.0
    assert set(got) == {"UA", "UB", "UC"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_credit_bounds_and_recent_within_total(spark, scale):
    source = data_dir(scale)
    credited = heartbeat_reports.credited_gaps(spark, source)
    per_user = credited.groupBy("user_id").agg(F.sum("rows").alias("n"), F.sum("credit_us").alias("us"))
    for r in per_user.collect():
        assert (119 + r["n"]) * 1_000_000 <= r["us"] <= 120 * r["n"] * 1_000_000
    s = summary.summary_frame(spark, source)
    assert s.where(F.col("thirty_day_hours_logged") > F.col("total_hours_logged")).count() == 0
    assert s.where(F.col("thirty_day_active_machine_count") > F.col("known_machine_count")).count() == 0


def test_snapshot_merge_is_idempotent(spark):
    source = data_dir("odd")
    plan = sync._plan(spark, source)
    updates = plan.updates.drop("account_id", "matched_on")
    once = apply_updates(plan.records, updates)
    twice = apply_updates(once, updates)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    assert once.count() == plan.records.count()


def _plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plan_has_no_expand_or_python(spark):
    plan = _plan_text(summary.summary_frame(spark, data_dir("sf0.001")))
    for node in ["Expand", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert node not in plan
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in plan


def test_heartbeats_are_scanned_once_per_aggregation(spark):
    def scans(frame):
        return sum("FileScan parquet" in line and "user_id" in line for line in _plan_text(frame).splitlines())

    source = data_dir("sf0.001")
    assert scans(heartbeat_reports.hours_logged(spark, source)) == 1
    assert scans(summary.summary_frame(spark, source)) == 2


def test_sync_plan_has_no_nested_loop_join(spark):
    plan = _plan_text(sync.plan_sync(spark, data_dir("sf0.001")))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_partitioned_jdbc_read_round_trip(spark):
    source = data_dir("sf0.001")
    accounts = read_table(spark, f"{source}/accounts.parquet", schemas.ACCOUNTS)
    url = "jdbc:derby:memory:pulsesync_accounts;create=true"
    accounts.write.jdbc(url, "ACCOUNTS", mode="overwrite")
    bounds = accounts.agg(F.min("created_at"), F.max("created_at")).first()
    read = read_jdbc(
        spark,
        url,
        "ACCOUNTS",
        schemas.ACCOUNTS,
        partition_column="created_at",
        lower_bound=str(bounds[0]),
        upper_bound=str(bounds[1]),
        num_partitions=4,
    )
    assert read.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, read.collect())) == sorted(map(tuple, accounts.collect()))
    last = F.lit(bounds[1]).cast("timestamp_ntz")
    late = read_jdbc(spark, url, "ACCOUNTS", schemas.ACCOUNTS).where(F.col("created_at") >= last)
    assert "GreaterThanOrEqual(created_at" in _plan_text(late)
    assert late.count() == accounts.where(F.col("created_at") >= last).count()
