"""Micro-batch state: exactly-once writes, incremental credit and session
merging give the same results as the batch jobs over all rows.

The heartbeat rows below are made up for the test: two accounts, an
orphan id and a user-less row, with exact repeats, rows around midnight,
a late row that bridges a gap, and rows on the day of the window cutoff.
"""

from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hsettings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oracle import assert_same, reference_sql
from pulsesync.operators.activity import activity_summary
from pulsesync.operators.publish import DryRunSender, apply_updates
from pulsesync.operators.ranges import ACTIVITY_COLUMNS
from pulsesync.operators.sessions import sessions
from pulsesync.plans import heartbeat_reports
from pulsesync.plans.sync import SyncPlan
from pulsesync.settings import SummarySettings, SyncSettings
from pulsesync.sources import schemas
from pulsesync.sources.readers import Tables
from pulsesync.streaming.source import heartbeat_stream
from pulsesync.streaming.batchlog import BatchLog
from pulsesync.streaming.counters import ingest_batch, ingested
from pulsesync.streaming.credit_state import CreditState
from pulsesync.streaming.sessions import FRAGMENTS, merge_fragments
from pulsesync.streaming.target import TargetState, track_target

T0 = datetime(2025, 1, 1, 9, 59, 0)  # one minute before the default window cutoff


def hb(i, user, t, machine="m1", editor="vscode", created=None):
    created = created or t + timedelta(seconds=5)
    return (i, user, t, "f.py", "file", "coding", "p", "main", "Python", False, editor, "linux", machine, created)


def batches():
    a, b, orphan = "UAAAAAAAAAAAAA", "UBBBBBBBBBBBBB", "UZZZZZZZZZZZZZ"
    first = [
        hb(1, a, T0),
        hb(2, a, T0 + timedelta(seconds=30)),
        hb(3, a, T0 + timedelta(seconds=30)),  # same time: earns the floor
        hb(4, a, T0 + timedelta(seconds=400)),
        hb(5, b, datetime(2025, 1, 10, 23, 59, 10)),
        hb(6, orphan, T0),
        hb(7, None, T0),
    ]
    second = [
        hb(8, b, datetime(2025, 1, 11, 0, 0, 40), machine="m2"),  # just after midnight
        hb(9, a, T0 + timedelta(seconds=3600)),
        hb(5, b, datetime(2025, 1, 10, 23, 59, 10)),  # redelivered copy
    ]
    third = [
        # late rows: sent long before they arrive
        hb(10, a, T0 + timedelta(seconds=200), created=datetime(2025, 1, 20)),
        hb(11, b, datetime(2025, 1, 10, 23, 58, 30), machine="m3", created=datetime(2025, 1, 21)),
        hb(12, a, datetime(2024, 11, 5, 12, 0), created=datetime(2025, 1, 21)),
    ]
    return [first, second, third]


@pytest.fixture
def frames(spark):
    parts = [spark.createDataFrame(rows, schemas.HEARTBEATS) for rows in batches()]
    accounts = spark.createDataFrame(
        [("UAAAAAAAAAAAAA", datetime(2024, 1, 1), "A", "a@x.test", None, None), ("UBBBBBBBBBBBBB", datetime(2024, 1, 2), "B", None, None, None)],
        schemas.ACCOUNTS,
    )
    return parts, accounts


def test_uncommitted_attempt_is_invisible_and_replay_is_skipped(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "state"))
    df = spark.createDataFrame([(1, "x")], "n long, s string")
    token = log.begin(0)
    log.write("t", df, 0, token)
    assert log.read("t", df.schema).count() == 0  # written but not committed
    log.commit(0, token)
    assert log.read("t", df.schema).count() == 1
    assert log.begin(0) is None
    failed = log.begin(1)
    log.write("t", df, 1, failed)  # the attempt dies before committing
    retry = log.begin(1)
    log.write("t", df, 1, retry)
    log.commit(1, retry)
    assert log.read("t", df.schema).count() == 2


def test_incremental_credit_equals_batch(spark, tmp_path, frames):
    parts, accounts = frames
    state = CreditState(spark, str(tmp_path / "credit"))
    for i, part in enumerate(parts):
        state.apply(part, i)
    state.apply(parts[1], 1)  # a replayed batch changes nothing

    source = tmp_path / "tables"
    accounts.write.parquet(str(source / "accounts.parquet"))
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2])
    everything.write.parquet(str(source / "heartbeats.parquet"))

    want = sorted(map(tuple, heartbeat_reports.daily_hours(spark, str(source)).collect()))
    got = sorted(map(tuple, state.daily_hours(accounts).collect()))
    assert got == want

    for as_of in [datetime(2025, 1, 31, 10), datetime(2025, 1, 31, 10, 0, 30), datetime(2025, 2, 9, 10, 1)]:
        expected = activity_summary(accounts, everything, SummarySettings(as_of=as_of))
        assert sorted(map(repr, state.summary(accounts, as_of).collect())) == sorted(map(repr, expected.collect()))


def test_only_changed_days_get_new_versions(spark, tmp_path, frames):
    parts, accounts = frames
    state = CreditState(spark, str(tmp_path / "credit"))
    for i, part in enumerate(parts):
        state.apply(part, i)
    versions = state.log.read("day_credit", state.day_credit().schema, keep_tags=True)
    last = versions.where(F.col("batch") == 2).select("user_id", "day").collect()
    # the third batch lands on a's first day, b's evening and a day in
    # November; b's next day is recomputed too but its first row keeps its
    # predecessor (the late row is earlier), so it gets no new version
    assert {(r["user_id"], str(r["day"])) for r in last} == {
        ("UAAAAAAAAAAAAA", "2025-01-01"),
        ("UBBBBBBBBBBBBB", "2025-01-10"),
        ("UAAAAAAAAAAAAA", "2024-11-05"),
    }


def test_a_first_batch_is_not_joined_with_the_empty_state(spark, tmp_path, frames):
    state = CreditState(spark, str(tmp_path / "credit"))
    rows = frames[0][0].where(F.col("user_id").isNotNull())
    new = rows.groupBy("user_id", "time").agg(F.count(F.lit(1)).alias("rows")).withColumn("day", F.to_date("time"))
    plan = state._changed_days(new)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2  # the gaps between hours, and the days that the batch touches


def test_a_batch_keeps_only_the_columns_it_uses(spark, tmp_path, frames, monkeypatch):
    batch, kept = frames[0][0], []
    persist = type(batch).persist
    monkeypatch.setattr(type(batch), "persist", lambda df: kept.append(df.columns) or persist(df))
    CreditState(spark, str(tmp_path / "credit")).apply(batch, 0)
    assert kept == [ACTIVITY_COLUMNS, ["user_id", "time", "rows", "day"]]


def test_session_fragments_merge_to_batch_sessions(spark, frames):
    parts, _ = frames
    s = SummarySettings()
    fragments = None
    for part in parts:
        rows = part.where(F.col("user_id").isNotNull()).select("user_id", "time")
        piece = sessions(rows, s)
        fragments = piece if fragments is None else fragments.unionByName(piece)
    merged = merge_fragments(spark.createDataFrame(fragments.collect(), FRAGMENTS), s.cap_us)
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("user_id").isNotNull())
    want = sessions(everything.select("user_id", "time"), s)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, want.collect()))


def test_ingest_batches_are_idempotent(spark, tmp_path, frames):
    parts, _ = frames
    table = str(tmp_path / "ingest")
    process = ingest_batch(spark, table)
    for i, part in enumerate(parts):
        process(part, i)
    process(parts[1], 1)
    rows = ingested(spark, table)
    assert rows.count() == rows.select("id").distinct().count() == 11
    assert spark.read.parquet(f"{table}/quarantine").count() == 1


def test_ingest_keeps_no_copy_of_a_batch(spark, tmp_path, frames, monkeypatch):
    batch = frames[0][0]
    monkeypatch.setattr(type(batch), "persist", None)
    ingest_batch(spark, str(tmp_path / "ingest"))(batch.unionByName(batch), 0)
    rows = ingested(spark, str(tmp_path / "ingest"))
    assert rows.count() == batch.where("user_id is not null").select("id").distinct().count()


def _made_up_rows():
    # made-up heartbeats around the window cutoff (2025-01-01 10:00) and a
    # midnight, with repeats, for two accounts
    a, b = "UAAAAAAAAAAAAA", "UBBBBBBBBBBBBB"
    times = [
        (a, datetime(2025, 1, 1, 9, 58)), (a, datetime(2025, 1, 1, 9, 59, 30)), (a, datetime(2025, 1, 1, 10, 0, 10)),
        (a, datetime(2025, 1, 1, 10, 0, 10)), (a, datetime(2025, 1, 1, 10, 3)), (a, datetime(2024, 12, 31, 23, 59, 50)),
        (b, datetime(2025, 1, 5, 23, 59)), (b, datetime(2025, 1, 6, 0, 0, 30)), (b, datetime(2025, 1, 6, 0, 2, 0)),
        (b, datetime(2025, 1, 6, 0, 2, 0)), (b, datetime(2025, 1, 30, 12, 0)), (a, datetime(2025, 1, 31, 9, 0)),
    ]
    return [hb(i + 100, u, t, machine=f"m{i % 3}") for i, (u, t) in enumerate(times)]


@hsettings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.data())
def test_any_arrival_order_gives_the_batch_summary(spark, tmp_path_factory, data):
    rows = _made_up_rows()
    order = data.draw(st.permutations(range(len(rows))))
    cuts = sorted(data.draw(st.sets(st.integers(1, len(rows) - 1), min_size=1, max_size=3)))
    shuffled = [rows[i] for i in order]
    pieces = [shuffled[i:j] for i, j in zip([0] + cuts, cuts + [len(rows)])]
    accounts = spark.createDataFrame(
        [("UAAAAAAAAAAAAA", datetime(2024, 1, 1), "A", None, None, None), ("UBBBBBBBBBBBBB", datetime(2024, 1, 1), "B", "", None, None)],
        schemas.ACCOUNTS,
    )
    state = CreditState(spark, str(tmp_path_factory.mktemp("arrival") / "credit"))
    for i, piece in enumerate(pieces):
        state.apply(spark.createDataFrame(piece, schemas.HEARTBEATS), i)
    everything = spark.createDataFrame(rows, schemas.HEARTBEATS)
    for as_of in [datetime(2025, 1, 31, 10), datetime(2025, 2, 6, 0, 1)]:
        want = activity_summary(accounts, everything, SummarySettings(as_of=as_of))
        assert sorted(map(repr, state.summary(accounts, as_of).collect())) == sorted(map(repr, want.collect()))


def test_tracked_stream_writes_summary_each_batch(spark, tmp_path, frames):
    from pulsesync.streaming.credit_state import track_credit

    parts, accounts = frames
    landing = tmp_path / "landing"
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(landing / f"chunk-{i}"))
    as_of = datetime(2025, 1, 31, 10)
    state = track_credit(
        spark, str(landing / "*" / "*.parquet"), str(tmp_path / "state"), accounts, summary_as_of=as_of
    )
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2])
    want = activity_summary(accounts, everything, SummarySettings(as_of=as_of))
    assert sorted(map(repr, state.latest_summary.collect())) == sorted(map(repr, want.collect()))


def test_files_without_a_declared_column_stop_a_stream_before_it_writes(spark, sf0001, tmp_path):
    beats = spark.read.parquet(f"{sf0001}/heartbeats.parquet")
    beats.drop("user_id").write.parquet(f"{tmp_path}/landing")
    with pytest.raises(ValueError, match="user_id"):
        heartbeat_stream(spark, f"{tmp_path}/landing")
    beats.withColumn("time", beats["time"].cast("string")).write.parquet(f"{tmp_path}/other")
    with pytest.raises(ValueError, match="time"):
        heartbeat_stream(spark, f"{tmp_path}/other")
    assert heartbeat_stream(spark, f"{tmp_path}/nothing-yet/*.parquet").isStreaming


def test_folded_state_stays_small_across_restarts(spark, tmp_path):
    rows = _made_up_rows()
    accounts = spark.createDataFrame([("UAAAAAAAAAAAAA", datetime(2024, 1, 1), "A", None, None, None)], schemas.ACCOUNTS)
    for i, row in enumerate(rows):
        if i % 7 == 0:  # a restart
            state = CreditState(spark, str(tmp_path / "credit"), fold_every=2)
        state.apply(spark.createDataFrame([row], schemas.HEARTBEATS), i)
        state.apply(spark.createDataFrame([row], schemas.HEARTBEATS), i)  # run again: counts once
    assert state.log.markers().count() <= 2
    # two generations of this run, one or two of the run before
    assert len(list((tmp_path / "credit" / "generations").iterdir())) <= 4
    want = activity_summary(accounts, spark.createDataFrame(rows, schemas.HEARTBEATS), SummarySettings())
    assert state.summary(accounts).collect() == want.collect()


def test_target_follows_arriving_heartbeats(spark, tmp_path):
    # made-up people: a and b share an email, so the record moves from a to b; c's record is refused once
    a, b, c = "UAAAAAAAAAAAAA", "UBBBBBBBBBBBBB", "UCCCCCCCCCCCCC"
    accounts = spark.createDataFrame([(i, datetime(2024, 1, 1), i, e, None, None) for i, e in ((a, "x@x.test"), (b, "x@x.test"), (c, None))], schemas.ACCOUNTS)
    empty = [None] * (len(schemas.SYNC_RECORDS.fields) - 4)
    keys = [("rec1", a, None), ("rec2", b, None), ("rec3", c, None)]
    records = spark.createDataFrame([(r, datetime(2024, 1, 1), i, e, *empty) for r, i, e in keys], schemas.SYNC_RECORDS)
    steps = [[hb(1, a, T0), hb(2, c, T0)], [hb(3, b, T0 + timedelta(hours=1))], [hb(4, a, T0 - timedelta(hours=2))]]
    credit, seen = CreditState(spark, str(tmp_path / "credit")), []
    for i, rows in enumerate(steps):
        sender = DryRunSender(["rec3"] if i == 0 else [])
        target = TargetState(spark, str(tmp_path / "target"), records, SyncSettings(batch_size=1), sender)
        credit.apply(spark.createDataFrame(rows, schemas.HEARTBEATS), i)
        statuses = target.refresh(credit.summary(accounts), credit.settings.as_of, i)
        seen.append({r["record_id"]: r["status"] for r in statuses.collect()})
    assert seen == [{"rec1": "sent", "rec3": "write_failed"}, {"rec1": "sent", "rec2": "sent", "rec3": "sent"}, {}]
    everything = spark.createDataFrame([r for rows in steps for r in rows], schemas.HEARTBEATS)
    plan = SyncPlan(activity_summary(accounts, everything, SummarySettings()), records, SummarySettings().as_of)
    assert sorted(map(repr, target.snapshot().collect())) == sorted(map(repr, apply_updates(records, plan.updates).collect()))


def test_target_stream_in_several_batches(spark, sf0001, tmp_path):
    tables = Tables(spark, sf0001)
    tables.heartbeats.repartition(3).write.parquet(f"{tmp_path}/landing")
    drain = lambda: track_target(spark, f"{tmp_path}/landing", f"{tmp_path}/state", tables.accounts, tables.sync_records, max_files_per_trigger=1, fold_every=1)
    drain()
    assert_same(drain().snapshot(), reference_sql("apply_target_updates"), sf0001)
