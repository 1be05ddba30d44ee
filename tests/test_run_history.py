"""Replaying recent-window metrics over the run schedule equals computing
the full summary once per run clock."""

from datetime import datetime, timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from oracle import data_dir
from pulsesync.operators.activity import activity_summary
from pulsesync.plans import run_history
from pulsesync.sources import schemas
from pulsesync.sources.readers import Tables


def brute_force(spark, source):
    tables = Tables(spark, source)
    out = {}
    for clock in run_history.run_clocks(tables.sync_runs).collect():
        s = run_history._settings_of(clock).with_(as_of=clock["as_of"])
        summary = activity_summary(tables.accounts, tables.heartbeats, s)
        for r in summary.collect():
            out[(clock["as_of"], r["id"])] = r
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_summary_per_run_matches_full_summaries(spark, scale):
    source = data_dir(scale)
    expected = brute_force(spark, source)
    got = run_history.summary_per_run(spark, source).collect()
    want = {
        k: (r["thirty_day_hours_logged"], r["thirty_day_active_machine_count"], r["thirty_day_active_installation_count"])
        for k, r in expected.items()
        if r["thirty_day_active_machines"] is not None
    }
    have = {
        (r["as_of"], r["id"]): (
            r["thirty_day_hours_logged"],
            r["thirty_day_active_machine_count"],
            r["thirty_day_active_installation_count"],
        )
        for r in got
    }
    assert len(have) == len(got)
    assert have == want
    # idle accounts included, every account has a row at every clock
    full = run_history.summary_per_run_all_accounts(spark, source).collect()
    assert len(full) == len(expected)
    assert {(r[0], r[1]): tuple(r)[2:] for r in full} == {k: want.get(k, (0.0, 0, 0)) for k in expected}


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_window_expiry_changes_matches_consecutive_summaries(spark, scale):
    source = data_dir(scale)
    expected = brute_force(spark, source)
    clocks = sorted({a for a, _ in expected})
    ids = {i for _, i in expected}
    want = set()
    for prev, cur in zip(clocks, clocks[1:]):
        for i in ids:
            before = expected[(prev, i)]["thirty_day_hours_logged"]
            after = expected[(cur, i)]["thirty_day_hours_logged"]
            if before != after:
                want.add((cur, i, before, after))
    got = {tuple(r) for r in run_history.window_expiry_changes(spark, source).collect()}
    assert got == want
    assert want  # the schedule spans more than a month, so something changes


START = datetime(2024, 12, 1)


def made_up_tables(spark, folder, accounts, beats, runs):
    """``beats`` holds (account, hours since START, machine), ``runs`` (hours since START, gap cap)."""
    hours = lambda n: START + timedelta(hours=n)
    rows = {
        "accounts": (schemas.ACCOUNTS, [{"id": a, "created_at": START} for a in accounts]),
        "heartbeats": (schemas.HEARTBEATS, [{"id": i, "user_id": a, "time": hours(t), "machine": m, "created_at": hours(t)} for i, (a, t, m) in enumerate(beats)]),
        "sync_runs": (
            schemas.SYNC_RUNS,
            [
                {"run_id": i, "as_of": hours(t), "started_at": hours(t), "range_start": START, "range_end": hours(2000), "window_days": 30}
                | {"gap_floor_seconds": 1.0, "gap_cap_seconds": cap, "batch_size": 10, "field_prefix": "", "status": "succeeded"}
                for i, (t, cap) in enumerate(runs)
            ],
        ),
    }
    for name, (schema, found) in rows.items():
        spark.createDataFrame(found, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_settings_that_change_between_runs(spark, tmp_path):
    beats = [("a", 24 * k + m / 90, f"m{k % 3}") for k in range(3) for m in range(40)] + [("b", 900 + m / 9, "m") for m in range(30)]
    runs = [(0, 120.0), (30, 120.0), (60, 40.0), (700, 40.0), (760, 120.0), (800, 40.0), (905, 120.0), (1700, 120.0)]
    source = made_up_tables(spark, tmp_path, "abc", beats, runs)
    expected = {k: (r["thirty_day_hours_logged"], r["thirty_day_active_machine_count"] or 0) for k, r in brute_force(spark, source).items()}
    full = run_history.summary_per_run_all_accounts(spark, source).collect()
    assert len(full) == len(expected) == 24
    assert {(r[0], r[1]): (r[2], r[3]) for r in full} == expected
    steps = pairwise(sorted({clock for clock, _ in expected}))
    changes = {(y, i, expected[x, i][0], expected[y, i][0]) for x, y in steps for i in "abc" if expected[x, i][0] != expected[y, i][0]}
    assert {tuple(r) for r in run_history.window_expiry_changes(spark, source).collect()} == changes
    assert len(changes) > 4


def test_history_grows_with_changes_not_with_runs(spark, tmp_path):
    accounts = [f"account {k}" for k in range(200)]
    source = made_up_tables(spark, tmp_path, accounts, [(a, 5, "m") for a in accounts], [(k, 120.0) for k in range(1000)])
    assert run_history.account_spans(spark, source)[1].count() == len(accounts)
    assert run_history.summary_per_run_all_accounts(spark, source, f"{tmp_path}/history").count() == 200_000
    assert sum(p.stat().st_size for p in (tmp_path / "history").glob("*.parquet")) < 50_000


def test_row_groups_of_the_history_end_by_their_number_of_rows(spark, tmp_path):
    accounts = [f"account {k}" for k in range(1100)]
    source = made_up_tables(spark, tmp_path, accounts, [("account 7", 5, "m")], [(k, 120.0) for k in range(1000)])
    run_history.summary_per_run_all_accounts(spark, source, f"{tmp_path}/history")
    files = [pq.ParquetFile(p).metadata for p in (tmp_path / "history").glob("*.parquet")]
    groups = [m.row_group(g).num_rows for m in files for g in range(m.num_row_groups)]
    assert sum(groups) == 1_100_000
    assert max(groups) == run_history.ROW_GROUP_ROWS


def test_changes_are_found_without_a_row_for_every_run(spark, tmp_path, monkeypatch):
    source = made_up_tables(spark, tmp_path, "ab", [("a", 5, "m")], [(0, 120.0), (700, 120.0), (800, 120.0), (900, 120.0)])
    monkeypatch.setattr(run_history, "summary_per_run", None)
    changes = run_history.window_expiry_changes(spark, source).collect()
    assert list(map(tuple, changes)) == [(START + timedelta(hours=800), "a", 0.03, 0.0)]


def test_asof_lookup_off_the_hour(spark):
    from pulsesync.functions.timefns import epoch_micros
    from pulsesync.operators.asof import with_asof_index

    points = spark.createDataFrame(
        [(datetime(2025, 1, 1, 0, 0), 0), (datetime(2025, 1, 1, 0, 30), 1), (datetime(2025, 1, 1, 3, 0), 2)],
        "a timestamp_ntz, k long",
    ).select(epoch_micros("a").alias("point_us"), "k")
    rows = spark.createDataFrame(
        [
            (1, datetime(2024, 12, 31, 23, 59)),
            (2, datetime(2025, 1, 1, 0, 0)),
            (3, datetime(2025, 1, 1, 0, 29, 59)),
            (4, datetime(2025, 1, 1, 0, 30)),
            (5, datetime(2025, 1, 1, 2, 59)),
            (6, datetime(2025, 1, 1, 3, 0)),
            (7, datetime(2025, 3, 1, 0, 0)),
        ],
        "n int, t timestamp_ntz",
    )
    got = dict(with_asof_index(rows, epoch_micros("t"), points).select("n", "k").collect())
    assert got == {2: 0, 3: 0, 4: 1, 5: 1, 6: 2, 7: 2}
