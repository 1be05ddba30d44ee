"""Batched delivery and per-dimension hours: the properties these jobs
promise where the exact rows are left open (which records share a failing
call; which editor takes the larger credit at a repeated time)."""

from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest

from oracle import data_dir
from pulsesync.__main__ import main
from pulsesync.operators.publish import DryRunSender
from pulsesync.operators.ranges import in_range
from pulsesync.plans import heartbeat_reports, publishing, sync
from pulsesync.settings import SummarySettings
from pulsesync.sources.readers import TableFrames, Tables, database_tables

sender = DryRunSender()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_send_update_batches_statuses(spark, scale):
    source = data_dir(scale)
    planned = sorted(r["record_id"] for r in sync.plan_sync(spark, source).select("record_id").collect())
    failing = set(planned[:: max(1, len(planned) // 3)][:3])
    rows = publishing.send_update_batches(spark, source, failing=failing).collect()
    assert sorted(r["record_id"] for r in rows) == planned
    by_size = Counter(r["call_size"] for r in rows)
    for size, n in by_size.items():
        assert 1 <= size <= 10
        assert n % size == 0  # records in calls of size s come s at a time
    status = {r["record_id"]: r["status"] for r in rows}
    assert all(status[f] == "write_failed" for f in failing)
    failed = [r for r in rows if r["status"] == "write_failed"]
    assert len(failed) <= 10 * len(failing)
    assert {r["status"] for r in rows} <= {"sent", "write_failed"}


def test_send_update_batches_without_failures(spark):
    source = data_dir("sf0.001")
    rows = publishing.send_update_batches(spark, source).collect()
    assert rows and all(r["status"] == "sent" for r in rows)


def test_run_from_a_shell_reports_failed_writes(spark, monkeypatch, capsys):
    source = data_dir("sf0.001")
    assert main([source, "--sender", f"{__name__}:sender"]) == 0
    record = sync.plan_sync(spark, source).first()["record_id"]
    monkeypatch.setitem(globals(), "sender", DryRunSender([record]))
    assert main([source, "--sender", f"{__name__}:sender"]) == 1
    assert "RuntimeError: target rejected 1 record(s)" in capsys.readouterr().err


def test_shell_run_uses_the_given_or_the_current_clock(spark, tmp_path):
    source = data_dir("sf0.001")
    stamps = lambda name: {r[0] for r in spark.read.parquet(f"{tmp_path}/{name}/plan").select("last_synced_from_db").distinct().collect()}
    assert main([source, "--sender", f"{__name__}:sender", "--as-of", "2025-01-20T12:00+02:00", "--output-dir", f"{tmp_path}/then"]) == 0
    assert stamps("then") == {"2025-01-20T10:00:00.000Z"}
    before = datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
    assert main([source, "--sender", f"{__name__}:sender", "--output-dir", f"{tmp_path}/now"]) == 0
    (now,) = stamps("now")
    assert before[:19] <= now[:19] <= datetime.now(timezone.utc).isoformat()[:19]


def test_database_reads_only_the_range_in_slices(spark):
    tables = Tables(spark, data_dir("sf0.001"))
    url = "jdbc:derby:memory:pulsesync_run;create=true"
    for name in ("accounts", "heartbeats", "sync_records"):
        getattr(tables, name).write.jdbc(url, name, mode="overwrite")
    s = SummarySettings()
    frames = database_tables(spark, url, s.start, s.end, 5)
    assert frames.heartbeats.rdd.getNumPartitions() == 5
    rows = lambda frame: sorted(map(tuple, frame.select("id", "user_id", "time").collect()), key=str)
    assert rows(frames.heartbeats) == rows(in_range(tables.heartbeats, s))


def test_hourly_run_over_frames(spark):
    tables = Tables(spark, data_dir("sf0.001"))
    run = publishing.run_hourly_sync(spark, TableFrames(tables.accounts, tables.heartbeats, tables.sync_records))
    assert not run.failed
    assert run.report.count() == tables.accounts.count()


FUNCS = {
    "editor": heartbeat_reports.hours_by_editor,
    "operating_system": heartbeat_reports.hours_by_operating_system,
    "language": heartbeat_reports.hours_by_language,
    "project": heartbeat_reports.hours_by_project,
}


@pytest.mark.parametrize("dim", sorted(FUNCS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hours_by_dimension(spark, scale, dim):
    source = data_dir(scale)
    fn = FUNCS[dim]
    got = {r[dim]: (r["hours"], r["accounts"]) for r in fn(spark, source).collect()}
    con = duckdb.connect()
    for t in ["accounts", "heartbeats"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    rng = "time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00'"
    accounts = dict(
        con.execute(
            f"SELECT {dim}, count(DISTINCT user_id) FROM heartbeats WHERE {rng} AND user_id IN (SELECT id FROM accounts) GROUP BY 1"
        ).fetchall()
    )
    assert {k: v[1] for k, v in got.items()} == accounts
    per_account = [r["total_hours_logged"] for r in heartbeat_reports.hours_logged(spark, source).collect()]
    total = sum(per_account)
    # both sides round each group to hundredths: at most half a hundredth each
    slack = 0.005 * (len(got) + len(per_account)) + 1e-9
    assert abs(sum(v[0] for v in got.values()) - total) <= slack
