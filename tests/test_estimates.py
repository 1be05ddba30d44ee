"""Sketch estimates stay within their stated error of the exact values."""

import duckdb
import pytest

from oracle import data_dir
from pulsesync.plans import estimates

RANGE = "time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00'"


def exact(sql, source):
    con = duckdb.connect()
    for t in ["accounts", "heartbeats"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_active_accounts_within_five_percent(spark, scale):
    source = data_dir(scale)
    want = dict(exact("SELECT CAST(time AS DATE), count(DISTINCT user_id) FROM heartbeats WHERE user_id IN (SELECT id FROM accounts) GROUP BY 1", source))
    got = dict(estimates.approx_daily_active_accounts(spark, source).collect())
    assert set(got) == set(want)
    for day, n in want.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_installations_within_five_percent(spark, scale):
    source = data_dir(scale)
    (machines, installs), = exact(
        f"""SELECT count(DISTINCT machine),
                   count(DISTINCT coalesce(editor,'') || '|' || coalesce(operating_system,'') || '|' || coalesce(machine,''))
            FROM heartbeats WHERE {RANGE} AND user_id IN (SELECT id FROM accounts)""",
        source,
    )
    row = estimates.approx_distinct_installations(spark, source).collect()[0]
    assert abs(row["machines"] - machines) <= 0.05 * machines
    assert abs(row["installations"] - installs) <= 0.05 * installs


def _acceptable(values, q, v):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gap_quantiles_rank_error(spark, scale):
    source = data_dir(scale)
    gaps = [
        r[0]
        for r in exact(
            f"""WITH d AS (SELECT DISTINCT user_id, time FROM heartbeats WHERE {RANGE} AND user_id IN (SELECT id FROM accounts))
                SELECT date_diff('microsecond', lag(time) OVER (PARTITION BY user_id ORDER BY time), time) g FROM d""",
            source,
        )
        if r[0] is not None
    ]
    row = estimates.approx_gap_quantiles(spark, source).collect()[0]
    assert row["gaps"] == len(gaps)
    for q, name in [(0.5, "p50_us"), (0.9, "p90_us"), (0.99, "p99_us")]:
        assert _acceptable(gaps, q, row[name])


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_hours_quantiles_rank_error(spark, scale):
    from pulsesync.plans import heartbeat_reports

    source = data_dir(scale)
    active = {r["id"] for r in heartbeat_reports.activity_span(spark, source).collect()}
    hours = [r["total_hours_logged"] for r in heartbeat_reports.hours_logged(spark, source).collect() if r["id"] in active]
    row = estimates.approx_hours_quantiles(spark, source).collect()[0]
    assert row["active_accounts"] == len(hours)
    for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        assert _acceptable(hours, q, row[name])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_cover_every_large_machine(spark, scale):
    source = data_dir(scale)
    counts = dict(
        exact(f"SELECT machine, count(*) FROM heartbeats WHERE {RANGE} AND machine IS NOT NULL AND user_id IN (SELECT id FROM accounts) GROUP BY 1", source)
    )
    n = sum(counts.values())
    got = dict(estimates.heavy_hitter_machines(spark, source).collect())
    assert len(got) <= 20
    for m, c in counts.items():
        if c >= 0.05 * n:
            assert m in got
    for m, c in got.items():
        assert abs(c - counts[m]) <= 0.01 * n
