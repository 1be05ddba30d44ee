"""Record owners over time, against a plain plan of every run clock."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from oracle import data_dir
from pulsesync.plans.owner_history import record_owner_history
from pulsesync.settings import SummarySettings
from pulsesync.sources import schemas
from pulsesync.sources.readers import Tables


def replay(tables):
    """(record, from, to, account, key) of every stretch, one plan per clock."""
    s = SummarySettings()
    clocks = sorted({r[0] for r in tables.sync_runs.select("as_of").collect()})
    accounts = tables.accounts.select("id", "email", "created_at").collect()
    beats = sorted((r[2], r[0], r[1]) for r in tables.heartbeats.select("user_id", "time", "created_at").collect() if r[0] and s.start <= r[1] <= s.end)
    by_id, by_email = {}, {}
    for r, i, e in sorted(map(tuple, tables.sync_records.select("record_id", "slack_id", "email").collect())):
        by_id[i], by_email[e] = r, r
    last, seen, open_, out = {}, 0, {}, set()
    for clock in clocks:
        while seen < len(beats) and beats[seen][0] <= clock:
            _, user, time = beats[seen]
            last[user], seen = max(time, last.get(user, time)), seen + 1
        rank = lambda a: (a["id"] not in last, -(last.get(a["id"], s.start) - s.start), a["created_at"], a["id"])
        groups = defaultdict(list)
        for a in accounts:
            groups[(a["email"], "") if a["email"] else ("", a["id"])].append(a)
        owners = defaultdict(list)
        for members in groups.values():
            a = min(members, key=rank)
            record, how = (by_id[a["id"]], "id") if a["id"] in by_id else (by_email.get(a["email"]) if a["email"] else None, "email")
            if record:
                owners[record].append((rank(a), a["id"], how))
        now = {r: min(c)[1:] for r, c in owners.items()}
        for r in open_.keys() | now.keys():
            if r in open_ and open_[r][1] != now.get(r):
                since, owner = open_.pop(r)
                out.add((r, since, clock, *owner))
            if r in now and r not in open_:
                open_[r] = clock, now[r]
    return out | {(r, since, None, *owner) for r, (since, owner) in open_.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_owner_history_equals_a_plan_per_clock(spark, scale):
    got = list(map(tuple, record_owner_history(spark, data_dir(scale)).collect()))
    assert len(set(got)) == len(got)
    assert set(got) == replay(Tables(spark, data_dir(scale)))


def test_owners_that_change_often(spark, tmp_path):
    # made-up accounts that share few emails, and records that name one account and the email of another
    rng, day = random.Random(5), datetime(2025, 1, 1)
    people = [(f"U{i:02}", day + timedelta(hours=i // 3), None, rng.choice(["a@x.test", "b@x.test", "c@x.test", "", None]), None, None) for i in range(14)]
    fields = len(schemas.SYNC_RECORDS.fields) - 4
    records = [(f"rec{i}", day, rng.choice([p[0] for p in people] + [None]), rng.choice(["a@x.test", "b@x.test", "c@x.test", None]), *[None] * fields) for i in range(9)]
    beats = []
    for i in range(150):
        at = day + timedelta(minutes=rng.randrange(3000))
        beats.append((i, f"U{rng.randrange(16):02}", at, *[None] * 10, at + timedelta(minutes=rng.randrange(600))))
    runs = [(k, day + timedelta(hours=k), day + timedelta(hours=k), day, day, 30, 1.0, 120.0, 10, "", "failed") for k in range(60)]
    tables = {"accounts": (people, schemas.ACCOUNTS), "heartbeats": (beats, schemas.HEARTBEATS), "sync_records": (records, schemas.SYNC_RECORDS), "sync_runs": (runs, schemas.SYNC_RUNS)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    expected = replay(Tables(spark, str(tmp_path)))
    assert len(expected) > 20
    assert set(map(tuple, record_owner_history(spark, str(tmp_path)).collect())) == expected
