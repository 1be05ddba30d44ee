"""The bucketed per-user gap window and sessions agree with a plain sort
per user, whatever the bucket width: repeated times, empty buckets between
rows, rows exactly on bucket edges, and one user holding most rows."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings as hsettings
from hypothesis import strategies as st

from pulsesync.operators.gaps import credited, with_previous_time
from pulsesync.operators.sessions import sessions
from pulsesync.settings import SummarySettings

BASE = datetime(2025, 1, 1)
CAP = 120 * 1_000_000
FLOOR = 1_000_000

# made-up (user, seconds-offset) rows; "hot" is the busy user
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(min_value=0, max_value=4 * 3600)),
    min_size=1,
    max_size=60,
)


def brute(rows):
    by_user = {}
    for u, t in rows:
        by_user.setdefault(u, []).append(t)
    prev, credit, sess = [], [], []
    for u, ts in by_user.items():
        ts.sort()
        start, count = None, 0
        for i, t in enumerate(ts):
            p = ts[i - 1] if i else None
            prev.append((u, t, p))
            gap = None if p is None else (t - p) * 1_000_000
            credit.append((u, t, CAP if gap is None else max(FLOOR, min(gap, CAP))))
            if p is None or gap > CAP:
                if start is not None:
                    sess.append((u, start, last, count))
                start, count = t, 0
            count += 1
            last = t
        sess.append((u, start, last, count))
    return sorted(prev, key=repr), sorted(credit), sorted(sess)


def frame(spark, rows):
    data = [(u, BASE + timedelta(seconds=t)) for u, t in rows]
    return spark.createDataFrame(data, "user_id string, time timestamp_ntz")


def secs(ts):
    return None if ts is None else int((ts - BASE).total_seconds())


@hsettings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, bucket_minutes=st.sampled_from([1, 7, 60]))
def test_bucketed_window_matches_sort(spark, rows, bucket_minutes):
    s = SummarySettings(bucket_minutes=bucket_minutes)
    df = frame(spark, rows)
    want_prev, want_credit, want_sessions = brute(rows)

    got_prev = sorted(
        ((r["user_id"], secs(r["time"]), secs(r["prev_time"])) for r in with_previous_time(df, s.bucket_us).collect()),
        key=repr,
    )
    assert got_prev == want_prev

    got_credit = sorted((r["user_id"], secs(r["time"]), r["credit_us"]) for r in credited(df, s).collect())
    assert got_credit == want_credit

    got_sessions = sorted(
        (r["user_id"], secs(r["session_start"]), secs(r["session_end"]), r["heartbeats"]) for r in sessions(df, s).collect()
    )
    assert got_sessions == want_sessions
