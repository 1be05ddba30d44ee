"""Reports over heartbeats: the pieces of the summary on their own, and
activity views built from the same gap and credit rules.

Rule of thumb used throughout: reduce per user (or per user and group)
first, with Spark's map-side partial aggregation, and only then check
``user_id`` against the account table.  The large table is shuffled once,
by its grouping keys, and never just to drop orphan ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsesync.functions.credit import hours_or_zero, row_credit, to_hours
from pulsesync.functions.keys import installation_key
from pulsesync.functions.timefns import epoch_micros, micros_between, ntz, sync_stamp, utc_day, week_start
from pulsesync.operators.activity import activity_summary, credit_totals, device_sets
from pulsesync.operators.gaps import credited, distinct_time_gaps, with_gaps
from pulsesync.operators.overlaps import overlaps
from pulsesync.operators.ranges import activity_rows, cohort, in_range
from pulsesync.operators.sessions import session_stats, sessions
from pulsesync.settings import SummarySettings
from pulsesync.sources.readers import Tables
from pulsesync.sources.tables import publish


def _settings(settings: SummarySettings | None) -> SummarySettings:
    return (settings or SummarySettings()).validate()


def only_accounts(df: DataFrame, accounts: DataFrame, key: str = "user_id") -> DataFrame:
    """Keep rows whose ``key`` is an account id."""
    ids = accounts.select(F.col("id").alias(key))
    return df.join(ids, key, "left_semi")


# --- rows ------------------------------------------------------------------


def heartbeats_in_range(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Every heartbeat row with ``start <= time <= end``; repeats kept."""
    return in_range(Tables(spark, source_dir).heartbeats, _settings(settings))


def cohort_heartbeats(
    spark: SparkSession, source_dir: str, limit: int = 500, offset: int = 0, settings: SummarySettings | None = None
) -> DataFrame:
    """In-range heartbeats of the accounts at sign-up positions
    ``offset+1 .. offset+limit``."""
    tables = Tables(spark, source_dir)
    # written first: Spark then knows how few ids it joins to the heartbeats
    ids = publish(spark, cohort(tables.accounts, limit, offset).select(F.col("id").alias("user_id")), "cohort")
    rows = in_range(tables.heartbeats, _settings(settings))
    return rows.join(ids, "user_id", "left_semi").select(*rows.columns)


def recent_heartbeats(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Each in-range row flagged as inside or outside the trailing window."""
    s = _settings(settings)
    rows = in_range(Tables(spark, source_dir).heartbeats, s)
    return rows.select("id", "user_id", "time", (F.col("time") >= ntz(s.cutoff)).alias("recent"))


def redelivered_heartbeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heartbeat ids stored on more than one row, with the copy count."""
    hb = Tables(spark, source_dir).heartbeats
    grouped = hb.groupBy("id").agg(
        F.min("user_id").alias("user_id"), F.min("time").alias("time"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.where(F.col("copies") >= 2)


# --- gaps and credit ---------------------------------------------------------


def heartbeat_gaps(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Per account and distinct in-range time: rows at that time and the
    microseconds since the previous distinct time."""
    s = _settings(settings)
    tables = Tables(spark, source_dir)
    gaps = distinct_time_gaps(activity_rows(tables.heartbeats, s), s)
    return only_accounts(gaps, tables.accounts).select("user_id", "time", "rows", "gap_us")


def credited_gaps(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Per account and distinct in-range time: microseconds of credited work."""
    s = _settings(settings)
    tables = Tables(spark, source_dir)
    gaps = distinct_time_gaps(activity_rows(tables.heartbeats, s), s)
    return only_accounts(gaps, tables.accounts).select("user_id", "time", "rows", "credit_us")


def _hours(spark, source_dir, settings, column, recent=False, name=None) -> DataFrame:
    tables = Tables(spark, source_dir)
    totals = credit_totals(activity_rows(tables.heartbeats, settings), settings)
    acc = tables.accounts.select("id")
    j = acc.join(totals, acc["id"] == totals["user_id"], "left")
    return j.select("id", hours_or_zero(F.col("recent_us" if recent else "total_us")).alias(name or column))


def hours_logged(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Hours worked per account over the range (0 when inactive)."""
    return _hours(spark, source_dir, _settings(settings), "total_hours_logged")


def recent_hours_logged(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Hours worked per account inside the trailing window."""
    return _hours(spark, source_dir, _settings(settings), "thirty_day_hours_logged", recent=True)


def hours_without_first_credit(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Hours per account when a user's first heartbeat earns nothing."""
    s = _settings(settings).with_(credit_first=False)
    return _hours(spark, source_dir, s, "hours")


GAP_CLASSES = ["first", "zero", "under_floor", "credited", "capped"]


def gap_class_counts(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """In-range rows of accounts per gap class (all five listed)."""
    s = _settings(settings)
    tables = Tables(spark, source_dir)
    gapped = with_gaps(activity_rows(tables.heartbeats, s, columns=["user_id", "time"]), s)
    gap = F.col("gap_us")
    cls = (
        F.when(gap.isNull(), "first")
        .when(gap == 0, "zero")
        .when(gap < s.floor_us, "under_floor")
        .when(gap <= s.cap_us, "credited")
        .otherwise("capped")
    )
    per_user = gapped.groupBy("user_id").agg(
        *[F.count(F.when(cls == c, 1)).alias(c) for c in GAP_CLASSES]
    )
    totals = only_accounts(per_user, tables.accounts).agg(*[F.sum(c).alias(c) for c in GAP_CLASSES])
    rows = F.explode(
        F.array(*[F.struct(F.lit(c).alias("class"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("rows")) for c in GAP_CLASSES])
    )
    return totals.select(rows.alias("r")).select("r.class", "r.rows")


def daily_hours(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Hours and heartbeats per account and UTC day; each credit counts on
    the day of its own heartbeat."""
    s = _settings(settings)
    tables = Tables(spark, source_dir)
    scored = credited(activity_rows(tables.heartbeats, s, columns=["user_id", "time"]), s)
    per_day = scored.groupBy("user_id", utc_day("time").alias("day")).agg(
        F.sum("credit_us").alias("_us"), F.count(F.lit(1)).alias("heartbeats")
    )
    kept = only_accounts(per_day, tables.accounts)
    return kept.select(F.col("user_id").alias("id"), "day", to_hours(F.col("_us")).alias("hours"), "heartbeats")


def sessions_per_user(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Per account: work sessions, the longest one, and in-range heartbeats."""
    s = _settings(settings)
    tables = Tables(spark, source_dir)
    stats = session_stats(sessions(activity_rows(tables.heartbeats, s, columns=["user_id", "time"]), s))
    kept = only_accounts(stats, tables.accounts)
    return kept.select(F.col("user_id").alias("id"), "sessions", "longest_session_us", F.col("heartbeats").cast("long"))


SWEEP_CAPS = [60, 120, 300, 900]


def credit_parameter_sweep(
    spark: SparkSession, source_dir: str, caps: list[int] = SWEEP_CAPS, settings: SummarySettings | None = None
) -> DataFrame:
    """Hours per account under several gap caps (first row earns the cap).

    Gaps are computed once; each cap is one more sum in the same
    aggregation.
    """
    s = _settings(settings)
    tables = Tables(spark, source_dir)
    gapped = with_gaps(activity_rows(tables.heartbeats, s, columns=["user_id", "time"]), s)
    sums = []
    for cap in caps:
        cap_us = cap * 1_000_000
        sums.append(F.sum(row_credit(F.col("gap_us"), s.floor_us, cap_us, s.credit_first)).alias(f"c{cap}"))
    per_user = gapped.groupBy("user_id").agg(*sums)
    acc = tables.accounts.select("id")
    j = acc.join(per_user, acc["id"] == per_user["user_id"], "left")
    rows = F.explode(
        F.array(*[F.struct(F.lit(cap).cast("long").alias("cap_seconds"), hours_or_zero(F.col(f"c{cap}")).alias("hours")) for cap in caps])
    )
    return j.select("id", rows.alias("r")).select("id", "r.cap_seconds", "r.hours")


def hours_leaderboard(spark: SparkSession, source_dir: str, k: int = 10, settings: SummarySettings | None = None) -> DataFrame:
    """Accounts with the most hours: rank = 1 + accounts with strictly more;
    every account with rank <= k, ties at the cut kept.

    Accounts are first counted per distinct hours value; only the k largest
    values can carry a rank <= k, so ranking runs over at most k rows and
    the join back to accounts broadcasts at most k values.
    """
    s = _settings(settings)
    tables = Tables(spark, source_dir)
    hours = _hours(spark, source_dir, s, "total_hours_logged").where(F.col("total_hours_logged") > 0)
    per_value = hours.groupBy("total_hours_logged").agg(F.count(F.lit(1)).alias("_n"))
    top_values = per_value.orderBy(F.col("total_hours_logged").desc()).limit(k)
    ahead = Window.orderBy(F.col("total_hours_logged").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = top_values.withColumn("rank", (F.coalesce(F.sum("_n").over(ahead), F.lit(0)) + 1).cast("long"))
    ranked = ranked.where(F.col("rank") <= k).select("total_hours_logged", "rank")
    chosen = hours.join(F.broadcast(ranked), "total_hours_logged")
    named = chosen.join(tables.accounts.select("id", "name"), "id")
    return named.select("id", "name", "total_hours_logged", "rank")


# --- spans and device sets ---------------------------------------------------


def _sets(spark, source_dir, settings) -> DataFrame:
    s = _settings(settings)
    tables = Tables(spark, source_dir)
    return only_accounts(device_sets(activity_rows(tables.heartbeats, s)), tables.accounts).withColumnRenamed("user_id", "id")


def activity_span(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """First and last in-range heartbeat and row count per active account."""
    s = _settings(settings)
    tables = Tables(spark, source_dir)
    rows = activity_rows(tables.heartbeats, s, columns=["user_id", "time"])
    span = rows.groupBy("user_id").agg(
        F.min("time").alias("first_heartbeat"), F.max("time").alias("last_heartbeat"), F.count(F.lit(1)).alias("heartbeats")
    )
    return only_accounts(span, tables.accounts).select(F.col("user_id").alias("id"), "first_heartbeat", "last_heartbeat", "heartbeats")


def machine_sets(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Distinct machines per active account, as a count and a sorted list."""
    return _sets(spark, source_dir, settings).select("id", "known_machine_count", "known_machines")


def recent_machine_sets(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Distinct machines per active account inside the trailing window."""
    return _sets(spark, source_dir, settings).select("id", "thirty_day_active_machine_count", "thirty_day_active_machines")


def installation_sets(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Distinct installations per active account."""
    return _sets(spark, source_dir, settings).select("id", "known_installation_count", "known_installations")


def recent_installation_sets(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Distinct installations per active account inside the trailing window."""
    return _sets(spark, source_dir, settings).select(
        "id", "thirty_day_active_installation_count", "thirty_day_active_installations"
    )


def installation_key_collisions(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Installation keys produced by two or more distinct
    (editor, operating system, machine) triples."""
    s = _settings(settings)
    tables = Tables(spark, source_dir)
    rows = activity_rows(tables.heartbeats, s)
    combos = rows.select("user_id", "editor", "operating_system", "machine").distinct()
    combos = only_accounts(combos, tables.accounts).withColumn("installation", installation_key())
    grouped = combos.groupBy("installation").agg(
        F.count_distinct(F.struct("editor", "operating_system", "machine")).alias("triples"),
        F.count_distinct("user_id").alias("accounts"),
    )
    return grouped.where(F.col("triples") >= 2)


def _machine_rows(spark, source_dir, settings):
    s = _settings(settings)
    tables = Tables(spark, source_dir)
    rows = activity_rows(tables.heartbeats, s, columns=["user_id", "time", "machine"]).where(F.col("machine").isNotNull())
    per = rows.groupBy("user_id", "machine").agg(
        F.min("time").alias("first_seen"), F.max("time").alias("last_seen"), F.count(F.lit(1)).alias("heartbeats")
    )
    return s, only_accounts(per, tables.accounts).withColumnRenamed("user_id", "id")


def new_machines_recent(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Machines an account first used inside the trailing window."""
    s, per = _machine_rows(spark, source_dir, settings)
    return per.where(F.col("first_seen") >= ntz(s.cutoff)).select("id", "machine", "first_seen")


def machine_activity(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Per account and machine: first and last in-range heartbeat and rows."""
    _, per = _machine_rows(spark, source_dir, settings)
    return per.select("id", "machine", "first_seen", "last_seen", "heartbeats")


def accounts_per_editor(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Accounts using each editor (exact values, NULL a group) in the range
    and in the trailing window."""
    s = _settings(settings)
    tables = Tables(spark, source_dir)
    rows = activity_rows(tables.heartbeats, s, columns=["user_id", "time", "editor"])
    per = rows.groupBy("user_id", "editor").agg(F.bool_or("recent").alias("_recent"))
    per = only_accounts(per, tables.accounts)
    return per.groupBy("editor").agg(
        F.count(F.lit(1)).alias("accounts"), F.count(F.when(F.col("_recent"), 1)).alias("recent_accounts")
    )


# --- credit by dimension -----------------------------------------------------


def _hours_by(spark, source_dir, settings, dim) -> DataFrame:
    s = _settings(settings)
    tables = Tables(spark, source_dir)
    scored = credited(activity_rows(tables.heartbeats, s, columns=["user_id", "time", dim]), s)
    per = scored.groupBy("user_id", dim).agg(F.sum("credit_us").alias("_us"))
    per = only_accounts(per, tables.accounts)
    out = per.groupBy(dim).agg(F.sum("_us").alias("_us"), F.count(F.lit(1)).alias("accounts"))
    return out.select(dim, to_hours(F.col("_us")).alias("hours"), "accounts")


def hours_by_editor(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Hours per editor, each heartbeat's credit going to its editor."""
    return _hours_by(spark, source_dir, settings, "editor")


def hours_by_operating_system(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Hours per operating system, each heartbeat's credit going to its system."""
    return _hours_by(spark, source_dir, settings, "operating_system")


def hours_by_language(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Hours per language of the edited file (NULL for app heartbeats), each
    heartbeat's credit going to its language."""
    return _hours_by(spark, source_dir, settings, "language")


def hours_by_project(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Hours per project, each heartbeat's credit going to its project."""
    return _hours_by(spark, source_dir, settings, "project")


# --- account activity ----------------------------------------------------------


def dormant_accounts(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Accounts active in the range but silent in the trailing window."""
    s = _settings(settings)
    tables = Tables(spark, source_dir)
    summary = activity_summary(tables.accounts, tables.heartbeats, s)
    quiet = F.col("last_heartbeat").isNotNull() & (F.col("thirty_day_active_installation_count") == 0)
    return summary.where(quiet).select("id", "email", "last_heartbeat", "total_hours_logged")


def inactive_accounts(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Accounts with no in-range heartbeat, and their rows outside the range."""
    s = _settings(settings)
    tables = Tables(spark, source_dir)
    inside = (F.col("time") >= ntz(s.start)) & (F.col("time") <= ntz(s.end))
    per = (
        tables.heartbeats.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.when(inside, 1)).alias("_in"), F.count(F.when(~inside, 1)).alias("_out"))
    )
    acc = tables.accounts.select("id", "created_at")
    j = acc.join(per, acc["id"] == per["user_id"], "left")
    return j.where(F.coalesce(F.col("_in"), F.lit(0)) == 0).select(
        "id", "created_at", F.coalesce(F.col("_out"), F.lit(0)).cast("long").alias("outside")
    )


def signup_to_first_heartbeat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delay between sign-up and the first heartbeat ever, in microseconds."""
    tables = Tables(spark, source_dir)
    first = tables.heartbeats.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("time").alias("first_time"))
    acc = tables.accounts.select("id", "created_at")
    j = acc.join(first, acc["id"] == first["user_id"])
    return j.select("id", "created_at", "first_time", micros_between("created_at", "first_time").alias("delay_us"))


def orphan_heartbeats(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Heartbeats from user ids with no account, per such id."""
    s = _settings(settings)
    tables = Tables(spark, source_dir)
    inside = (F.col("time") >= ntz(s.start)) & (F.col("time") <= ntz(s.end))
    per = (
        tables.heartbeats.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("heartbeats"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count(F.when(inside, 1)).alias("in_range"),
        )
    )
    ids = tables.accounts.select(F.col("id").alias("user_id"))
    return per.join(ids, "user_id", "left_anti")


def duplicate_timestamps(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Accounts whose in-range heartbeats repeat a timestamp.

    Copies of an id share its time, so distinct ids per user add up from
    distinct ids per (user, time); the first grouping spreads a busy user
    over its many timestamps.
    """
    s = _settings(settings)
    tables = Tables(spark, source_dir)
    rows = activity_rows(tables.heartbeats, s, columns=["user_id", "time", "id"])
    per_time = rows.groupBy("user_id", "time").agg(F.count(F.lit(1)).alias("_n"), F.count_distinct("id").alias("_ids"))
    per_user = per_time.groupBy("user_id").agg(
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
        (F.sum("_n") - F.sum("_ids")).alias("redelivered_rows"),
        F.count(F.when(F.col("_n") >= 2, 1)).alias("times_affected"),
    )
    kept = only_accounts(per_user.where(F.col("times_affected") > 0), tables.accounts)
    return kept.select(
        F.col("user_id").alias("id"),
        F.col("repeated_rows").cast("long"),
        F.col("redelivered_rows").cast("long"),
        F.col("times_affected").cast("long"),
    )


def weekly_active_accounts(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Active accounts and in-range rows per UTC week (weeks start Monday)."""
    s = _settings(settings)
    tables = Tables(spark, source_dir)
    rows = activity_rows(tables.heartbeats, s, columns=["user_id", "time"])
    per = rows.groupBy("user_id", week_start("time").alias("week_start")).agg(F.count(F.lit(1)).alias("_n"))
    per = only_accounts(per, tables.accounts)
    return per.groupBy("week_start").agg(F.count(F.lit(1)).alias("active_accounts"), F.sum("_n").alias("heartbeats"))


def daily_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active accounts and rows per UTC day over the whole span."""
    tables = Tables(spark, source_dir)
    rows = tables.heartbeats.where(F.col("user_id").isNotNull())
    per = rows.groupBy("user_id", utc_day("time").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    per = only_accounts(per, tables.accounts)
    return per.groupBy("day").agg(F.count(F.lit(1)).alias("active_accounts"), F.sum("_n").alias("heartbeats"))


# --- arrival and boundaries ----------------------------------------------------

LAG_CLASSES = ["ahead", "under_1m", "1m_1h", "1h_1d", "1d_7d", "over_7d"]
_MINUTE_US = 60_000_000
_HOUR_US = 60 * _MINUTE_US
_DAY_US = 24 * _HOUR_US


def arrival_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and the largest lag per class of (received minus sent) time."""
    hb = Tables(spark, source_dir).heartbeats
    lag = micros_between("time", "created_at")
    cls = (
        F.when(lag < 0, "ahead")
        .when(lag < _MINUTE_US, "under_1m")
        .when(lag < _HOUR_US, "1m_1h")
        .when(lag < _DAY_US, "1h_1d")
        .when(lag < 7 * _DAY_US, "1d_7d")
        .otherwise("over_7d")
    )
    tagged = hb.select(cls.alias("_c"), lag.alias("_lag"))
    aggs = []
    for c in LAG_CLASSES:
        aggs.append(F.count(F.when(F.col("_c") == c, 1)).alias(f"n_{c}"))
        aggs.append(F.max(F.when(F.col("_c") == c, F.col("_lag"))).alias(f"m_{c}"))
    totals = tagged.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("class"), F.col(f"n_{c}").cast("long").alias("rows"), F.col(f"m_{c}").alias("max_lag_us"))
                for c in LAG_CLASSES
            ]
        )
    )
    return totals.select(rows.alias("r")).select("r.class", "r.rows", "r.max_lag_us")


POSITIONS = ["before", "on_start", "inside", "on_end", "after"]


def range_boundary_counts(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Rows before, on the start of, inside, on the end of and after the range."""
    s = _settings(settings)
    hb = Tables(spark, source_dir).heartbeats
    t, start, end = F.col("time"), ntz(s.start), ntz(s.end)
    pos = (
        F.when(t < start, "before")
        .when(t == start, "on_start")
        .when(t < end, "inside")
        .when(t == end, "on_end")
        .otherwise("after")
    )
    totals = hb.select(pos.alias("_p")).agg(*[F.count(F.when(F.col("_p") == p, 1)).alias(p) for p in POSITIONS])
    rows = F.explode(F.array(*[F.struct(F.lit(p).alias("position"), F.col(p).cast("long").alias("rows")) for p in POSITIONS]))
    return totals.select(rows.alias("r")).select("r.position", "r.rows")


def sync_stamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sync stamp text of every scheduled run clock."""
    runs = Tables(spark, source_dir).sync_runs
    return runs.select("run_id", "as_of", sync_stamp(F.col("as_of")).alias("stamp"))


def concurrent_machines(spark: SparkSession, source_dir: str, settings: SummarySettings | None = None) -> DataFrame:
    """Accounts active on several machines at once: for how long, out of how much
    activity, and on how many machines at most.

    A machine is active from the first to the last heartbeat of a run without a
    gap above the cap."""
    s = _settings(settings)
    tables = Tables(spark, source_dir)
    rows = activity_rows(tables.heartbeats, s, columns=["user_id", "time", "machine"]).where(F.col("machine").isNotNull())
    on_machine = rows.select(F.struct("user_id", "machine").alias("device"), "time").distinct()
    spans = sessions(on_machine, s, key="device").select("device.user_id", epoch_micros("session_start").alias("start"), epoch_micros("session_end").alias("end"))
    found = only_accounts(overlaps(spans, "user_id", "start", "end", s.bucket_us), tables.accounts).where("overlap_us > 0")
    return found.select(F.col("user_id").alias("id"), "overlap_us", "active_us", F.col("peak").alias("peak_machines"))
