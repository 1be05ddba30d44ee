"""Recent-window metrics replayed over the schedule of sync runs.

Every run clock ``as_of`` of the schedule defines its own trailing window,
so a naive replay computes one full summary per run.  Two facts make a
single pass enough:

* a row's credit depends on the range, floor and cap but not on ``as_of``;
* a row is recent at ``as_of`` exactly when ``as_of <= time + window``, so
  it counts for every run up to the last one at or before ``time + window``.

Each row is therefore tagged with that last run's index ``k`` (an as-of
lookup against the schedule), rows are reduced to per ``(user, k)`` sums,
and a suffix sum over ``k`` per user gives the value at every run.  A
machine or installation is recent at a run when its latest row is, so the
same suffix sum counts them.  Values stay the same over whole spans of runs,
so spans are kept, joined and compared instead of one row per run.  The heartbeats are scanned and shuffled once
per distinct setting of range, floor and cap (normally one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsesync.functions.credit import to_hours
from pulsesync.functions.keys import installation_key
from pulsesync.functions.timefns import epoch_micros
from pulsesync.operators.asof import with_asof_index
from pulsesync.operators.gaps import credited
from pulsesync.operators.ranges import activity_rows, positioned
from pulsesync.runtime import ensure_checkpoint_dir
from pulsesync.settings import MICROS_PER_SECOND, SummarySettings
from pulsesync.sources.readers import Tables
from pulsesync.sources.tables import publish

DAY_US = 86_400 * MICROS_PER_SECOND
VALUES = ["thirty_day_hours_logged", "thirty_day_active_machine_count", "thirty_day_active_installation_count"]
ROWS_PER_TASK = 5_000_000  # of the history table
ROW_GROUP_ROWS = 1_000_000  # far below the size limit of a row group
HISTORY_FILES = {
    # clocks in order take next to no space when stored as differences
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#as_of": "false",
    # rows then take under a byte, for which Parquet would measure its buffers
    # again after every row; row groups end by their number of rows instead
    "parquet.block.row.count.limit": str(ROW_GROUP_ROWS),
    "parquet.page.size.row.check.min": str(ROW_GROUP_ROWS),
}
SETTING_COLUMNS = ["range_start", "range_end", "window_days", "gap_floor_seconds", "gap_cap_seconds"]


def run_clocks(runs: DataFrame) -> DataFrame:
    """One row per distinct ``as_of`` with the settings of its last run
    (retries share the clock)."""
    last = runs.groupBy("as_of").agg(F.max("run_id").alias("run_id"))
    return runs.join(last, ["as_of", "run_id"]).select("as_of", *SETTING_COLUMNS)


def _indexed(clocks: DataFrame) -> DataFrame:
    """``as_of, point_us, k`` with ``k`` the 0-based rank of ``as_of``
    (distributed numbering of the sorted schedule)."""
    ranked = positioned(clocks.select("as_of"), order=("as_of",))
    return ranked.select("as_of", epoch_micros("as_of").alias("point_us"), (F.col("position") - 1).alias("k"))


def recent_spans(heartbeats: DataFrame, points: DataFrame, settings: SummarySettings) -> DataFrame:
    """Recent metrics under ``settings`` of every user id with in-range rows:
    ``user_id, first_k, last_k, recent_us, machines, installations``.

    The values hold at every clock of ``points`` from ``first_k`` to ``last_k``;
    nothing is recent at clocks outside a user's spans, which never overlap."""
    window_us = settings.window_days * DAY_US
    rows = activity_rows(heartbeats, settings).withColumn("installation", installation_key())
    scored = credited(rows.select("user_id", "time", "machine", "installation"), settings)
    scored = with_asof_index(scored, epoch_micros("time") + F.lit(window_us), points)
    # several branches below use the one reduced pass over the heartbeats
    reduced = scored.groupBy("user_id", "k", "machine", "installation").agg(
        F.sum("credit_us").alias("credit_us")
    ).checkpoint()

    credit = reduced.groupBy("user_id", "k").agg(F.sum("credit_us").alias("credit_us"))
    latest_machine = reduced.where(F.col("machine").isNotNull()).groupBy("user_id", "machine").agg(
        F.max("k").alias("k")
    )
    latest_install = reduced.groupBy("user_id", "installation").agg(F.max("k").alias("k"))
    machines = latest_machine.groupBy("user_id", "k").agg(F.count(F.lit(1)).alias("machines"))
    installs = latest_install.groupBy("user_id", "k").agg(F.count(F.lit(1)).alias("installations"))

    zero = F.lit(0).cast("long")
    parts = (
        credit.select("user_id", "k", "credit_us", zero.alias("machines"), zero.alias("installations"))
        .unionByName(machines.select("user_id", "k", zero.alias("credit_us"), "machines", zero.alias("installations")))
        .unionByName(installs.select("user_id", "k", zero.alias("credit_us"), zero.alias("machines"), "installations"))
    )
    per_k = parts.groupBy("user_id", "k").agg(
        F.sum("credit_us").alias("credit_us"), F.sum("machines").alias("machines"), F.sum("installations").alias("installations")
    )
    # suffix sums over k (largest first); each value holds for every run
    # index from just above the next smaller k up to k itself
    w = Window.partitionBy("user_id").orderBy(F.col("k").desc())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lower = F.lead("k").over(w)
    return per_k.select(
        "user_id",
        F.coalesce(lower + 1, F.lit(0).cast("long")).alias("first_k"),
        F.col("k").alias("last_k"),
        F.sum("credit_us").over(running).alias("recent_us"),
        F.sum("machines").over(running).alias("machines"),
        F.sum("installations").over(running).alias("installations"),
    )


def _settings_of(row) -> SummarySettings:
    return SummarySettings(
        start=row["range_start"],
        end=row["range_end"],
        window_days=int(row["window_days"]),
        floor_seconds=float(row["gap_floor_seconds"]),
        cap_seconds=float(row["gap_cap_seconds"]),
    ).validate()


def _stretches(points: DataFrame) -> DataFrame:
    """``from_k, to_k`` and settings of each run of clocks with equal settings."""
    settings = F.struct(*SETTING_COLUMNS)
    before = points.select((F.col("k") + 1).alias("k"), settings.alias("_before"))
    starts = points.join(before, "k", "left").where(~settings.eqNullSafe(F.col("_before")))
    # one row per change of settings, not per clock
    to_k = F.coalesce(F.lead("k").over(Window.orderBy("k")) - 1, F.lit(points.count() - 1))
    return starts.select(F.col("k").alias("from_k"), to_k.alias("to_k"), *SETTING_COLUMNS)


def account_spans(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The numbered run clocks (``as_of, k``), and the published recent values
    of every account with recent rows as spans of them
    (``id, first_k, last_k`` and the values)."""
    ensure_checkpoint_dir(spark)
    tables = Tables(spark, source_dir)
    clocks = run_clocks(tables.sync_runs)
    points = _indexed(clocks).join(clocks, "as_of").checkpoint()
    stretches = _stretches(points).checkpoint()
    spans = spark.createDataFrame([], "user_id string, first_k long, last_k long, recent_us long, machines long, installations long")
    # distinct settings of the schedule: a handful of rows at most
    for row in stretches.select(*SETTING_COLUMNS).distinct().collect():
        same = F.lit(True)
        for c in SETTING_COLUMNS:
            same = same & F.col(c).eqNullSafe(F.lit(row[c]))
        found = recent_spans(tables.heartbeats, points.select("point_us", "k"), _settings_of(row))
        own = F.broadcast(stretches.where(same).select("from_k", "to_k"))
        found = found.join(own, (F.col("first_k") <= F.col("to_k")) & (F.col("last_k") >= F.col("from_k")))
        first, last = F.greatest("first_k", "from_k"), F.least("last_k", "to_k")
        spans = spans.unionByName(found.withColumns({"first_k": first, "last_k": last}).drop("from_k", "to_k"))
    known = spans.join(tables.accounts.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    return points.select("as_of", "k"), known.select(
        F.col("user_id").alias("id"),
        "first_k",
        "last_k",
        to_hours(F.col("recent_us")).alias("thirty_day_hours_logged"),
        F.col("machines").cast("long").alias("thirty_day_active_machine_count"),
        F.col("installations").cast("long").alias("thirty_day_active_installation_count"),
    )


def summary_per_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """``as_of, id`` and the three recent-window values of the summary at
    every distinct run clock, for accounts with a recent in-range row."""
    clocks, spans = account_spans(spark, source_dir)
    each = spans.withColumn("k", F.explode(F.sequence("first_k", "last_k")))
    return each.join(F.broadcast(clocks), "k").select("as_of", "id", *VALUES)


def summary_per_run_all_accounts(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The recent-window values of every account at every run clock, zeros for
    idle accounts, written as one history table.

    The table has accounts x clocks rows, so only spans are shuffled; their
    clocks are listed as the rows are written, each account's in order."""
    clocks, spans = account_spans(spark, source_dir)
    accounts = Tables(spark, source_dir).accounts
    n = clocks.count()
    # an empty span behind the last clock, so that the idle clocks before it are listed
    ends = accounts.select("id", F.lit(n).cast("long").alias("first_k"), F.lit(n - 1).cast("long").alias("last_k"))
    tasks = accounts.count() * n // ROWS_PER_TASK + 1
    timeline = spans.unionByName(ends, allowMissingColumns=True).repartition(tasks, "id")
    # every span also lists the idle clocks since the one before it
    idle_from = F.coalesce(F.lag("last_k").over(Window.partitionBy("id").orderBy("first_k")) + 1, F.lit(0).cast("long"))
    timeline = timeline.withColumn("idle_from", idle_from).where(F.col("idle_from") <= F.col("last_k"))
    each = timeline.withColumn("k", F.explode(F.sequence("idle_from", "last_k"))).join(F.broadcast(clocks), "k")
    values = [F.when(F.col("k") >= F.col("first_k"), F.col(v)).otherwise(0).alias(v) for v in VALUES]
    return publish(spark, each.select("as_of", "id", *values), "run_history", output_dir, options=HISTORY_FILES)


def window_expiry_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose published 30-day hours differ between a run clock and
    the one before it (``as_of, id, before, after``), zero counting as a
    value, so rows merely ageing out of the window show up too.

    Hours only change where a span begins or ends."""
    clocks, spans = account_spans(spark, source_dir)
    hours, zero = F.col("thirty_day_hours_logged"), F.lit(0.0)
    w = Window.partitionBy("id").orderBy("first_k")
    follows = F.lag("last_k").over(w) + 1 == F.col("first_k")
    followed = F.lead("first_k").over(w) == F.col("last_k") + 1
    begin = F.struct(F.col("first_k").alias("k"), F.when(follows, F.lag(hours).over(w)).otherwise(zero).alias("before"), hours.alias("after"))
    end = F.struct((F.col("last_k") + 1).alias("k"), hours.alias("before"), zero.alias("after"))
    steps = spans.select("id", begin.alias("begin"), F.when(~F.coalesce(followed, F.lit(False)), end).alias("end"))
    changes = steps.select("id", F.inline(F.array_compact(F.array("begin", "end"))))
    # the first clock has none before it
    changes = changes.where((F.col("k") > 0) & (F.col("before") != F.col("after")))
    return changes.join(F.broadcast(clocks), "k").select("as_of", "id", "before", "after")
