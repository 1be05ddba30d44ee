"""Incremental work credit: daily hours and the activity summary, kept
current as heartbeats stream in.

State (all written exactly once per micro-batch under one folder):

* ``points`` -- ``(user_id, time, rows, day)`` for all in-range rows,
  partitioned by day;
* ``day_credit`` -- versions of ``(user_id, day, credit_us, rows)``, also by
  day; a batch writes a version only for the days whose value it changed;
* ``devices`` -- per batch, ``(user_id, machine, installation)`` with the
  first and last time seen; these merge by min/max.

Every ``fold_every`` batches the state is folded: a new generation of the three
tables holds one row per key, later batches add to it, and readers use the newest
complete one.  Neither a batch's reads nor the number of files grow with the number
of batches.  A run removes the generations that it made itself, but for the last
two; what earlier runs left is the operator's to delete.

A new row changes its own credit and, by shortening its successor's gap,
possibly the successor's.  Both changes matter only within the cap
(less than a day), so a batch recomputes the days it touches and the days
after them from the stored points of those days and the day before each --
never a user's whole history.  The summary then needs no per-user history
either: total credit is the sum of day credits, recent credit the sum over
days after the window cutoff plus the credited rows of the cutoff day
itself, and the machine and installation sets come from the merged
``devices`` table.  Moving ``as_of`` therefore needs no new rows and no
state rewrite: the summary is read again at the new clock.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from pulsesync.functions.credit import row_credit, to_hours
from pulsesync.functions.keys import installation_key
from pulsesync.functions.timefns import ntz, utc_day
from pulsesync.operators.activity import summarize
from pulsesync.operators.gaps import with_previous_time
from pulsesync.operators.ranges import ACTIVITY_COLUMNS, in_range
from pulsesync.settings import SummarySettings
from pulsesync.sources.files import OwnFolders
from pulsesync.sources.tables import publish
from pulsesync.streaming.batchlog import BatchLog, newest_log
from pulsesync.streaming.source import heartbeat_stream, run_batches

POINTS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("time", TimestampNTZType()),
        StructField("rows", LongType()),
        StructField("day", DateType()),
    ]
)
DAY_CREDIT = StructType(
    [
        StructField("user_id", StringType()),
        StructField("day", DateType()),
        StructField("credit_us", LongType()),
        StructField("rows", LongType()),
    ]
)
DEVICES = StructType(
    [
        StructField("user_id", StringType()),
        StructField("machine", StringType()),
        StructField("installation", StringType()),
        StructField("first_time", TimestampNTZType()),
        StructField("last_time", TimestampNTZType()),
    ]
)

DAY_US = 86_400_000_000
FOLD_EVERY = 50  # batches


def _check(settings: SummarySettings) -> SummarySettings:
    s = settings.validate()
    if not s.credit_first:
        raise ValueError("incremental credit needs credit_first (a first row earns the cap)")
    if s.cap_us >= DAY_US:
        raise ValueError("incremental credit needs a cap below one day")
    return s


def credited_points(points: DataFrame, settings: SummarySettings) -> DataFrame:
    """Every point with its credit: the gap to the user's previous point,
    clamped, plus the floor for every further row of the point.

    A time may be held by several points: gaps of 0 earn the floor, so their
    credits add up to that of one point with all the rows."""
    prev = with_previous_time(points, settings.bucket_us)
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_time"), F.col("time"))
    extra = (F.col("rows") - 1) * F.lit(settings.floor_us)
    return prev.withColumn("credit_us", row_credit(gap, settings.floor_us, settings.cap_us, True) + extra)


def latest_versions(versions: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The value columns of the highest batch per key."""
    packed = F.struct(*[F.col(v) for v in values])
    latest = versions.groupBy(*keys).agg(F.max_by(packed, F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[v].alias(v) for v in values])


class CreditState:
    """The state folder of the incremental credit jobs."""

    def __init__(self, spark: SparkSession, state_dir: str, settings: SummarySettings | None = None, fold_every: int = FOLD_EVERY):
        self.spark = spark
        self.settings = _check(settings or SummarySettings())
        self.generations = f"{state_dir.rstrip('/')}/generations"
        self.fold_every = fold_every
        self.own = OwnFolders(spark)

    @property
    def log(self) -> BatchLog:
        """The newest generation; a new one as long as no batch is committed."""
        found = newest_log(self.spark, self.generations)
        return found or BatchLog(self.spark, self.own.made[-1] if self.own.made else self.own.new(self.generations, 0))

    # ---- reads of committed state
    def points(self) -> DataFrame:
        return self.log.read("points", POINTS)

    def day_credit(self, days: list | None = None) -> DataFrame:
        """Current credit per user and day, of all days or of those listed."""
        versions = self.log.read("day_credit", DAY_CREDIT, keep_tags=True)
        if days is not None:
            versions = versions.where(F.col("day").isin(days))
        return latest_versions(versions, ["user_id", "day"], ["credit_us", "rows"])

    def devices(self) -> DataFrame:
        """One row per user, machine and installation."""
        return self.log.read("devices", DEVICES).groupBy("user_id", "machine", "installation").agg(
            F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
        )

    # ---- one micro-batch
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        log = self.log
        attempt = log.begin(batch_id)
        if attempt is None:
            return
        s = self.settings
        rows = in_range(batch, s).where(F.col("user_id").isNotNull()).select(*ACTIVITY_COLUMNS)
        rows = rows.persist()
        new = rows.groupBy("user_id", "time").agg(F.count(F.lit(1)).alias("rows")).withColumn("day", utc_day("time"))
        new = new.persist()
        try:
            changed = self._changed_days(new)
            devices = rows.withColumn("installation", installation_key()).groupBy(
                "user_id", "machine", "installation"
            ).agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
            log.write("points", new, batch_id, attempt, partition_by=["day"])
            log.write("day_credit", changed, batch_id, attempt, partition_by=["day"])
            log.write("devices", devices, batch_id, attempt)
            log.commit(batch_id, attempt)
        finally:
            new.unpersist()
            rows.unpersist()
        if log.markers().count() > self.fold_every:
            self.fold(batch_id)

    def fold(self, batch_id: int) -> None:
        """Write the state up to ``batch_id`` as a new generation."""
        points = self.points().groupBy("user_id", "time", "day").agg(F.sum("rows").alias("rows"))
        credit, devices = self.day_credit(), self.devices()
        folded = BatchLog(self.spark, self.own.new(self.generations, batch_id + 1))
        attempt = folded.begin(batch_id)
        folded.write("points", points, batch_id, attempt, partition_by=["day"])
        folded.write("day_credit", credit, batch_id, attempt, partition_by=["day"])
        folded.write("devices", devices, batch_id, attempt)
        folded.commit(batch_id, attempt)
        self.own.trim()

    def _changed_days(self, new: DataFrame) -> DataFrame:
        s = self.settings
        near = lambda *steps: F.explode(F.array(*[F.date_add("day", step) for step in steps])).alias("day")
        days = new.select("user_id", "day").distinct()
        touched, context = days.select("user_id", near(0, 1)), days.select("user_id", near(-1, 0, 1))
        # the days a batch spans are few: list them so the scans of stored
        # state read only those day folders
        days_hit = [r["day"] for r in new.select("day").distinct().select(near(-1, 0, 1)).distinct().collect()]
        stored = self.points().where(F.col("day").isin(days_hit)).join(context, ["user_id", "day"], "left_semi")
        scored = credited_points(stored.unionByName(new).select("user_id", "time", "rows"), s)
        totals = scored.groupBy("user_id", utc_day("time").alias("day")).agg(
            F.sum("credit_us").alias("credit_us"), F.sum("rows").cast("long").alias("rows")
        ).join(touched, ["user_id", "day"], "left_semi")
        current = self.day_credit(days_hit)
        cmp = totals.join(
            current.select("user_id", "day", F.col("credit_us").alias("_c"), F.col("rows").alias("_r")),
            ["user_id", "day"],
            "left",
        )
        differs = F.col("_c").isNull() | (F.col("_c") != F.col("credit_us")) | (F.col("_r") != F.col("rows"))
        return cmp.where(differs).select("user_id", "day", "credit_us", "rows")

    # ---- results
    def daily_hours(self, accounts: DataFrame) -> DataFrame:
        """``id, day, hours, heartbeats`` per account and UTC day.

        The state holds every user's rows, so heartbeats that arrive before
        their account count as soon as it exists."""
        d = self.day_credit().join(accounts.select(F.col("id").alias("user_id")), "user_id", "left_semi")
        return d.select(F.col("user_id").alias("id"), "day", to_hours(F.col("credit_us")).alias("hours"), F.col("rows").alias("heartbeats"))

    def user_metrics(self, as_of) -> DataFrame:
        """Per-user metrics of the summary at ``as_of``, from state only."""
        s = self.settings.with_(as_of=as_of)
        cutoff = s.cutoff
        cutoff_day = cutoff.date()
        days = self.day_credit()
        whole_days = days.groupBy("user_id").agg(
            F.sum("credit_us").alias("total_us"),
            F.sum(F.when(F.col("day") > F.lit(cutoff_day), F.col("credit_us"))).alias("_later_us"),
        )
        edge = self.points().where(
            F.col("day").isin(cutoff_day, cutoff_day - timedelta(days=1))
        )
        edge_us = (
            credited_points(edge.select("user_id", "time", "rows"), s)
            .where((utc_day("time") == F.lit(cutoff_day)) & (F.col("time") >= ntz(cutoff)))
            .groupBy("user_id")
            .agg(F.sum("credit_us").alias("_edge_us"))
        )
        credit = whole_days.join(edge_us, "user_id", "left").select(
            "user_id",
            "total_us",
            F.when(
                F.col("_later_us").isNotNull() | F.col("_edge_us").isNotNull(),
                F.coalesce("_later_us", F.lit(0)) + F.coalesce("_edge_us", F.lit(0)),
            ).alias("recent_us"),
        )
        sets = self._device_sets(cutoff)
        return sets.join(credit, "user_id", "inner")

    def _device_sets(self, cutoff) -> DataFrame:
        recent = F.col("last_time") >= ntz(cutoff)
        agg = self.devices().groupBy("user_id").agg(
            F.min("first_time").alias("first_heartbeat"),
            F.max("last_time").alias("last_heartbeat"),
            F.bool_or(recent).alias("any_recent"),
            F.collect_set("machine").alias("_m"),
            F.collect_set(F.when(recent, F.col("machine"))).alias("_rm"),
            F.collect_set("installation").alias("_i"),
            F.collect_set(F.when(recent, F.col("installation"))).alias("_ri"),
        )
        any_recent = F.col("any_recent")
        return agg.select(
            "user_id",
            "first_heartbeat",
            "last_heartbeat",
            F.size("_m").cast("long").alias("known_machine_count"),
            F.array_sort("_m").alias("known_machines"),
            F.size("_rm").cast("long").alias("thirty_day_active_machine_count"),
            F.when(any_recent, F.array_sort("_rm")).alias("thirty_day_active_machines"),
            F.size("_i").cast("long").alias("known_installation_count"),
            F.array_sort("_i").alias("known_installations"),
            F.size("_ri").cast("long").alias("thirty_day_active_installation_count"),
            F.when(any_recent, F.array_sort("_ri")).alias("thirty_day_active_installations"),
        )

    def summary(self, accounts: DataFrame, as_of=None) -> DataFrame:
        """The 16-column activity summary at ``as_of`` (default: the
        settings' clock), one row per account."""
        return summarize(accounts, self.user_metrics(as_of or self.settings.as_of))

    def write_summary(self, accounts: DataFrame, as_of=None, output_dir: str | None = None) -> DataFrame:
        """Write the current summary as a new table and return it."""
        return publish(self.spark, self.summary(accounts, as_of), "activity_summary", output_dir)


def track_credit(
    spark: SparkSession,
    source: str,
    state_dir: str,
    accounts: DataFrame,
    settings: SummarySettings | None = None,
    max_files_per_trigger: int = 1000,
    summary_as_of=None,
    fold_every: int = FOLD_EVERY,
) -> CreditState:
    """Drain arrived files into the credit state under ``state_dir``.

    With ``summary_as_of``, every micro-batch also writes the current
    summary at that clock as a new table (``state.latest_summary`` names the
    last one), so readers always find a summary no older than one batch.
    """
    state = CreditState(spark, state_dir, settings, fold_every)
    state.latest_summary = None
    summaries = OwnFolders(spark)

    def process(df: DataFrame, batch_id: int) -> None:
        state.apply(df, batch_id)
        if summary_as_of is not None:
            folder = summaries.new(f"{state_dir}/summaries", batch_id)
            state.latest_summary = state.write_summary(accounts, summary_as_of, folder)
            summaries.trim()

    stream = heartbeat_stream(spark, source, max_files_per_trigger)
    run_batches(stream, process, f"{state_dir}/_checkpoint", "credit")
    return state
