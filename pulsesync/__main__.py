"""Run the hourly sync from a shell: ``python -m pulsesync SOURCE_DIR``.

The run clock is the current time (UTC) unless ``--as-of`` names another.  The
exit status is 1 when any write failed, so a scheduler notices.
"""

from __future__ import annotations

import argparse
import importlib
import sys
from datetime import datetime, timezone

from pyspark.sql import functions as F

from pulsesync.plans.publishing import run_hourly_sync
from pulsesync.runtime import build_session
from pulsesync.settings import DEFAULT_END, DEFAULT_START, SummarySettings
from pulsesync.sources.readers import database_tables


def utc(text: str) -> datetime:
    """A time without a zone, in UTC."""
    time = datetime.fromisoformat(text)
    return time.astimezone(timezone.utc).replace(tzinfo=None) if time.tzinfo else time


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pulsesync", description="Summarize activity and sync it to the target records.")
    parser.add_argument("source_dir", help="folder of the input tables, or the JDBC address of a database that holds them")
    parser.add_argument("--as-of", type=utc, help="run clock, such as 2025-01-31T10:00 (UTC unless it names a zone); the current time by default")
    parser.add_argument("--start", type=utc, default=DEFAULT_START, help="first moment of the reporting range")
    parser.add_argument("--end", type=utc, default=DEFAULT_END, help="last moment of the reporting range")
    parser.add_argument("--slices", type=int, default=8, help="parallel reads of a database's heartbeats")
    parser.add_argument("--sender", help="MODULE:NAME of the callable that writes records; without it nothing is sent")
    parser.add_argument("--output-dir", help="new folder for the run's tables")
    args = parser.parse_args(argv)
    sender = None
    if args.sender:
        module, name = args.sender.split(":")
        sender = getattr(importlib.import_module(module), name)

    settings = SummarySettings(start=args.start, end=args.end, as_of=args.as_of or utc(datetime.now(timezone.utc).isoformat()))
    spark, source = build_session(), args.source_dir
    if source.startswith("jdbc:"):
        source = database_tables(spark, source, args.start, args.end, args.slices)
    run = run_hourly_sync(spark, source, settings, sender=sender, output_dir=args.output_dir)
    for row in run.totals.orderBy("outcome").collect():  # five outcomes
        print(f"{row['outcome']}: {row['accounts']}")
    if run.failed:
        reasons = run.statuses.where(F.col("reason").isNotNull()).groupBy("reason").count()
        for row in reasons.orderBy(F.desc("count")).limit(10).collect():
            print(f"{row['count']} records not written: {row['reason']}", file=sys.stderr)
    print(f"tables: {run.output_dir}")
    return int(run.failed)


if __name__ == "__main__":
    sys.exit(main())
