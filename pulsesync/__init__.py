"""Activity analytics and record sync on Spark.

From timestamped editor heartbeats, compute each account's active hours,
first and last activity, and distinct machines and installations over a
reporting range and a trailing window; then keep one account per email,
match accounts to the records of a destination table by prioritized keys,
and publish repeatable updates with an outcome report.
"""

from pulsesync.settings import SummarySettings, SyncSettings

__all__ = ["SummarySettings", "SyncSettings"]
