"""Run settings shared by every job.

The summary covers a fixed, inclusive reporting range plus a trailing window
that ends at the run clock (``as_of``).  Work is estimated from the gaps
between a user's heartbeats: each gap is clamped between a floor and a cap.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

# Default reporting range (both ends inclusive), run clock and credit rule.
DEFAULT_START = datetime(2024, 10, 29, 10, 0, 0)
DEFAULT_END = datetime(2025, 2, 1, 12, 0, 0)
DEFAULT_AS_OF = datetime(2025, 1, 31, 10, 0, 0)
DEFAULT_WINDOW_DAYS = 30
DEFAULT_FLOOR_SECONDS = 1.0
DEFAULT_CAP_SECONDS = 120.0
DEFAULT_BATCH_SIZE = 10
DEFAULT_PARALLEL_CALLS = 8
DEFAULT_PREFIX = ""

MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class SummarySettings:
    """Parameters of the activity summary.

    ``start``/``end`` bound the reporting range (inclusive).  Rows with
    ``time >= as_of - window_days`` are *recent*; the window has no upper
    bound other than ``end``.  ``credit_first`` gives a user's first
    heartbeat the full cap; when false it earns nothing.

    ``bucket_minutes`` is a physical knob, not a semantic one: gaps are
    computed per (user, time bucket) so that one very busy user is spread
    over many tasks.  Any positive value gives the same results.
    """

    start: datetime = DEFAULT_START
    end: datetime = DEFAULT_END
    as_of: datetime = DEFAULT_AS_OF
    window_days: int = DEFAULT_WINDOW_DAYS
    floor_seconds: float = DEFAULT_FLOOR_SECONDS
    cap_seconds: float = DEFAULT_CAP_SECONDS
    credit_first: bool = True
    bucket_minutes: int = 60

    @property
    def cutoff(self) -> datetime:
        return self.as_of - timedelta(days=self.window_days)

    @property
    def floor_us(self) -> int:
        return int(round(self.floor_seconds * MICROS_PER_SECOND))

    @property
    def cap_us(self) -> int:
        return int(round(self.cap_seconds * MICROS_PER_SECOND))

    @property
    def bucket_us(self) -> int:
        return self.bucket_minutes * 60 * MICROS_PER_SECOND

    def with_(self, **changes) -> "SummarySettings":
        return replace(self, **changes)

    def validate(self) -> "SummarySettings":
        if self.end < self.start:
            raise ValueError("range end precedes range start")
        if self.floor_seconds < 0 or self.cap_seconds < self.floor_seconds:
            raise ValueError("need 0 <= floor <= cap")
        if self.window_days < 0:
            raise ValueError("window_days must be >= 0")
        if self.bucket_minutes <= 0:
            raise ValueError("bucket_minutes must be positive")
        return self


@dataclass(frozen=True)
class SyncSettings:
    """Parameters of publishing: field prefix, records per write call, and
    calls that may be in flight at once."""

    prefix: str = DEFAULT_PREFIX
    batch_size: int = DEFAULT_BATCH_SIZE
    parallel_calls: int = DEFAULT_PARALLEL_CALLS

    def validate(self) -> "SyncSettings":
        if self.batch_size <= 0:
            raise ValueError("batch_size must be positive")
        if self.parallel_calls <= 0:
            raise ValueError("parallel_calls must be positive")
        return self
