"""Work credit: clamping heartbeat gaps and turning microseconds into hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours are published with two decimals, rounded half up:
# floor((us + 18,000,000) / 36,000,000) / 100.
_HALF_HUNDREDTH_US = 18_000_000
_HUNDREDTH_US = 36_000_000


def clamp_gap(gap_us: Column, floor_us: int, cap_us: int) -> Column:
    """Clamp a gap to ``[floor_us, cap_us]``; NULL stays NULL."""
    return F.greatest(F.lit(floor_us), F.least(gap_us, F.lit(cap_us)))


def row_credit(gap_us: Column, floor_us: int, cap_us: int, credit_first: bool = True) -> Column:
    """Credit of one heartbeat row given its gap to the previous row.

    A NULL gap marks the user's first row: it earns the cap when
    ``credit_first``, else nothing.  Equal times are gaps of 0 and so earn
    the floor.
    """
    first = F.lit(cap_us if credit_first else 0).cast("long")
    return F.when(gap_us.isNull(), first).otherwise(clamp_gap(gap_us, floor_us, cap_us)).cast("long")


def to_hours(micros: Column) -> Column:
    """Microseconds to hours, rounded half up to two decimals."""
    hundredths = F.floor((micros + F.lit(_HALF_HUNDREDTH_US)) / F.lit(_HUNDREDTH_US))
    return (hundredths / F.lit(100.0)).cast("double")


def hours_or_zero(micros: Column) -> Column:
    """:func:`to_hours`, with missing credit counted as 0 hours."""
    return to_hours(F.coalesce(micros, F.lit(0).cast("long")))
