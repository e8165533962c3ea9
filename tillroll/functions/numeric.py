"""Numeric expressions: missing-value handling, rounding and money sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal type for sums of cent values; a per-row revenue of up to 1e36
# fits, and the sum never depends on the order rows are added in.
MONEY_DECIMAL = "decimal(38,2)"


def nan_to_null(c: Column) -> Column:
    """Treat NaN as missing: in Spark NaN compares greater than every number and
    ``coalesce`` keeps it, so it must become null before filters and fills."""
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(c: Column, digits: int) -> Column:
    """Scale by 10^digits, round to the nearest integer with exact halves to even,
    and scale back, all in double precision (0.125 -> 0.12, 8.345 -> 8.35).

    ``round`` rounds halves up and ``bround`` rounds the decimal value, so both
    differ from this on values such as 1.015 whose double lies below the half.
    """
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def money_sum(c: Column) -> Column:
    """Sum of cent values as an exact decimal, 0 when every value is null,
    returned as double."""
    total = F.sum(c.cast(MONEY_DECIMAL))
    return F.coalesce(total, F.lit(0).cast(MONEY_DECIMAL)).cast("double")


def percent_share(part: Column, whole: Column, digits: int = 1) -> Column:
    """100 * part / whole rounded half-to-even to ``digits``; null when whole is 0."""
    return round_half_even(F.try_divide(part * F.lit(100.0), whole), digits)
