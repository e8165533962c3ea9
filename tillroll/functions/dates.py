"""Date parsing and calendar expressions.

Raw transaction dates arrive as text in several shapes: spreadsheet day
serials (``45997``, ``45997.5625``), month-day-year text (``02-19-2026``,
``2-9-2026``) and ISO date-times (``2026-02-19T13:30:00``). Everything else is
treated as unparseable and becomes null.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of spreadsheet day serials.
SERIAL_EPOCH = _dt.date(1899, 12, 30)

# An optional minus, 1 to 5 digits and an optional fraction. Five digits reach
# the year 2173 and keep values such as 20260219 from being read as day counts.
# Patterns end with \z, as $ would also accept a line break after the value.
SERIAL_PATTERN = r"^-?\d{1,5}(\.\d+)?\z"
# 'YYYY-MM-DD' followed by 'T' or a space: a date-time that keeps its time.
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]"
# Month-day-year joined by '-', one or two digit month and day, 4-digit year.
MONTH_DAY_YEAR_PATTERN = r"^\d{1,2}-\d{1,2}-\d{4}\z"
MONTH_DAY_YEAR_FORMAT = "M-d-yyyy"

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# English weekday names, Monday to Sunday.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
             "Saturday", "Sunday"]


def _from_serial(s: Column) -> Column:
    days = s.try_cast("double").cast("int")
    return F.date_add(F.lit(SERIAL_EPOCH), days).cast("timestamp_ntz")


def _from_datetime(s: Column) -> Column:
    return s.try_cast("timestamp_ntz")


def _from_month_day_year(s: Column) -> Column:
    return F.try_to_date(s, MONTH_DAY_YEAR_FORMAT).cast("timestamp_ntz")


def parse_mixed_date(s: Column) -> Column:
    """Parse mixed-shape date text into a timestamp without time zone.

    Day serials give midnight of 1899-12-30 plus the whole days (the fraction
    is dropped); ISO date-times keep their time; month-day-year text gives
    midnight of a real calendar date. Anything else, including ISO dates
    without a time, day-month-year text and junk, gives null.
    """
    return (
        F.when(s.rlike(SERIAL_PATTERN), _from_serial(s))
        .when(s.rlike(DATETIME_PATTERN), _from_datetime(s))
        .when(s.rlike(MONTH_DAY_YEAR_PATTERN), _from_month_day_year(s))
    )


def date_shape(s: Column) -> Column:
    """Label a raw date value with its shape: 'serial', 'datetime',
    'month_day_year', 'unparseable' (other text, or a datetime or month-day-year
    look-alike that is not a real date) or 'missing' (null)."""
    return (
        F.when(s.isNull(), F.lit("missing"))
        .when(s.rlike(SERIAL_PATTERN), F.lit("serial"))
        .when(s.rlike(DATETIME_PATTERN) & _from_datetime(s).isNotNull(), F.lit("datetime"))
        .when(
            s.rlike(MONTH_DAY_YEAR_PATTERN) & _from_month_day_year(s).isNotNull(),
            F.lit("month_day_year"),
        )
        .otherwise(F.lit("unparseable"))
    )


def month_abbreviation(ts: Column) -> Column:
    """'Jan' .. 'Dec', independent of the JVM locale; null for null."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.when(ts.isNotNull(), F.element_at(names, F.month(ts)))


def day_number(ts: Column) -> Column:
    """1 for Monday .. 7 for Sunday; null for null."""
    return F.weekday(ts) + F.lit(1)


def day_name(ts: Column) -> Column:
    """'Monday' .. 'Sunday', independent of the JVM locale; null for null."""
    names = F.array(*[F.lit(d) for d in DAY_NAMES])
    return F.when(ts.isNotNull(), F.element_at(names, day_number(ts)))


def is_weekend(ts: Column) -> Column:
    """True on Saturday and Sunday, false otherwise and for a null date."""
    return F.coalesce(F.weekday(ts) >= F.lit(5), F.lit(False))
