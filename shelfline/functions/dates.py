"""Calendar expressions over DATE columns.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A feed date is exactly four digits, a dash, two digits, a dash and two digits, without a line end after it.
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_calendar_date(text: Column) -> Column:
    """Read `yyyy-MM-dd` text as a DATE; anything else, impossible days included, gives NULL.

    The shape is checked first so that lenient forms (`2023-1-5`, `2023-01-01 10:00`) are
    rejected, and `try_cast` turns out-of-range fields such as `2023-02-29` into NULL instead of
    raising under ANSI mode. Parsing by a date pattern instead takes several times as long, and
    every model reads the dates of the whole feed.
    """
    return F.when(text.rlike(_ISO_DAY), text.try_cast("date"))


def day_of_week(d: Column) -> Column:
    """1 is Sunday, 7 is Saturday."""
    return F.dayofweek(d)


def iso_week(d: Column) -> Column:
    """ISO 8601 week number, 1-53; 2023-01-01 is week 52."""
    return F.weekofyear(d)


def is_weekend(d: Column) -> Column:
    return F.dayofweek(d).isin(1, 7)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def week_start(d: Column) -> Column:
    """Monday of the ISO week holding `d`; a week that spans New Year stays one period."""
    return F.date_trunc("week", d).cast("date")


def month_name(d: Column) -> Column:
    """Full English month name, such as `January`."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English weekday name, such as `Sunday`."""
    return F.date_format(d, "EEEE")


def first_of_month(year: Column, month: Column) -> Column:
    return F.make_date(year.cast("int"), month.cast("int"), F.lit(1))
