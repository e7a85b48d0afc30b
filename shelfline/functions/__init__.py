"""Column expressions: calendar parts, surrogate keys, safe ratios and text normalisation."""

from shelfline.functions.dates import (
    day_name,
    day_of_week,
    first_of_month,
    is_weekend,
    iso_week,
    month_name,
    month_start,
    parse_calendar_date,
    week_start,
)
from shelfline.functions.keys import NULL_KEY_TOKEN, surrogate_key
from shelfline.functions.numeric import ratio_minus_one, relative_change, safe_ratio

__all__ = [
    "NULL_KEY_TOKEN",
    "day_name",
    "day_of_week",
    "first_of_month",
    "is_weekend",
    "iso_week",
    "month_name",
    "month_start",
    "parse_calendar_date",
    "ratio_minus_one",
    "relative_change",
    "safe_ratio",
    "surrogate_key",
    "week_start",
]
