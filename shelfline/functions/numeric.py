"""Null-safe ratios used by shares, lifts and indexes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(value: Column, base: Column) -> Column:
    """value / base, NULL when either side is NULL or base is 0."""
    return F.try_divide(value, base)


def relative_change(value: Column, base: Column) -> Column:
    """(value - base) / base as a fraction: 1.0 means +100%. NULL on a 0 or missing base."""
    return F.try_divide(value - base, base)


def ratio_minus_one(value: Column, base: Column) -> Column:
    """value / base - 1, NULL when either side is NULL or base is 0."""
    return F.try_divide(value, base) - F.lit(1.0)
