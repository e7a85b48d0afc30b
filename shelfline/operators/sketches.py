"""Approximate aggregates with stated error bounds, and sample-based estimates.

All of them are Spark's mergeable aggregates: each map task builds a small sketch per group and
only sketches are shuffled, so their cost does not grow with the rows of a hot group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: a 5% error bound is five of these.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column, rsd: float = DISTINCT_RSD) -> Column:
    """HyperLogLog++ distinct count; NULLs and repeats do not count."""
    return F.approx_count_distinct(c, rsd)


def approx_quantiles(c: Column, quantiles: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Greenwald-Khanna quantiles; each returned value occurs in the input."""
    return F.percentile_approx(c, quantiles, accuracy)
