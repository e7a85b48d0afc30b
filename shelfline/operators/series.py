"""Gaps-and-islands over calendar days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_day_runs(days: DataFrame, keys: Sequence[str], date_col: str, min_days: int = 1) -> DataFrame:
    """Maximal runs of consecutive calendar days per key, at least `min_days` long.

    `days` must hold each (key, day) once. Subtracting a day's position within its series from the
    day gives the same anchor for every day of a run, so runs become a plain aggregation.
    """
    w = Window.partitionBy(*keys).orderBy(date_col)
    anchored = days.withColumn("_anchor", F.date_sub(F.col(date_col), F.row_number().over(w)))
    return (
        anchored.groupBy(*keys, "_anchor")
        .agg(
            F.min(date_col).alias("start_date"),
            F.max(date_col).alias("end_date"),
            F.count(F.lit(1)).alias("days"),
        )
        .where(F.col("days") >= min_days)
        .drop("_anchor")
    )
