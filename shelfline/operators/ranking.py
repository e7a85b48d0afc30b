"""Ranking operators over aggregated rows: top-n per group and the Pareto prefix of a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first `n` rows of each group in `order`, with a 1-based `rank` that ties never share.

    `row_number() <= n` is planned with a per-partition group limit before the shuffle, so each
    map task sends at most `n` rows per group instead of the whole group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def prefix_share_until(
    df: DataFrame,
    group: str,
    item: str,
    value: str,
    threshold: float,
    buckets_per_doubling: int = 64,
) -> DataFrame:
    """Per group, items in descending `value` (then ascending `item`) until the running share of
    the group's total reaches `threshold`, the item that crosses it included.

    Adds `rank` and `cumulative_share`. Values must be positive.

    The running sum is computed in two levels so that no task has to sort a whole group. Items
    fall into buckets of `floor(log2(value) * buckets_per_doubling)`, which is monotone in the
    value, so the bucket order is the item order. Per-bucket sums and counts form a small table
    (a group spans at most a few thousand buckets whatever its size) whose running totals give
    each bucket's offset; the exact running sum and rank of an item are its bucket's offset plus
    its position within the bucket.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.log2(F.col(value)) * F.lit(buckets_per_doubling)))
    per_bucket = bucketed.groupBy(group, "_bucket").agg(
        F.sum(value).alias("_bucket_sum"), F.count(F.lit(1)).alias("_bucket_rows")
    )
    earlier = Window.partitionBy(group).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        F.col(group).alias("_group"),
        F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("_bucket_sum").over(earlier), F.lit(0.0)).alias("_offset_sum"),
        F.coalesce(F.sum("_bucket_rows").over(earlier), F.lit(0)).alias("_offset_rows"),
        F.sum("_bucket_sum").over(Window.partitionBy(group)).alias("_total"),
    )
    joined = bucketed.join(
        offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_b")), "inner"
    )
    w = Window.partitionBy(group, "_bucket").orderBy(F.col(value).desc(), F.col(item).asc())
    upto = F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.coalesce(F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ranked = joined.select(
        group,
        item,
        value,
        (F.col("_offset_rows") + F.row_number().over(w)).cast("int").alias("rank"),
        ((F.col("_offset_sum") + upto) / F.col("_total")).alias("cumulative_share"),
        ((F.col("_offset_sum") + before) / F.col("_total")).alias("_share_before"),
    )
    return ranked.where(F.col("_share_before") < threshold).drop("_share_before")
