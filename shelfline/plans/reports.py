"""Assortment, mix and promotion reports over staged rows and the sales summary.

Each report aggregates first (partial aggregation on the map side, then one shuffle of the
reduced rows); windows only ever run over those aggregates, never over sales rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions import month_start, ratio_minus_one, safe_ratio
from shelfline.operators.ranking import prefix_share_until, top_n_per_group

# The four sales channels the dashboard reports as columns, spelled exactly as in the feed.
PIVOT_CHANNELS = ("Retail", "Discount", "Online", "Wholesale")


def top_skus_by_region(staged: DataFrame, n: int = 10) -> DataFrame:
    """Top `n` SKUs by revenue per region and year; ties broken by SKU, never sharing a rank."""
    revenue = (
        staged.groupBy("region", "year", "sku")
        .agg(F.sum("revenue").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    return top_n_per_group(revenue, ["region", "year"], [F.col("revenue").desc(), F.col("sku").asc()], n)


def share_of_parent(staged: DataFrame, parent: list[str], child: str) -> DataFrame:
    """Revenue per (parent..., child) and its share of the parent's revenue.

    Parent totals are their own aggregate, joined back NULL-safely on the parent keys: the
    parents are few, so the join is broadcast at run time, and no task has to hold every child
    of a parent as a window would.
    """
    revenue = staged.groupBy(*parent, child).agg(F.sum("revenue").alias("revenue"))
    totals = revenue.groupBy(*parent).agg(F.sum("revenue").alias("_parent_revenue"))
    totals = totals.select(*[F.col(p).alias(f"_p_{p}") for p in parent], "_parent_revenue")
    cond = None
    for p in parent:
        c = F.col(p).eqNullSafe(F.col(f"_p_{p}"))
        cond = c if cond is None else cond & c
    joined = revenue.join(totals, cond, "left")
    return joined.select(*parent, child, "revenue", safe_ratio(F.col("revenue"), F.col("_parent_revenue")).alias("share"))


def brand_share_of_category(staged: DataFrame) -> DataFrame:
    return share_of_parent(staged, ["year", "category"], "brand")


def category_mix_by_region(staged: DataFrame) -> DataFrame:
    return share_of_parent(staged, ["region", "year"], "category")


def channel_revenue_pivot(summary: DataFrame, channels=PIVOT_CHANNELS) -> DataFrame:
    """Monthly revenue per region with one column per channel, the rest, and the total.

    Written as conditional sums rather than `pivot()`, so the columns are fixed and no extra pass
    over the data is needed to discover pivot values.
    """
    ch = F.col("sales_channel")
    rev = F.col("total_revenue")
    known = F.coalesce(ch.isin(list(channels)), F.lit(False))
    sums = [F.sum(F.when(ch == F.lit(c), rev)).alias(f"{c.lower()}_revenue") for c in channels]
    return summary.groupBy("region", month_start(F.col("sale_date")).alias("month_start")).agg(
        *sums,
        F.sum(F.when(~known, rev)).alias("other_revenue"),
        F.sum(rev).alias("total_revenue"),
    )


def revenue_pareto_skus(staged: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per category, the shortest run of top SKUs by revenue that reaches `threshold` of its revenue."""
    revenue = (
        staged.groupBy("category", "sku")
        .agg(F.sum("revenue").alias("revenue"))
        .where(F.col("revenue") > 0)
    )
    return prefix_share_until(revenue, "category", "sku", "revenue", threshold)


def promo_uplift_by_sku(staged: DataFrame) -> DataFrame:
    promoted = F.col("has_promotion")
    qty = F.col("sales_quantity")
    return (
        staged.groupBy("sku")
        .agg(
            F.count_if(promoted).alias("promo_rows"),
            F.count_if(~promoted).alias("base_rows"),
            F.avg(F.when(promoted, qty)).alias("avg_qty_promo"),
            F.avg(F.when(~promoted, qty)).alias("avg_qty_base"),
        )
        .withColumn("lift", ratio_minus_one(F.col("avg_qty_promo"), F.col("avg_qty_base")))
    )


def promo_frequency_by_sku(staged: DataFrame) -> DataFrame:
    return (
        staged.groupBy("sku", "year")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("has_promotion").alias("promo_rows"))
        .withColumn("promo_share", F.col("promo_rows") / F.col("rows"))
    )


def sell_through_by_sku_month(staged: DataFrame) -> DataFrame:
    counted = staged.where(F.col("sales_quantity").isNotNull() & F.col("delivered_qty").isNotNull())
    return (
        counted.groupBy("sku", month_start(F.col("sale_date")).alias("month_start"))
        .agg(F.sum("sales_quantity").alias("units_sold"), F.sum("delivered_qty").alias("delivered"))
        .withColumn("sell_through", safe_ratio(F.col("units_sold").cast("double"), F.col("delivered").cast("double")))
    )


def delivery_lag_distribution(staged: DataFrame) -> DataFrame:
    counts = (
        staged.where(F.col("delivery_lag").isNotNull())
        .groupBy("region", "delivery_lag")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("region")))
