"""Estimates at scale: approximate distinct counts and quantiles, heavy hitters, sampled
revenue, and price elasticity fitted by least squares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions import month_start
from shelfline.operators.sketches import approx_distinct, approx_quantiles


def approx_distinct_skus(staged: DataFrame) -> DataFrame:
    """Exact rows and approximate distinct SKUs per region and month."""
    return staged.groupBy("region", month_start(F.col("sale_date")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        approx_distinct(F.col("sku")).alias("approx_skus"),
    )


def approx_price_quantiles(staged: DataFrame) -> DataFrame:
    q = approx_quantiles(F.col("price"), [0.5, 0.9])
    return (
        staged.where(F.col("price").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("category", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_delivery_lag_median(staged: DataFrame) -> DataFrame:
    q = approx_quantiles(F.col("delivery_lag"), [0.5])
    return (
        staged.where(F.col("delivery_lag").isNotNull())
        .groupBy("region", month_start(F.col("sale_date")).alias("month_start"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("region", "month_start", "rows", F.col("_q")[0].cast("bigint").alias("median_lag"))
    )


def frequent_skus(staged: DataFrame, min_share: float = 0.05) -> DataFrame:
    """SKUs holding at least `min_share` of all staged rows.

    Counting per SKU is a map-side combined aggregate, as cheap as a frequency sketch and exact,
    so the share threshold is applied to exact counts. The total is an uncorrelated scalar
    subquery over the per-SKU counts, evaluated once and broadcast by Spark.
    """
    per_sku = staged.groupBy("sku").agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = per_sku.select(F.sum("rows_estimate")).scalar()
    return (
        per_sku.withColumn("share", F.col("rows_estimate") / total)
        .where(F.col("share") >= min_share)
    )


def sampled_revenue_estimate(staged: DataFrame, fraction: float = 0.1, seed: int = 20240101) -> DataFrame:
    """Revenue per channel estimated from a Bernoulli sample of staged rows, scaled by 1/fraction."""
    sample = staged.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("sales_channel").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.sum("revenue") / F.lit(fraction)).alias("est_revenue"),
    )


def price_elasticity_by_category(staged: DataFrame) -> DataFrame:
    """Least-squares fit of ln(quantity) on ln(price) per category, from streaming moments.

    Spark's covariance and variance aggregates are numerically stable one-pass moments that
    merge across partitions, so the fit needs one aggregation and no per-category collection.
    """
    counted = staged.where((F.col("sales_quantity") > 0) & (F.col("price") > 0)).select(
        "category", F.log(F.col("price")).alias("x"), F.log(F.col("sales_quantity").cast("double")).alias("y")
    )
    m = counted.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"),
    )
    fit = (F.col("n_rows") >= 2) & (F.col("vx") > 0)
    slope = F.when(fit, F.col("cxy") / F.col("vx"))
    r2 = F.when(fit & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return m.select(
        "category",
        "n_rows",
        slope.alias("elasticity"),
        F.when(fit, F.col("my") - slope * F.col("mx")).alias("intercept"),
        r2.alias("r_squared"),
    )
