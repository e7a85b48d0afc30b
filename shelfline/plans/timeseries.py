"""Time-series reports: trailing windows, year-over-year, anomalies, streaks and price moves.

Every window here is partitioned by a series key (channel, region, SKU, ...) and runs on rows
that were first aggregated to one per series and day or month. A series therefore holds at most
one row per calendar day however many transactions a hot key has, which bounds each window task
by the length of the history instead of by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions import is_weekend, month_start, ratio_minus_one, safe_ratio
from shelfline.operators.series import consecutive_day_runs


def trailing_7day_revenue(summary: DataFrame) -> DataFrame:
    """For every summary row, revenue over the seven calendar days ending on its date."""
    w = (
        Window.partitionBy("sales_channel", "region")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-6, 0)
    )
    return summary.select(
        "sale_date",
        "sales_channel",
        "region",
        F.sum("total_revenue").over(w).alias("revenue_7d"),
        (F.sum("total_revenue").over(w) / F.lit(7.0)).alias("avg_7d"),
        F.count(F.lit(1)).over(w).alias("days_present"),
    )


def year_over_year_monthly(summary: DataFrame) -> DataFrame:
    """Monthly channel revenue beside the same month a year earlier (NULL-safe on channel)."""
    monthly = summary.groupBy(month_start(F.col("sale_date")).alias("month_start"), "sales_channel").agg(
        F.sum("total_revenue").alias("revenue")
    )
    prev = monthly.select(
        F.add_months("month_start", 12).alias("p_month"),
        F.col("sales_channel").alias("p_channel"),
        F.col("revenue").alias("prev_year_revenue"),
    )
    joined = monthly.join(
        prev,
        (F.col("month_start") == F.col("p_month")) & F.col("sales_channel").eqNullSafe(F.col("p_channel")),
        "left",
    )
    return joined.select(
        "month_start",
        "sales_channel",
        "revenue",
        "prev_year_revenue",
        ratio_minus_one(F.col("revenue"), F.col("prev_year_revenue")).alias("yoy_change"),
    )


def cumulative_revenue_ytd(summary: DataFrame) -> DataFrame:
    daily = summary.groupBy("sales_channel", "sale_date").agg(F.sum("total_revenue").alias("daily_revenue"))
    w = (
        Window.partitionBy("sales_channel", F.year("sale_date"))
        .orderBy("sale_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("ytd_revenue", F.sum("daily_revenue").over(w))


def sales_anomaly_days(summary: DataFrame, lookback_days: int = 28, min_points: int = 14, z_limit: float = 3.0) -> DataFrame:
    """Days whose revenue is more than `z_limit` sample deviations from the preceding weeks."""
    w = (
        Window.partitionBy("sales_channel", "region")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-lookback_days, -1)
    )
    rev = F.col("total_revenue")
    scored = summary.select(
        "sale_date",
        "sales_channel",
        "region",
        "total_revenue",
        F.count(rev).over(w).alias("_n"),
        F.avg(rev).over(w).alias("baseline_mean"),
        F.stddev_samp(rev).over(w).alias("baseline_sd"),
    )
    valid = scored.where(rev.isNotNull() & (F.col("_n") >= min_points) & (F.col("baseline_sd") > 0))
    z = (rev - F.col("baseline_mean")) / F.col("baseline_sd")
    return (
        valid.withColumn("z", z)
        .where(F.abs(F.col("z")) > z_limit)
        .select("sale_date", "sales_channel", "region", "total_revenue", "baseline_mean", "baseline_sd", "z")
    )


def stockout_streaks(staged: DataFrame, min_days: int = 3) -> DataFrame:
    """Maximal runs of at least `min_days` consecutive stockout days per SKU and region."""
    days = staged.where(F.col("stock_level") <= 0).select("sku", "region", "sale_date").distinct()
    return consecutive_day_runs(days, ["sku", "region"], "sale_date", min_days)


def price_change_events(staged: DataFrame, min_change: float = 0.10) -> DataFrame:
    """Moves above `min_change` between consecutive priced days of a SKU in a channel and region."""
    series = ["sku", "sales_channel", "region"]
    daily = (
        staged.groupBy(*series, "sale_date")
        .agg(F.avg("price").alias("price"))
        .where(F.col("price").isNotNull())
    )
    w = Window.partitionBy(*series).orderBy("sale_date")
    paired = daily.select(
        *series,
        "sale_date",
        F.lag("sale_date").over(w).alias("prev_date"),
        F.lag("price").over(w).alias("prev_price"),
        "price",
    ).where(F.col("prev_date").isNotNull())
    return (
        paired.withColumn("change_pct", ratio_minus_one(F.col("price"), F.col("prev_price")))
        .where(F.abs(F.col("change_pct")) > min_change)
    )


def price_index_by_category(staged: DataFrame) -> DataFrame:
    """Monthly mean price per category against the category's first priced month."""
    monthly = staged.groupBy("category", month_start(F.col("sale_date")).alias("month_start")).agg(
        F.avg("price").alias("mean_price")
    )
    priced = F.when(F.col("mean_price").isNotNull(), F.col("month_start"))
    w = Window.partitionBy("category")
    base_month = F.min(priced).over(w)
    base_price = F.min_by(F.col("mean_price"), priced).over(w)
    return monthly.select(
        "category",
        "month_start",
        "mean_price",
        base_month.alias("base_month"),
        safe_ratio(F.col("mean_price"), base_price).alias("price_index"),
    )


def first_sale_cohorts(staged: DataFrame) -> DataFrame:
    """Active SKUs and revenue per month for SKU cohorts keyed by the month of their first sale.

    Rows are first reduced to one per SKU and month; the cohort month is the smallest of those
    months, so no join back to the sales rows is needed.
    """
    per_month = staged.groupBy("sku", month_start(F.col("sale_date")).alias("month_start")).agg(
        F.sum("revenue").alias("revenue")
    )
    cohorts = per_month.withColumn("cohort_month", F.min("month_start").over(Window.partitionBy("sku")))
    return cohorts.groupBy("cohort_month", "month_start").agg(
        F.count(F.lit(1)).alias("active_skus"),
        F.sum("revenue").alias("revenue"),
    )


def weekend_uplift_by_channel(summary: DataFrame) -> DataFrame:
    daily = summary.groupBy("sales_channel", "sale_date").agg(F.sum("total_revenue").alias("daily_revenue"))
    weekend = is_weekend(F.col("sale_date"))
    return (
        daily.groupBy("sales_channel")
        .agg(
            F.avg(F.when(weekend, F.col("daily_revenue"))).alias("weekend_mean"),
            F.avg(F.when(~weekend, F.col("daily_revenue"))).alias("weekday_mean"),
        )
        .withColumn("uplift", ratio_minus_one(F.col("weekend_mean"), F.col("weekday_mean")))
    )


def revenue_change_drivers(staged: DataFrame) -> DataFrame:
    """Each quarter's revenue change on the year before per region and channel, by what drove it.

    For SKUs sold in both quarters the change splits into price (today's units at the other mean
    price) and volume (more or fewer units at last year's price); the rest is assortment: SKUs
    that came or went. The three add up to the change. Rows without revenue do not count.

    Every row counts for its own quarter and, as last year's, for the one a year later, so both
    sides meet in one grouping by SKU.
    """
    quarter = F.trunc("sale_date", "quarter")
    sides = F.array(*[F.struct(F.add_months(quarter, 12 * later).alias("quarter_start"), F.lit(later).alias("later")) for later in (0, 1)])
    rows = staged.where("revenue is not null").select("region", "sales_channel", "sku", "sales_quantity", "revenue", F.inline(sides))
    of = lambda column, later: F.coalesce(F.sum(F.when(F.col("later") == later, F.col(column))), F.lit(0))
    skus = rows.groupBy("region", "sales_channel", "quarter_start", "sku").agg(
        of("sales_quantity", 0).alias("u"), of("revenue", 0).alias("r"), of("sales_quantity", 1).alias("u0"), of("revenue", 1).alias("r0"),
        F.min("later").alias("first"), F.max("later").alias("last"),
    )
    u, r, u0, r0 = (F.col(c) for c in ("u", "r", "u0", "r0"))
    in_both = (u > 0) & (u0 > 0)
    effect = lambda condition, value: F.coalesce(F.sum(F.when(condition, value)), F.lit(0.0))
    quarters = skus.groupBy("region", "sales_channel", "quarter_start").agg(
        F.sum("r").alias("revenue"),
        F.sum("r0").alias("prev_revenue"),
        effect(in_both, r - u * F.try_divide(r0, u0)).alias("price_effect"),
        effect(in_both, (u - u0) * F.try_divide(r0, u0)).alias("volume_effect"),
        effect(~in_both, r - r0).alias("assortment_effect"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return quarters.where((F.col("first") == 0) & (F.col("last") == 1)).drop("first", "last")
