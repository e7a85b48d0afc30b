"""Dashboard tiles and the business questions the marts answer.

All of them read a stored fact (the daily sales summary or the promotion-impact table), which is
already aggregated to at most one row per day, channel and region, so every shuffle here moves
mart-sized data rather than sales rows. Grouping keys are exact text: other spellings and NULLs
are groups of their own.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions import month_start, ratio_minus_one, safe_ratio, week_start


def _headline_figures() -> list[Column]:
    return [
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_transactions").alias("transactions"),
        F.sum("total_quantity_sold").alias("units_sold"),
        F.sum("promo_revenue").alias("promo_revenue"),
        F.sum("promo_transactions").alias("promo_transactions"),
        F.avg("avg_unit_price").alias("avg_unit_price"),
    ]


def kpi_scorecards(summary: DataFrame) -> DataFrame:
    """One row of headline figures; the unit price is the mean of the summary rows' means."""
    return summary.agg(*_headline_figures())


def scorecards_by_filter(summary: DataFrame) -> DataFrame:
    """The headline figures for each choice of month, channel and region, 'all' included.

    The three flags tell a choice of 'all' from a null channel or region, which is a choice of its own.
    """
    flags = {"all_months": "month_start", "all_channels": "sales_channel", "all_regions": "region"}
    choices = summary.withColumn("month_start", month_start(F.col("sale_date"))).cube(*flags.values())
    figures = choices.agg(*[(F.grouping(column) == 1).alias(flag) for flag, column in flags.items()], *_headline_figures())
    return figures.select(*flags, *flags.values(), *figures.columns[6:])


def revenue_trend(summary: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue per period and channel; `grain` is 'month' or 'week' (weeks start on Monday)."""
    if grain == "month":
        period = month_start(F.col("sale_date"))
    elif grain == "week":
        period = week_start(F.col("sale_date"))
    else:
        raise ValueError(f"grain must be 'month' or 'week', not {grain!r}")
    return summary.groupBy(period.alias("period_start"), "sales_channel").agg(
        F.sum("total_revenue").alias("revenue")
    )


def promo_revenue_share(summary: DataFrame) -> DataFrame:
    return (
        summary.groupBy("sales_channel")
        .agg(F.sum("promo_revenue").alias("promo_revenue"), F.sum("total_revenue").alias("total_revenue"))
        .withColumn("share", safe_ratio(F.col("promo_revenue"), F.col("total_revenue")))
    )


def promo_lift_by_category(impact: DataFrame) -> DataFrame:
    return impact.groupBy("category").agg(
        F.avg("avg_rev_with_promo").alias("avg_rev_with_promo"),
        F.avg("avg_rev_without_promo").alias("avg_rev_without_promo"),
    )


def dashboard_filter(
    summary: DataFrame,
    start: date,
    end: date,
    channels: Iterable[str],
    regions: Iterable[str],
    partition_col: str | None = "part_month",
) -> DataFrame:
    """Summary rows in an inclusive date range whose channel and region match exactly.

    When the input is the stored, month-partitioned fact, a bound on its partition column is
    added so that only the month folders overlapping the range are listed and read.
    """
    cond = (
        F.col("sale_date").between(F.lit(start), F.lit(end))
        & F.col("sales_channel").isin(list(channels))
        & F.col("region").isin(list(regions))
    )
    if partition_col and partition_col in summary.columns:
        cond = cond & F.col(partition_col).between(F.trunc(F.lit(start), "month"), F.trunc(F.lit(end), "month"))
    return summary.where(cond)


def channel_growth(summary: DataFrame) -> DataFrame:
    """Yearly revenue per region and channel, its share of the region, and growth on the year before.

    The previous year is looked up by joining on (year - 1), null-safe on region and channel, so a
    missing year gives NULL growth rather than comparing with an older year.
    """
    yearly = summary.groupBy(F.year("sale_date").alias("year"), "region", "sales_channel").agg(
        F.sum("total_revenue").alias("revenue")
    )
    region_total = F.sum("revenue").over(Window.partitionBy("year", "region"))
    with_share = yearly.withColumn("share", safe_ratio(F.col("revenue"), region_total))
    prev = yearly.select(
        (F.col("year") + 1).alias("p_year"),
        F.col("region").alias("p_region"),
        F.col("sales_channel").alias("p_channel"),
        F.col("revenue").alias("prev_revenue"),
    )
    joined = with_share.join(
        prev,
        (F.col("year") == F.col("p_year"))
        & F.col("region").eqNullSafe(F.col("p_region"))
        & F.col("sales_channel").eqNullSafe(F.col("p_channel")),
        "left",
    )
    return joined.select(
        "year",
        "region",
        "sales_channel",
        "revenue",
        "share",
        ratio_minus_one(F.col("revenue"), F.col("prev_revenue")).alias("growth"),
    )


def promo_response_ranking(impact: DataFrame) -> DataFrame:
    """Categories ranked by revenue lift over the rows that have both promoted and baseline means."""
    both = impact.where(
        F.col("avg_qty_with_promo").isNotNull()
        & F.col("avg_qty_without_promo").isNotNull()
        & F.col("avg_rev_with_promo").isNotNull()
        & F.col("avg_rev_without_promo").isNotNull()
    )
    means = both.groupBy("category").agg(
        F.avg("avg_qty_with_promo").alias("qw"),
        F.avg("avg_qty_without_promo").alias("qb"),
        F.avg("avg_rev_with_promo").alias("rw"),
        F.avg("avg_rev_without_promo").alias("rb"),
    )
    lifts = means.select(
        "category",
        F.try_divide(F.col("qw") - F.col("qb"), F.col("qb")).alias("qty_lift"),
        F.try_divide(F.col("rw") - F.col("rb"), F.col("rb")).alias("rev_lift"),
    )
    # Categories are few; the single-partition window ranks an already-aggregated table.
    order = Window.orderBy(F.col("rev_lift").desc())
    return lifts.select(
        "category",
        "qty_lift",
        "rev_lift",
        F.when(F.col("rev_lift").isNotNull(), F.dense_rank().over(order)).cast("int").alias("rank"),
    )


def seasonal_demand(summary: DataFrame) -> DataFrame:
    """Mean daily quantity per region and calendar month, indexed on the region's mean month."""
    daily = summary.groupBy("region", "sale_date").agg(F.sum("total_quantity_sold").alias("qty"))
    monthly = daily.groupBy("region", F.month("sale_date").alias("month")).agg(F.avg("qty").alias("mean_daily_qty"))
    region_mean = F.avg("mean_daily_qty").over(Window.partitionBy("region"))
    return monthly.withColumn("seasonal_index", safe_ratio(F.col("mean_daily_qty"), region_mean))


def delivery_health(staged: DataFrame) -> DataFrame:
    """Mean delivery lag and stockout rate per month and region, from staged rows."""
    stock = F.col("stock_level")
    return staged.groupBy(month_start(F.col("sale_date")).alias("month_start"), "region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("delivery_lag").alias("mean_lag"),
        F.avg(F.when(stock.isNotNull(), (stock <= 0).cast("double"))).alias("stockout_rate"),
    )
