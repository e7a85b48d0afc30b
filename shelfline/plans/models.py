"""The sales models: enrichment, staging, the two intermediate aggregates, two facts, two dimensions.

Every function is DataFrame -> DataFrame and lazy, so a caller chaining them gets one Catalyst
plan per output: the staging view and the intermediate models are inlined, unused columns (the
MD5 key, for instance) are pruned before the scan, and each aggregation runs as a partial
(map-side) aggregate followed by one shuffle of the already-reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.functions import (
    day_name,
    first_of_month,
    is_weekend,
    iso_week,
    month_name,
    month_start,
    parse_calendar_date,
    relative_change,
    surrogate_key,
)

DAILY_KEYS = ("sale_date", "sales_channel", "region", "category")
SUMMARY_KEYS = ("sale_date", "sales_channel", "region")
EFFECTIVENESS_KEYS = ("category", "brand", "sales_channel", "has_promotion", "year", "month")
IMPACT_KEYS = ("category", "brand", "sales_channel", "year", "month")
PRODUCT_KEYS = ("sku", "brand", "segment", "category", "pack_type")
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)


def enrich_sales(raw: DataFrame) -> DataFrame:
    """Type the feed's date and promotion flag; add revenue, five calendar parts and a weekend flag.

    Keeps every row, undated and repeated ones included. Columns other than `date` and
    `promotion_flag` pass through unchanged and in place, unknown ones too. Casts are lenient:
    a value that does not parse becomes NULL and never fails the job.
    """
    d = parse_calendar_date(F.col("date"))
    passthrough = []
    for name in raw.columns:
        if name == "date":
            continue
        if name == "promotion_flag":
            passthrough.append(F.col(name).try_cast("boolean").alias(name))
        else:
            passthrough.append(F.col(name))
    return (
        raw.select(d.alias("sale_date"), *passthrough)
        .withColumns(
            {
                "revenue": F.col("units_sold").try_cast("double") * F.col("price_unit").try_cast("double"),
                "year": F.year("sale_date"),
                "month": F.month("sale_date"),
                "day_of_week": F.dayofweek("sale_date"),
                "week_of_year": iso_week(F.col("sale_date")),
                "quarter": F.quarter("sale_date"),
                "is_weekend": is_weekend(F.col("sale_date")),
            }
        )
    )


def stage_sales(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Standardise enriched rows: surrogate key, renamed and cast measures, undated rows dropped.

    `sale_id` hashes (sale_date, sku, channel, region); rows differing only elsewhere share it, and
    no row is deduplicated. An unknown promotion flag counts as no promotion. Text is untouched.
    Columns named in `keep` are carried after the staged columns.
    """
    fractional = {f.name for f in enriched.schema.fields if isinstance(f.dataType, FRACTIONAL_TYPES)}

    def whole(name: str):
        # Counts arrive as integers; a fractional value is rounded half away from zero first,
        # since a plain cast would truncate 2.5 to 2.
        col = F.col(name)
        return (F.round(col) if name in fractional else col).cast("bigint")

    return enriched.where(F.col("sale_date").isNotNull()).select(
        surrogate_key(F.col("sale_date"), F.col("sku"), F.col("channel"), F.col("region")).alias("sale_id"),
        "sale_date",
        "sku",
        "brand",
        "segment",
        "category",
        F.col("channel").alias("sales_channel"),
        "region",
        "pack_type",
        F.col("price_unit").cast("double").alias("price"),
        whole("units_sold").alias("sales_quantity"),
        whole("stock_available").alias("stock_level"),
        whole("delivery_days").alias("delivery_lag"),
        whole("delivered_qty").alias("delivered_qty"),
        F.coalesce(F.col("promotion_flag").cast("boolean"), F.lit(False)).alias("has_promotion"),
        "revenue",
        F.col("year").cast("bigint"),
        F.col("month").cast("bigint"),
        F.col("quarter").cast("bigint"),
        F.col("day_of_week").cast("bigint"),
        F.col("week_of_year").cast("bigint"),
        "is_weekend",
        *keep,
    )


def daily_channel_sales(staged: DataFrame) -> DataFrame:
    """Per day, channel, region and category: counts, sums, means and the promoted share.

    `promo_revenue` counts non-promoted rows as 0, so it is NULL only when every row of the group
    is promoted and has no revenue.
    """
    promoted = F.col("has_promotion")
    return staged.groupBy(*DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("sales_quantity").alias("total_qty"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("price").alias("avg_price"),
        F.avg("delivery_lag").alias("avg_delivery_lag"),
        F.count_if(promoted).alias("promo_txns"),
        F.sum(F.when(promoted, F.col("revenue")).otherwise(F.lit(0.0))).alias("promo_revenue"),
    )


def promotion_effectiveness(staged: DataFrame) -> DataFrame:
    """Per category, brand, channel, promotion flag, year and month.

    "Daily" figures are per row: `num_days` counts rows and the `avg_daily_*` columns are row means.
    """
    return staged.groupBy(*EFFECTIVENESS_KEYS).agg(
        F.count(F.lit(1)).alias("num_days"),
        F.sum("sales_quantity").alias("total_qty"),
        F.avg("sales_quantity").alias("avg_daily_qty"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("revenue").alias("avg_daily_revenue"),
        F.avg("price").alias("avg_price"),
    )


def sales_summary(daily: DataFrame) -> DataFrame:
    """Coarsen daily_channel_sales to day, channel and region.

    Additive measures are summed; price and delivery lag are unweighted means of the category
    means, which is why this is built from the category aggregate and not from the rows.
    """
    return daily.groupBy(*SUMMARY_KEYS).agg(
        F.sum("total_qty").alias("total_quantity_sold"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("txn_count").alias("total_transactions"),
        F.sum("promo_txns").alias("promo_transactions"),
        F.sum("promo_revenue").alias("promo_revenue"),
        F.avg("avg_price").alias("avg_unit_price"),
        F.avg("avg_delivery_lag").alias("avg_delivery_lag"),
    )


def promotion_impact(effectiveness: DataFrame) -> DataFrame:
    """Pivot promoted and baseline means side by side, with the report month and both lifts.

    A group missing one side keeps its row with NULLs there; lifts are fractions and NULL when a
    side is missing or the baseline is 0.
    """
    promoted = F.col("has_promotion")
    baseline = ~F.col("has_promotion")
    return (
        effectiveness.groupBy(*IMPACT_KEYS)
        .agg(
            F.avg(F.when(promoted, F.col("avg_daily_qty"))).alias("avg_qty_with_promo"),
            F.avg(F.when(baseline, F.col("avg_daily_qty"))).alias("avg_qty_without_promo"),
            F.avg(F.when(promoted, F.col("avg_daily_revenue"))).alias("avg_rev_with_promo"),
            F.avg(F.when(baseline, F.col("avg_daily_revenue"))).alias("avg_rev_without_promo"),
        )
        .withColumns(
            {
                "report_month": first_of_month(F.col("year"), F.col("month")),
                "quantity_lift_pct": relative_change(F.col("avg_qty_with_promo"), F.col("avg_qty_without_promo")),
                "revenue_lift_pct": relative_change(F.col("avg_rev_with_promo"), F.col("avg_rev_without_promo")),
            }
        )
    )


def product_months(staged: DataFrame) -> DataFrame:
    """The product dimension's figures by month; months add up to the dimension.

    The active days of a month are bits of one number, so that no row for each day is shuffled.
    """
    days = F.expr("bit_count(bit_or(shiftleft(1, day(sale_date) - 1)))").cast("bigint")
    return staged.groupBy(*PRODUCT_KEYS, month_start(F.col("sale_date")).alias("sale_month")).agg(
        F.min("sale_date").alias("first_seen"), F.max("sale_date").alias("last_seen"), days.alias("active_days")
    )


def products_of_months(by_month: DataFrame) -> DataFrame:
    return by_month.groupBy(*PRODUCT_KEYS).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("active_days").alias("active_days")
    )


def product_dimension(staged: DataFrame) -> DataFrame:
    """One row per (sku, brand, segment, category, pack_type) with first/last sale day and active days."""
    return products_of_months(product_months(staged))


def calendar_dimension(staged: DataFrame) -> DataFrame:
    """One row per observed sale day, in date order, with its parts and English names.

    Only the date is shuffled; every other column is a function of it and is derived after the
    distinct, on the small set of days.
    """
    d = F.col("sale_date")
    return (
        staged.select("sale_date")
        .distinct()
        .select(
            d,
            F.year(d).cast("bigint").alias("year"),
            F.month(d).cast("bigint").alias("month"),
            F.quarter(d).cast("bigint").alias("quarter"),
            iso_week(d).cast("bigint").alias("week_of_year"),
            F.dayofweek(d).cast("bigint").alias("day_of_week"),
            is_weekend(d).alias("is_weekend"),
            month_name(d).alias("month_name"),
            day_name(d).alias("day_name"),
        )
        .orderBy("sale_date")
    )
