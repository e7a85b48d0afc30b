"""Column lists and Spark schemas of the sales feed and the tables built from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 columns of the landed sales feed, in file order.
FEED_COLUMNS = (
    "date",
    "sku",
    "brand",
    "segment",
    "category",
    "channel",
    "region",
    "pack_type",
    "price_unit",
    "promotion_flag",
    "delivery_days",
    "stock_available",
    "delivered_qty",
    "units_sold",
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("pack_type", T.StringType()),
        T.StructField("price_unit", T.DoubleType()),
        T.StructField("promotion_flag", T.LongType()),
        T.StructField("delivery_days", T.LongType()),
        T.StructField("stock_available", T.LongType()),
        T.StructField("delivered_qty", T.LongType()),
        T.StructField("units_sold", T.LongType()),
    ]
)

DROP_SCHEMA = T.StructType(
    list(FEED_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Output column order of the staged sales model.
STAGED_COLUMNS = (
    "sale_id",
    "sale_date",
    "sku",
    "brand",
    "segment",
    "category",
    "sales_channel",
    "region",
    "pack_type",
    "price",
    "sales_quantity",
    "stock_level",
    "delivery_lag",
    "delivered_qty",
    "has_promotion",
    "revenue",
    "year",
    "month",
    "quarter",
    "day_of_week",
    "week_of_year",
    "is_weekend",
)

SUMMARY_COLUMNS = (
    "sale_date",
    "sales_channel",
    "region",
    "total_quantity_sold",
    "total_revenue",
    "total_transactions",
    "promo_transactions",
    "promo_revenue",
    "avg_unit_price",
    "avg_delivery_lag",
)
