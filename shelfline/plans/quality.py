"""Data-quality reports on the raw feed and the staged rows.

They explain what the declared checks find (repeated keys, missing revenue), set failing rows
aside with a reason, and profile the feed's dirt. None of them removes or alters a staged row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions import surrogate_key
from shelfline.functions.text import canonical_spelling, is_blank, nfc_trim, trim_space
from shelfline.operators.quality import freshness_status
from shelfline.plans.models import FRACTIONAL_TYPES
from shelfline.schemas import FEED_COLUMNS

# The canonical spellings of the two location-like dimensions of the feed.
CANONICAL_VALUES = {
    "channel": ("Retail", "Discount", "Online", "Wholesale"),
    "region": ("North", "South", "Central", "West"),
}


def sale_id_uniqueness(staged: DataFrame) -> DataFrame:
    return (
        staged.where(F.col("sale_id").isNotNull())
        .groupBy("sale_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


def null_revenue_quarantine(staged: DataFrame) -> DataFrame:
    """Staged rows failing the revenue not-null check, with why revenue is missing."""
    qty_null = F.col("sales_quantity").isNull()
    price_null = F.col("price").isNull()
    reason = (
        F.when(qty_null & price_null, F.lit("no_quantity_no_price"))
        .when(qty_null, F.lit("no_quantity"))
        .when(price_null, F.lit("no_price"))
    )
    return staged.where(F.col("revenue").isNull()).withColumn("reason", reason)


def negative_value_quarantine(staged: DataFrame) -> DataFrame:
    """Staged rows with a negative quantity, price or stock level; the first reason that applies."""
    reason = (
        F.when(F.col("sales_quantity") < 0, F.lit("negative_quantity"))
        .when(F.col("price") < 0, F.lit("negative_price"))
        .when(F.col("stock_level") < 0, F.lit("negative_stock"))
    )
    return staged.withColumn("reason", reason).where(F.col("reason").isNotNull())


def source_freshness(enriched: DataFrame, as_of: date, warn_after_days: int, error_after_days: int) -> DataFrame:
    """Age in days of the newest sale date against `as_of`, graded pass / warn / error."""
    latest = enriched.agg(F.max("sale_date").alias("latest_sale_date"))
    age = F.datediff(F.lit(as_of), F.col("latest_sale_date")).cast("bigint")
    return latest.select(
        "latest_sale_date",
        age.alias("age_days"),
        freshness_status(age, F.lit(warn_after_days), F.lit(error_after_days)).alias("status"),
    )


def duplicate_feed_lines(raw: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Feed lines repeated exactly (NULL equal to NULL, text byte for byte), with their copies.

    Most lines occur once, so counting them before the shuffle would only hold nearly all of a task's
    input in memory. They are dealt out first, by the columns that are compared as they are stored.
    """
    dealt_by = [c for c in columns if not isinstance(raw.schema[c].dataType, FRACTIONAL_TYPES)]
    return (
        (raw.select(*columns).repartition(*dealt_by) if dealt_by else raw)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def pack_type_key_conflicts(staged: DataFrame) -> DataFrame:
    """Sale ids whose rows carry two or more pack types (NULL counting as one).

    Few ids do, so the others are set aside before anything is collected for an id. The id itself, which
    does not compress, is left out of the shuffle: a short hash deals out the rows, and the id is made
    again from the columns that it stands for.
    """
    pack, parts = F.col("pack_type"), ("sale_date", "sku", "sales_channel", "region")
    kind, of_id = F.xxhash64(pack, pack.isNull()), Window.partitionBy("dealt_by")
    dealt = staged.select(F.xxhash64("sale_id").alias("dealt_by"), *parts, "pack_type").repartition("dealt_by")
    mixed = dealt.withColumns({"low": F.min(kind).over(of_id), "high": F.max(kind).over(of_id)}).where("low <> high")
    grouped = mixed.groupBy("dealt_by", surrogate_key(*map(F.col, parts)).alias("sale_id")).agg(
        F.any_value("sale_date").alias("sale_date"),
        F.any_value("sku").alias("sku"),
        F.any_value("sales_channel").alias("sales_channel"),
        F.any_value("region").alias("region"),
        F.array_sort(F.collect_set(pack)).alias("pack_types"),
        F.bool_or(pack.isNull()).alias("has_null_pack"),
        F.count(F.lit(1)).alias("rows"),
    )
    kinds = F.size("pack_types") + F.col("has_null_pack").cast("int")
    return grouped.where(kinds >= 2).drop("dealt_by")


def raw_column_profile(raw: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Rows, NULLs, distinct values and blank strings of every feed column.

    The feed is unpivoted to (column, value) and counted per distinct value with partial
    aggregation, which costs one pass however many columns are profiled, instead of one
    distinct-count expansion per column.
    """
    string_cols = {f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"}
    entries = []
    for c in columns:
        col = F.col(c)
        if c in string_cols:
            value = col
            blank = F.coalesce(is_blank(col), F.lit(False))
        else:
            # Numbers are compared by value: -0.0 and 0.0 are one value.
            value = (col + F.lit(0)).cast("string")
            blank = F.lit(False)
        entries.append(F.struct(F.lit(c).alias("column_name"), value.alias("value"), blank.alias("blank")))
    cells = raw.select(F.inline(F.array(*entries)))
    per_value = cells.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.first("blank").alias("blank")
    )
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.coalesce(F.sum(F.when(F.col("blank"), F.col("n"))), F.lit(0)).cast("bigint").alias("blank_count"),
    )


def canonical_dimension_values(raw: DataFrame, canon: Mapping[str, Sequence[str]] = CANONICAL_VALUES) -> DataFrame:
    """Each raw spelling of channel and region with its canonical value (case and edge space ignored).

    Both columns are unpivoted in one pass and counted per spelling, then each distinct spelling
    is looked up in a literal map of lower-cased canonical values.
    """
    cells = raw.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in canon]))
    )
    counts = (
        cells.where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    lookup = F.create_map(
        *[x for column, values in canon.items() for v in values for x in (F.lit(f"{column}:{v.lower()}"), F.lit(v))]
    )
    key = F.concat(F.col("column_name"), F.lit(":"), F.lower(trim_space(F.col("raw_value"))))
    return counts.select("column_name", "raw_value", F.element_at(lookup, key).alias("canonical_value"), "rows")


def with_canonical_dimensions(staged: DataFrame, canon: Mapping[str, Sequence[str]] = CANONICAL_VALUES) -> DataFrame:
    """Staged rows with channel and region spellings replaced by their canonical values.

    A spelling that matches no canonical value once trimmed and case-folded (a stray label, a
    NULL) is kept as it is.
    """
    columns = {"channel": "sales_channel", "region": "region"}
    return staged.withColumns(
        {columns[c]: F.coalesce(canonical_spelling(F.col(columns[c]), values), F.col(columns[c])) for c, values in canon.items()}
    )


def revenue_reconciliation(staged: DataFrame, daily: DataFrame, summary: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Per sale day, revenue and transactions of staged rows, the category aggregate and the summary."""
    s = staged.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("staged_rows"), F.sum("revenue").alias("staged_revenue")
    )
    d = daily.groupBy("sale_date").agg(F.sum("total_revenue").alias("channel_revenue"))
    m = summary.groupBy("sale_date").agg(
        F.sum("total_revenue").alias("summary_revenue"),
        F.sum("total_transactions").alias("summary_transactions"),
    )
    joined = s.join(d, "sale_date", "left").join(m, "sale_date", "left")

    def close(a, b):
        return F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))

    revs = [F.col("staged_revenue"), F.col("channel_revenue"), F.col("summary_revenue")]
    all_null = revs[0].isNull() & revs[1].isNull() & revs[2].isNull()
    all_close = (
        revs[0].isNotNull()
        & revs[1].isNotNull()
        & revs[2].isNotNull()
        & close(revs[0], revs[1])
        & close(revs[0], revs[2])
        & close(revs[1], revs[2])
    )
    same_rows = F.coalesce(F.col("staged_rows") == F.col("summary_transactions"), F.lit(False))
    return joined.select(
        "sale_date",
        "staged_rows",
        "staged_revenue",
        "channel_revenue",
        "summary_revenue",
        "summary_transactions",
        ((all_null | all_close) & same_rows).alias("matches"),
    )


def rebranded_skus(staged: DataFrame) -> DataFrame:
    """SKUs sold under two or more brands once spellings are NFC-normalised and trimmed.

    Rows are reduced to (sku, raw brand) first, so the Python normaliser only sees distinct
    spellings; the normalised pairs are then regrouped in Spark.
    """
    raw_pairs = (
        staged.where(F.col("brand").isNotNull())
        .groupBy("sku", "brand")
        .agg(F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day"))
    )
    pairs = (
        raw_pairs.withColumn("brand", nfc_trim(F.col("brand")))
        .groupBy("sku", "brand")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    )
    return (
        pairs.groupBy("sku")
        .agg(
            F.count(F.lit(1)).alias("brand_count"),
            F.array_sort(F.collect_list("brand")).alias("brands"),
            F.min_by("brand", F.struct("first_day", "brand")).alias("first_brand"),
            F.min_by("brand", F.struct((-F.unix_date("last_day")).alias("k"), F.col("brand"))).alias("latest_brand"),
        )
        .where(F.col("brand_count") >= 2)
    )


def product_attribute_history(staged: DataFrame) -> DataFrame:
    """Validity periods of each SKU's (brand, segment, category), as of their first sale day."""
    attrs = ["brand", "segment", "category"]
    raw_tuples = (
        staged.where(F.col("brand").isNotNull() & F.col("segment").isNotNull() & F.col("category").isNotNull())
        .groupBy("sku", *attrs)
        .agg(F.min("sale_date").alias("valid_from"), F.count(F.lit(1)).alias("rows"))
    )
    tuples = (
        raw_tuples.select("sku", *[nfc_trim(F.col(a)).alias(a) for a in attrs], "valid_from", "rows")
        .groupBy("sku", *attrs)
        .agg(F.min("valid_from").alias("valid_from"), F.sum("rows").alias("rows"))
    )
    w = Window.partitionBy("sku").orderBy("valid_from", *attrs)
    nxt = F.lead("valid_from").over(w)
    return tuples.select(
        "sku",
        *attrs,
        "valid_from",
        F.date_sub(nxt, 1).alias("valid_to"),
        nxt.isNull().alias("is_current"),
        "rows",
    )


def missing_sale_days(staged: DataFrame, span_start: date, span_end: date) -> DataFrame:
    """(channel, region, day) within the span on which a pair seen in the span has no staged row.

    Each pair's days are generated with `sequence` and the days present are removed with a
    NULL-safe anti-join; the output is pairs times days in the span, so it grows with the span and
    the number of spellings, not with the sales rows.
    """
    in_span = staged.where(F.col("sale_date").between(F.lit(span_start), F.lit(span_end)))
    present = in_span.select("sales_channel", "region", "sale_date").distinct()
    pairs = in_span.select("sales_channel", "region").distinct()
    every_day = pairs.select(
        "sales_channel",
        "region",
        F.explode(F.sequence(F.lit(span_start), F.lit(span_end))).alias("missing_date"),
    )
    p = present.alias("p")
    e = every_day.alias("e")
    cond = (
        F.col("e.sales_channel").eqNullSafe(F.col("p.sales_channel"))
        & F.col("e.region").eqNullSafe(F.col("p.region"))
        & (F.col("e.missing_date") == F.col("p.sale_date"))
    )
    return e.join(p, cond, "left_anti").select("sales_channel", "region", "missing_date")
