"""Runnable jobs: each takes a SparkSession and the root folder holding the input tables.

A job reads the whole input tables it needs, chains the lazy DataFrame functions of
`shelfline.plans` and returns the result. Jobs whose output is a stored table write a new
version of it below the session's shared folder (see `shelfline.sources.workspace`), publish it,
and return what was stored.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import quality as quality_ops
from shelfline.plans import (
    dashboard,
    drops,
    estimates,
    history,
    learning,
    models,
    quality,
    refresh,
    reports,
    timeseries,
)
from shelfline.plans.refresh import IMPACT_LAYOUT, SUMMARY_LAYOUT
from shelfline.schemas import SUMMARY_COLUMNS
from shelfline.sources import catalog, tables
from shelfline.sources.workspace import run_id, work_root
from shelfline.streaming import drops as drop_stream


def enriched_sales(spark: SparkSession, root: str) -> DataFrame:
    return models.enrich_sales(tables.sales_feed(spark, root))


def staged_sales(spark: SparkSession, root: str) -> DataFrame:
    return models.stage_sales(enriched_sales(spark, root))


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return models.daily_channel_sales(staged_sales(spark, root))


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return models.sales_summary(_daily(spark, root))


def _effectiveness(spark: SparkSession, root: str) -> DataFrame:
    return models.promotion_effectiveness(staged_sales(spark, root))


def _impact(spark: SparkSession, root: str) -> DataFrame:
    return models.promotion_impact(_effectiveness(spark, root))


def _store_and_read(spark: SparkSession, name: str, df: DataFrame, layout: dict | None = None, key: str | None = None) -> DataFrame:
    """Write `df` as a new version of the named table in the session's mart store, publish it and
    return the stored rows, in the columns and order of `df`. With `key`, the content key of its
    inputs, the version can also be found by what it was made from."""
    store = work_root(spark, "marts")
    run = run_id()
    path = catalog.version_path(store, name, run)
    if layout is None:
        df.write.mode("overwrite").parquet(path)
    else:
        catalog.write_month_partitioned(df, path, **layout)
    catalog.publish(spark, store, {name: path} | ({f"{name}@{key}": path} if key else {}), run)
    return _as_written(spark, path, df)


def _as_written(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    stored = spark.read.parquet(path)
    return stored.select(*[F.col(c).cast(df.schema[c].dataType) for c in df.columns])


def _served_path(spark: SparkSession, root: str, name: str, df: DataFrame, layout: dict | None = None) -> str:
    """The folder of the mart made from the current files of the feed; built and stored if there is none."""
    key = tables.content_key(spark, root, "sales_feed")
    find = lambda: catalog.current_path(spark, work_root(spark, "marts"), f"{name}@{key}")
    if find() is None:
        _store_and_read(spark, name, df, layout, key)
    return find()


def served_summary(spark: SparkSession, root: str) -> DataFrame:
    """The stored sales summary, which the dashboard reads instead of the feed."""
    df = _summary(spark, root)
    return _as_written(spark, _served_path(spark, root, "sales_summary", df, SUMMARY_LAYOUT), df)


def served_impact(spark: SparkSession, root: str) -> DataFrame:
    """The stored promotion impact, which the dashboard reads instead of the feed."""
    df = _impact(spark, root)
    return _as_written(spark, _served_path(spark, root, "promotion_impact", df, IMPACT_LAYOUT), df)


def served_products(spark: SparkSession, root: str) -> DataFrame:
    """The stored product dimension of the current feed."""
    df = models.product_dimension(staged_sales(spark, root))
    return _as_written(spark, _served_path(spark, root, "product_dimension", df), df)


def served_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The stored calendar dimension of the current feed."""
    df = models.calendar_dimension(staged_sales(spark, root))
    return _as_written(spark, _served_path(spark, root, "calendar_dimension", df), df)


# Models ---------------------------------------------------------------------------------------


def sales_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """The processed sales table: the feed typed and enriched, every row kept, replaced in full."""
    return _store_and_read(spark, "sales_enrichment", enriched_sales(spark, root))


def sales_staging(spark: SparkSession, root: str) -> DataFrame:
    """The staged sales view: keyed, renamed and cast rows with a sale date."""
    return staged_sales(spark, root)


def daily_channel_sales(spark: SparkSession, root: str) -> DataFrame:
    return _daily(spark, root)


def promotion_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    return _effectiveness(spark, root)


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """The daily sales fact, stored by month and sorted by channel and region within months."""
    return _store_and_read(spark, "sales_summary", _summary(spark, root), SUMMARY_LAYOUT, tables.content_key(spark, root, "sales_feed"))


def promotion_impact(spark: SparkSession, root: str) -> DataFrame:
    """The monthly promotion-lift fact, stored by report month, sorted by category and channel."""
    return _store_and_read(spark, "promotion_impact", _impact(spark, root), IMPACT_LAYOUT, tables.content_key(spark, root, "sales_feed"))


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _store_and_read(spark, "product_dimension", models.product_dimension(staged_sales(spark, root)), key=tables.content_key(spark, root, "sales_feed"))


def calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    stored = _store_and_read(spark, "calendar_dimension", models.calendar_dimension(staged_sales(spark, root)), key=tables.content_key(spark, root, "sales_feed"))
    return stored.orderBy("sale_date")


# Dashboard -------------------------------------------------------------------------------------

# Parameters of the dashboard slice and of the freshness and gap reports.
DASHBOARD_START = date(2023, 3, 1)
DASHBOARD_END = date(2023, 8, 31)
DASHBOARD_CHANNELS = ("Retail", "Online")
DASHBOARD_REGIONS = ("North", "West")
FRESHNESS_AS_OF = date(2025, 1, 2)
FEED_SPAN = (date(2022, 1, 1), date(2024, 12, 31))


def kpi_scorecards(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.kpi_scorecards(served_summary(spark, root))


def scorecards_by_filter(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.scorecards_by_filter(served_summary(spark, root))


def revenue_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.revenue_trend(served_summary(spark, root), "month")


def revenue_trend_weekly(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.revenue_trend(served_summary(spark, root), "week")


def promo_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.promo_revenue_share(served_summary(spark, root))


def promo_lift_by_category(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.promo_lift_by_category(served_impact(spark, root))


def dashboard_filter(spark: SparkSession, root: str) -> DataFrame:
    """Slice the stored, month-partitioned summary; only overlapping month folders are read."""
    fact = spark.read.parquet(_served_path(spark, root, "sales_summary", _summary(spark, root), SUMMARY_LAYOUT))
    sliced = dashboard.dashboard_filter(fact, DASHBOARD_START, DASHBOARD_END, DASHBOARD_CHANNELS, DASHBOARD_REGIONS)
    return sliced.select(*SUMMARY_COLUMNS)


def channel_growth(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.channel_growth(served_summary(spark, root))


def promo_response_ranking(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.promo_response_ranking(served_impact(spark, root))


def seasonal_demand(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.seasonal_demand(served_summary(spark, root))


def delivery_health(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.delivery_health(staged_sales(spark, root))


# Reports ---------------------------------------------------------------------------------------


def top_skus_by_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_skus_by_region(staged_sales(spark, root))


def brand_share_of_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.brand_share_of_category(staged_sales(spark, root))


def category_mix_by_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_mix_by_region(staged_sales(spark, root))


def channel_revenue_pivot(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_revenue_pivot(served_summary(spark, root))


def revenue_pareto_skus(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_pareto_skus(staged_sales(spark, root))


def promo_uplift_by_sku(spark: SparkSession, root: str) -> DataFrame:
    return reports.promo_uplift_by_sku(staged_sales(spark, root))


def promo_frequency_by_sku(spark: SparkSession, root: str) -> DataFrame:
    return reports.promo_frequency_by_sku(staged_sales(spark, root))


def sell_through_by_sku_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.sell_through_by_sku_month(staged_sales(spark, root))


def delivery_lag_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivery_lag_distribution(staged_sales(spark, root))


# Time series -----------------------------------------------------------------------------------


def trailing_7day_revenue(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.trailing_7day_revenue(served_summary(spark, root))


def year_over_year_monthly(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.year_over_year_monthly(served_summary(spark, root))


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.revenue_change_drivers(staged_sales(spark, root))


def cumulative_revenue_ytd(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.cumulative_revenue_ytd(served_summary(spark, root))


def sales_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.sales_anomaly_days(served_summary(spark, root))


def stockout_streaks(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.stockout_streaks(staged_sales(spark, root))


def price_change_events(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.price_change_events(staged_sales(spark, root))


def price_index_by_category(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.price_index_by_category(staged_sales(spark, root))


def first_sale_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.first_sale_cohorts(staged_sales(spark, root))


def weekend_uplift_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.weekend_uplift_by_channel(served_summary(spark, root))


# Data quality ----------------------------------------------------------------------------------


#: Every model a check may name, as it is served: views over the feed, and the stored marts.
CHECKED_MODELS = {
    "sales_enrichment": enriched_sales,
    "sales_staging": staged_sales,
    "daily_channel_sales": _daily,
    "promotion_effectiveness": _effectiveness,
    "sales_summary": served_summary,
    "promotion_impact": served_impact,
    "product_dimension": served_products,
    "calendar_dimension": served_calendar,
}


def quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """Evaluate every declared check over the models it names.

    Marts are checked as stored for the current feed (and stored first if they are not), so the
    suite reads the feed once, for the checks of the staged rows.
    """
    checks = quality_ops.checks_from_specs(tables.check_specs(spark, root))
    models_named = {c.model: CHECKED_MODELS[c.model](spark, root) for c in checks}
    return quality_ops.evaluate_checks(spark, models_named, checks)


def sale_id_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    return quality.sale_id_uniqueness(staged_sales(spark, root))


def null_revenue_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing the revenue not-null check, written beside the staged table."""
    return _store_and_read(spark, "sales_staging_null_revenue", quality.null_revenue_quarantine(staged_sales(spark, root)))


def negative_value_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a negative quantity, price or stock, written beside the staged table."""
    return _store_and_read(spark, "sales_staging_negative_values", quality.negative_value_quarantine(staged_sales(spark, root)))


def _freshness_thresholds(spark: SparkSession, root: str) -> tuple[int, int]:
    row = (
        tables.check_specs(spark, root)
        .where(F.col("check_type") == "freshness")
        .orderBy("check_id")
        .select("warn_after_days", "error_after_days")
        .first()
    )
    if row is None:
        raise LookupError("check_specs declares no freshness check")
    return int(row["warn_after_days"]), int(row["error_after_days"])


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    warn, error = _freshness_thresholds(spark, root)
    return quality.source_freshness(enriched_sales(spark, root), FRESHNESS_AS_OF, warn, error)


def duplicate_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_feed_lines(tables.sales_feed(spark, root))


def pack_type_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.pack_type_key_conflicts(staged_sales(spark, root))


def raw_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_column_profile(tables.sales_feed(spark, root))


def canonical_dimension_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.canonical_dimension_values(tables.sales_feed(spark, root))


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    staged = staged_sales(spark, root)
    daily = models.daily_channel_sales(staged)
    return quality.revenue_reconciliation(staged, daily, models.sales_summary(daily))


def rebranded_skus(spark: SparkSession, root: str) -> DataFrame:
    return quality.rebranded_skus(staged_sales(spark, root))


def product_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    return quality.product_attribute_history(staged_sales(spark, root))


def missing_sale_days(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_sale_days(staged_sales(spark, root), *FEED_SPAN)


# Drop files ------------------------------------------------------------------------------------

DROP_FRESHNESS_AS_OF = date(2025, 4, 7)


def drop_current_rows(spark: SparkSession, root: str) -> DataFrame:
    return drops.drop_current_rows(tables.feed_drops(spark, root))


def landed_history(spark: SparkSession, root: str) -> str:
    """The store with the history and marts of this feed, brought up to date with the landed drop files.

    The store is found by the content of the feed and the place where files land, so a later call
    applies only what has landed since.
    """
    landing = hashlib.md5(tables.table_path(root, "feed_drops").encode()).hexdigest()[:12]
    store = f"{work_root(spark, 'history')}/{tables.content_key(spark, root, 'sales_feed')}-{landing}"
    history.start_history(spark, store, staged_sales(spark, root))
    history.apply_landings(spark, store, tables.feed_drops(spark, root))
    return store


def history_merge(spark: SparkSession, root: str) -> DataFrame:
    """The stored history: the staged feed and the current drop lines."""
    return history.merged_history(spark, landed_history(spark, root))


def daily_drop_runs(spark: SparkSession, root: str) -> DataFrame:
    """What each landing day changed in the stored history."""
    return history.run_log(spark, landed_history(spark, root)).drop("priced_rows")


def revenue_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Each change of a past day's revenue by late lines and restatements."""
    return history.revenue_revisions(spark, landed_history(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return drops.late_arrival_report(tables.feed_drops(spark, root))


def relanded_files(spark: SparkSession, root: str) -> DataFrame:
    return drops.relanded_files(tables.feed_drops(spark, root))


def drop_freshness(spark: SparkSession, root: str) -> DataFrame:
    warn, error = _freshness_thresholds(spark, root)
    return drops.drop_freshness(tables.feed_drops(spark, root), DROP_FRESHNESS_AS_OF, warn, error)


def batch_version_totals(spark: SparkSession, root: str) -> DataFrame:
    return drops.batch_version_totals(tables.feed_drops(spark, root))


def incremental_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary of the merged history, of which only months with changes are rebuilt."""
    return history.stored_fact(spark, landed_history(spark, root), "sales_summary").select(*SUMMARY_COLUMNS)


def _ingested(spark: SparkSession, root: str) -> str:
    """Stream the drop table into a fresh store and return its folder."""
    store = f"{work_root(spark, 'drop_ingest')}/{run_id()}"
    drop_stream.ingest_drops(spark, root, store, glob="feed_drops.parquet")
    return store


def drop_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The dated drop lines, after the whole drop table has streamed."""
    return drop_stream.accepted_lines(spark, _ingested(spark, root))


def drop_ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The undated drop lines that the ingest sets aside, whole, to be repaired and sent again."""
    return drop_stream.quarantined_lines(spark, _ingested(spark, root))


def _streamed_revenue(spark: SparkSession, root: str) -> str:
    store = f"{work_root(spark, 'stream_daily_revenue')}/{run_id()}"
    drop_stream.stream_daily_revenue(spark, root, store, glob="feed_drops.parquet")
    return store


def stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return drop_stream.daily_revenue_totals(spark, _streamed_revenue(spark, root))


def stream_too_late_lines(spark: SparkSession, root: str) -> DataFrame:
    """The drop lines that the streamed revenue leaves out for lateness, to be posted separately."""
    return drop_stream.too_late_lines(spark, _streamed_revenue(spark, root))


# Loads and builds ------------------------------------------------------------------------------


def raw_feed_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the 14-column feed CSV of a landing folder into a new raw-table version and return it."""
    store = work_root(spark, "marts")
    load = refresh.load_raw(spark, landing_dir, store, run_id())
    return spark.read.parquet(load.path)


def full_refresh(spark: SparkSession, landing_dir: str, specs_root: str) -> DataFrame:
    """The daily run from a landing folder; the declared checks come from `specs_root`."""
    checks = quality_ops.checks_from_specs(tables.check_specs(spark, specs_root))
    return refresh.full_refresh(spark, landing_dir, work_root(spark, "marts"), checks)


def mart_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and check the models in dependency order over the staged feed of `root`."""
    checks = refresh.checks_for_models(quality_ops.checks_from_specs(tables.check_specs(spark, root)))
    return refresh.mart_build(spark, staged_sales(spark, root), work_root(spark, "marts"), checks)


# Estimates -------------------------------------------------------------------------------------


def approx_distinct_skus(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_distinct_skus(staged_sales(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_price_quantiles(staged_sales(spark, root))


def approx_delivery_lag_median(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_delivery_lag_median(staged_sales(spark, root))


def frequent_skus(spark: SparkSession, root: str) -> DataFrame:
    return estimates.frequent_skus(staged_sales(spark, root))


def sampled_revenue_estimate(spark: SparkSession, root: str) -> DataFrame:
    return estimates.sampled_revenue_estimate(staged_sales(spark, root))


def price_elasticity_by_category(spark: SparkSession, root: str) -> DataFrame:
    return estimates.price_elasticity_by_category(staged_sales(spark, root))


# Forecasts and learned models ------------------------------------------------------------------


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return learning.demand_forecast(staged_sales(spark, root))


#: The last day the tested forecast knows; four weeks of history follow it.
BACKTEST_END = date(2024, 12, 3)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The demand forecast of the last four weeks, against actual sales and a naive forecast."""
    return learning.forecast_backtest(staged_sales(spark, root), BACKTEST_END)


def promo_uplift_model(spark: SparkSession, root: str) -> DataFrame:
    return learning.promo_uplift_model(staged_sales(spark, root))


def stockout_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return learning.stockout_risk_model(staged_sales(spark, root))


def sku_demand_clusters(spark: SparkSession, root: str) -> DataFrame:
    return learning.sku_demand_clusters(staged_sales(spark, root))


def canonical_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """The daily sales fact with channel and region spellings mapped to their canonical values,
    so variant spellings do not split the dashboard's groups."""
    return models.sales_summary(models.daily_channel_sales(quality.with_canonical_dimensions(staged_sales(spark, root))))
