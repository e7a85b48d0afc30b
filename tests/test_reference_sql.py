"""Every sales job against its reference SQL, on the small tables and on the odd tables.

The odd tables carry NULLs, repeated rows and repeated keys in every column, which the small
tables rarely do.
"""

from __future__ import annotations

import pytest

from shelfline import jobs
from shelfline.plans import reference_sql as ref
from tests.conftest import assert_matches_sql

CASES = {
    "sales_enrichment": ref.SALES_ENRICHMENT,
    "sales_staging": ref.SALES_STAGING,
    "daily_channel_sales": ref.DAILY_CHANNEL_SALES,
    "promotion_effectiveness": ref.PROMOTION_EFFECTIVENESS,
    "sales_summary": ref.SALES_SUMMARY,
    "promotion_impact": ref.PROMOTION_IMPACT,
    "product_dimension": ref.PRODUCT_DIMENSION,
    "calendar_dimension": ref.CALENDAR_DIMENSION,
    "kpi_scorecards": ref.KPI_SCORECARDS,
    "scorecards_by_filter": ref.SCORECARDS_BY_FILTER,
    "revenue_change_drivers": ref.REVENUE_CHANGE_DRIVERS,
    "revenue_trend_monthly": ref.REVENUE_TREND_MONTHLY,
    "revenue_trend_weekly": ref.REVENUE_TREND_WEEKLY,
    "promo_revenue_share": ref.PROMO_REVENUE_SHARE,
    "promo_lift_by_category": ref.PROMO_LIFT_BY_CATEGORY,
    "dashboard_filter": ref.DASHBOARD_FILTER,
    "channel_growth": ref.CHANNEL_GROWTH,
    "promo_response_ranking": ref.PROMO_RESPONSE_RANKING,
    "seasonal_demand": ref.SEASONAL_DEMAND,
    "delivery_health": ref.DELIVERY_HEALTH,
    "top_skus_by_region": ref.TOP_SKUS_BY_REGION,
    "brand_share_of_category": ref.BRAND_SHARE_OF_CATEGORY,
    "category_mix_by_region": ref.CATEGORY_MIX_BY_REGION,
    "channel_revenue_pivot": ref.CHANNEL_REVENUE_PIVOT,
    "revenue_pareto_skus": ref.REVENUE_PARETO_SKUS,
    "promo_uplift_by_sku": ref.PROMO_UPLIFT_BY_SKU,
    "promo_frequency_by_sku": ref.PROMO_FREQUENCY_BY_SKU,
    "sell_through_by_sku_month": ref.SELL_THROUGH_BY_SKU_MONTH,
    "delivery_lag_distribution": ref.DELIVERY_LAG_DISTRIBUTION,
    "trailing_7day_revenue": ref.TRAILING_7DAY_REVENUE,
    "year_over_year_monthly": ref.YEAR_OVER_YEAR_MONTHLY,
    "cumulative_revenue_ytd": ref.CUMULATIVE_REVENUE_YTD,
    "sales_anomaly_days": ref.SALES_ANOMALY_DAYS,
    "stockout_streaks": ref.STOCKOUT_STREAKS,
    "price_change_events": ref.PRICE_CHANGE_EVENTS,
    "price_index_by_category": ref.PRICE_INDEX_BY_CATEGORY,
    "first_sale_cohorts": ref.FIRST_SALE_COHORTS,
    "weekend_uplift_by_channel": ref.WEEKEND_UPLIFT_BY_CHANNEL,
    "quality_suite": ref.QUALITY_SUITE,
    "sale_id_uniqueness": ref.SALE_ID_UNIQUENESS,
    "null_revenue_quarantine": ref.NULL_REVENUE_QUARANTINE,
    "negative_value_quarantine": ref.NEGATIVE_VALUE_QUARANTINE,
    "source_freshness": ref.SOURCE_FRESHNESS,
    "duplicate_feed_lines": ref.DUPLICATE_FEED_LINES,
    "pack_type_key_conflicts": ref.PACK_TYPE_KEY_CONFLICTS,
    "raw_column_profile": ref.RAW_COLUMN_PROFILE,
    "canonical_dimension_values": ref.CANONICAL_DIMENSION_VALUES,
    "revenue_reconciliation": ref.REVENUE_RECONCILIATION,
    "rebranded_skus": ref.REBRANDED_SKUS,
    "product_attribute_history": ref.PRODUCT_ATTRIBUTE_HISTORY,
    "missing_sale_days": ref.MISSING_SALE_DAYS,
    "drop_current_rows": ref.DROP_CURRENT_ROWS,
    "history_merge": ref.HISTORY_MERGE,
    "daily_drop_runs": ref.DAILY_DROP_RUNS,
    "revenue_revisions": ref.REVENUE_REVISIONS,
    "incremental_sales_summary": ref.INCREMENTAL_SALES_SUMMARY,
    "late_arrival_report": ref.LATE_ARRIVAL_REPORT,
    "relanded_files": ref.RELANDED_FILES,
    "drop_freshness": ref.DROP_FRESHNESS,
    "batch_version_totals": ref.BATCH_VERSION_TOTALS,
    "drop_ingest": ref.DROP_INGEST,
    "drop_ingest_quarantine": ref.DROP_INGEST_QUARANTINE,
    "stream_daily_revenue": ref.STREAM_DAILY_REVENUE,
    "stream_too_late_lines": ref.STREAM_TOO_LATE_LINES,
    "price_elasticity_by_category": ref.PRICE_ELASTICITY_BY_CATEGORY,
    "canonical_sales_summary": ref.CANONICAL_SALES_SUMMARY,
}

ORDERED = {"calendar_dimension"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_root, name):
    df = getattr(jobs, name)(spark, small_root)
    assert_matches_sql(df, CASES[name], small_root, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_root, name):
    df = getattr(jobs, name)(spark, odd_root)
    assert_matches_sql(df, CASES[name], odd_root, ordered=name in ORDERED)
