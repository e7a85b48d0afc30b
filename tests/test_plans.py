"""Physical plan shapes: pruning, pushdown, partial aggregation and no Python on hot paths."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfline import jobs
from shelfline.functions import parse_calendar_date
from shelfline.plans import dashboard, models
from shelfline.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "sales_staging",
        "daily_channel_sales",
        "promotion_effectiveness",
        "kpi_scorecards",
        "channel_growth",
        "top_skus_by_region",
        "revenue_pareto_skus",
        "stockout_streaks",
        "missing_sale_days",
        "drop_current_rows",
        "raw_column_profile",
    ],
)
def test_no_python_udf(spark, small_root, name):
    plan = _plan(getattr(jobs, name)(spark, small_root))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_summary_scan_reads_only_needed_columns(spark, small_root):
    plan = _plan(models.sales_summary(models.daily_channel_sales(jobs.staged_sales(spark, small_root))))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    for unused in ("sku", "brand", "segment", "pack_type", "stock_available", "delivered_qty"):
        assert f"{unused}:" not in scan.split("ReadSchema:")[1]


def test_aggregations_combine_on_the_map_side(spark, small_root):
    plan = _plan(models.daily_channel_sales(jobs.staged_sales(spark, small_root)))
    assert "partial_sum" in plan and "partial_avg" in plan


def test_dashboard_slice_prunes_month_folders(spark, small_root):
    jobs.sales_summary(spark, small_root)
    sliced = jobs.dashboard_filter(spark, small_root)
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part_month" in plan
    assert "part_month#" in plan and ">= 2023-03-01" in plan and "<= 2023-08-01" in plan


def test_top_n_limits_groups_before_the_shuffle(spark, small_root):
    plan = _plan(jobs.top_skus_by_region(spark, small_root))
    assert "WindowGroupLimit" in plan


def test_frequent_skus_total_is_a_subquery(spark, small_root):
    plan = _plan(jobs.frequent_skus(spark, small_root))
    assert "Subquery" in plan


def test_normalisation_runs_on_aggregates_only(spark, small_root):
    """The Unicode normaliser sees distinct (sku, brand) pairs, after the first aggregation."""
    plan = _plan(jobs.rebranded_skus(spark, small_root))
    lines = plan.splitlines()
    python = [i for i, line in enumerate(lines) if "ArrowEvalPython" in line]
    assert python
    below = "\n".join(lines[python[0]:])
    assert "HashAggregate" in below


def test_feed_reads_prune_drop_columns(spark, small_root):
    plan = _plan(dashboard.kpi_scorecards(models.sales_summary(models.daily_channel_sales(
        models.stage_sales(models.enrich_sales(tables.sales_feed(spark, small_root)))))))
    assert "brand" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_repeated_lines_are_not_counted_before_the_shuffle(spark, small_root):
    plan = _plan(jobs.duplicate_feed_lines(spark, small_root))
    assert "HashAggregate" in plan and "HashAggregate" not in plan.split("Exchange", 1)[1]


def test_key_conflicts_shuffle_no_sale_ids(spark, small_root):
    plan = _plan(jobs.pack_type_key_conflicts(spark, small_root))
    assert plan.count("Exchange") == 1 and "hashpartitioning(dealt_by" in plan


def test_dates_are_cast_and_not_parsed_by_a_pattern(spark, small_root):
    """Every model reads the dates of the whole feed, and parsing them by a pattern takes most of its time."""
    assert "yyyy-MM-dd" not in _plan(jobs.staged_sales(spark, small_root))
    texts = ["2024-02-29", "2023-02-29", "2023-1-05", "2023-01-5 ", " 2023-01-05", "2023-01-05\n", "2023-01-05 10:00", "2023-01", None]
    read = spark.createDataFrame([(t,) for t in texts], "text string").select("text", parse_calendar_date(F.col("text")).alias("day"))
    assert [r.text for r in read.collect() if r.day is not None] == ["2024-02-29"]


def test_product_dimension_shuffles_months_and_not_days(spark, small_root):
    plan = _plan(models.product_dimension(jobs.staged_sales(spark, small_root)))
    keys = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert keys and all("sale_month" in line or "sale_date" not in line.split("hashpartitioning")[1] for line in keys)
