"""Approximate queries against exact answers computed by brute force on the same rows."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfline import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def mid_root() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="module")
def staged_pdf(spark, mid_root) -> pd.DataFrame:
    return jobs.staged_sales(spark, mid_root).select(
        "sku", "region", "sale_date", "category", "price", "delivery_lag", "sales_channel", "revenue"
    ).toPandas()


def _key(v):
    return "\0null" if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_distinct_skus_within_five_percent(spark, mid_root, odd_root):
    for root in (mid_root, odd_root):
        staged = jobs.staged_sales(spark, root)
        exact = staged.groupBy("region", F.trunc("sale_date", "month").alias("month_start")).agg(
            F.count_distinct("sku").alias("exact"), F.count(F.lit(1)).alias("n")
        )
        got = jobs.approx_distinct_skus(spark, root)
        joined = got.join(exact, [got.region.eqNullSafe(exact.region), got.month_start == exact.month_start])
        rows = joined.select("approx_skus", "exact", "rows", "n").collect()
        assert len(rows) == exact.count() == got.count()
        for r in rows:
            assert r["rows"] == r["n"]
            assert abs(r["approx_skus"] - r["exact"]) <= 0.05 * r["exact"]


def _check_quantile(values: list, value, q: float) -> None:
    s = sorted(values)
    n = len(s)
    assert value in s
    lo = s.index(value) + 1
    hi = n - s[::-1].index(value)
    # Some rank of `value` in [lo, hi] must lie within 0.01 n of q n; below 100 rows that is
    # narrower than one rank, so one rank is allowed.
    tol = max(1.0, 0.01 * n)
    assert lo - tol <= q * n <= hi + tol


def test_price_quantiles_rank_error(spark, mid_root, staged_pdf):
    got = jobs.approx_price_quantiles(spark, mid_root).collect()
    priced = staged_pdf[staged_pdf.price.notna()]
    groups = {_key(k): g.price.tolist() for k, g in priced.groupby(priced.category.map(_key))}
    assert len(got) == len(groups)
    for r in got:
        values = groups[_key(r["category"])]
        assert r["rows"] == len(values)
        _check_quantile(values, r["p50"], 0.5)
        _check_quantile(values, r["p90"], 0.9)


def test_delivery_lag_median_rank_error(spark, mid_root, staged_pdf):
    got = jobs.approx_delivery_lag_median(spark, mid_root).collect()
    lagged = staged_pdf[staged_pdf.delivery_lag.notna()].copy()
    lagged["month"] = pd.to_datetime(lagged.sale_date).dt.to_period("M").dt.start_time.dt.date
    groups = {(_key(k[0]), k[1]): g.delivery_lag.tolist() for k, g in lagged.groupby([lagged.region.map(_key), "month"])}
    assert len(got) == len(groups)
    for r in got:
        values = groups[(_key(r["region"]), r["month_start"])]
        assert r["rows"] == len(values)
        _check_quantile(values, r["median_lag"], 0.5)


def test_frequent_skus_thresholds(spark, mid_root, staged_pdf):
    n = len(staged_pdf)
    counts = staged_pdf.sku.value_counts()
    got = {r["sku"]: r for r in jobs.frequent_skus(spark, mid_root).collect()}
    for sku, c in counts.items():
        if c >= 0.05 * n:
            assert sku in got
        if c < 0.04 * n:
            assert sku not in got
    for sku, r in got.items():
        assert abs(r["rows_estimate"] - counts[sku]) <= 0.005 * n
        assert math.isclose(r["share"], r["rows_estimate"] / n)


def test_sampled_revenue_large_channels(spark):
    root = f"{data_dir()}/sf0.1"
    staged = jobs.staged_sales(spark, root)
    exact = {
        r["sales_channel"]: (r["n"], r["rev"])
        for r in staged.groupBy("sales_channel").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("rev")).collect()
    }
    got = {r["sales_channel"]: r for r in jobs.sampled_revenue_estimate(spark, root).collect()}
    checked = 0
    for channel, (n, rev) in exact.items():
        if n >= 100_000:
            checked += 1
            assert abs(got[channel]["est_revenue"] - rev) <= 0.05 * abs(rev)
            assert abs(got[channel]["sampled_rows"] - 0.1 * n) <= 5 * math.sqrt(0.09 * n)
    assert checked >= 1
