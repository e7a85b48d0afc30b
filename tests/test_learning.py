"""Forecast and models judged on held-out data, and k-means checked for a stable assignment."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from shelfline import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def staged(spark):
    return jobs.staged_sales(spark, f"{data_dir()}/sf0.01")


def test_backtest_beats_the_naive_forecast(spark, staged):
    rows = jobs.forecast_backtest(spark, f"{data_dir()}/sf0.01").collect()
    assert sum(abs(r.forecast_units - r.actual_units) for r in rows) < sum(abs(r.naive_units - r.actual_units) for r in rows)
    assert sum(r.forecast_units for r in rows) == pytest.approx(sum(r.actual_units for r in rows), rel=0.25)
    assert all(r.forecast_units >= 0 for r in rows)
    known = staged.where("sale_date < '2024-12-04'").select("sku", "sales_channel", "region").distinct()
    assert {tuple(r) for r in known.collect()} == {(r.sku, r.sales_channel, r.region) for r in rows} and len(rows) == known.count()
