"""The stored history: restarts, restatements, untouched months and the run log, on hand-worked drop files."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfline import jobs
from shelfline.plans import  models
from shelfline.schemas import FEED_SCHEMA
from tests.conftest import assert_same_rows

D = dt.date
FILE = "incoming/S01/sales_202502{}.csv"


def at(day: int, hour: int = 6) -> dt.datetime:
    return dt.datetime(2025, 2, day, hour, tzinfo=dt.timezone.utc)
#: run_date, landings, added, removed, quarantined, months changed, history rows, revenue
LOG = [
    (D(2025, 2, 10), 1, 2, 0, 1, 2, 4, 14.0),
    (D(2025, 2, 12), 1, 1, 2, 0, 2, 3, 14.0),
    (D(2025, 2, 13), 1, 0, 0, 0, 0, 3, 14.0),
    (D(2025, 2, 14), 1, 0, 0, 0, 0, 3, 14.0),
    (D(2025, 2, 15), 2, 2, 0, 0, 2, 5, 17.0),
]


@pytest.fixture(scope="module")
def staged(spark):
    feed = [("2024-12-30", "FOO-1", "b", "s", "c", "Retail", "North", "box", 5.0, 0, 1, 1, 1, 2), ("2024-11-01", "FOO-2", None, "s", "c", None, "North", "box", None, 1, 1, 1, 1, 2)]
    return models.stage_sales(models.enrich_sales(spark.createDataFrame(feed, FEED_SCHEMA)))


def test_a_second_tile_does_not_read_the_feed(spark, small_root):
    jobs.kpi_scorecards(spark, small_root).collect()
    for tile in (jobs.revenue_trend_monthly, jobs.scorecards_by_filter, jobs.seasonal_demand):
        files = tile(spark, small_root).inputFiles()
        assert files and all("/marts/sales_summary/" in f for f in files)


def test_scorecard_of_all_equals_the_headline_figures(spark, odd_root):
    cards = jobs.scorecards_by_filter(spark, odd_root)
    total = cards.where("all_months and all_channels and all_regions").drop("all_months", "all_channels", "all_regions", "month_start", "sales_channel", "region")
    assert_same_rows([tuple(r) for r in total.collect()], [tuple(r) for r in jobs.kpi_scorecards(spark, odd_root).collect()])
    assert cards.where("not all_channels and sales_channel is null").count() > 0
