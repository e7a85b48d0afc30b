"""Properties over generated feeds: totals agree across layers, and results do not depend on row
order or partitioning."""

from __future__ import annotations

import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfline.plans import models
from shelfline.schemas import FEED_SCHEMA
from tests.conftest import assert_same_rows

# Generated feed lines, made up for the test: valid and invalid dates, channel and region
# spellings with case and white-space variants, NULLs, returns and repeated keys.
dates = st.sampled_from(["2023-01-01", "2023-01-02", "2024-02-29", "2023-02-29", "N/A", "", None])
channels = st.sampled_from(["Retail", "retail", "Online ", "Discount", None])
regions = st.sampled_from(["North", "North\t", "South", None])
skus = st.sampled_from(["A-1", "A-2", "B-1"])
small = st.one_of(st.none(), st.integers(min_value=-5, max_value=50))
prices = st.one_of(st.none(), st.sampled_from([0.0, 1.25, 2.5, 9.99]))
flags = st.one_of(st.none(), st.sampled_from([0, 1, 2]))

lines = st.tuples(
    dates, skus, st.sampled_from(["Brand", "Brand "]), st.just("Seg"), st.sampled_from(["Cat", "cat"]),
    channels, regions, st.sampled_from(["Box", None]), prices, flags, small, small, small, small,
)


def _frames(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(lines, min_size=1, max_size=40))
def test_totals_agree_across_layers(spark, rows):
    staged = models.stage_sales(models.enrich_sales(_frames(spark, rows)))
    daily = models.daily_channel_sales(staged)
    summary = models.sales_summary(daily)
    s = staged.agg({"revenue": "sum", "*": "count", "sales_quantity": "sum"}).first()
    d = daily.agg({"total_revenue": "sum", "txn_count": "sum", "total_qty": "sum"}).first()
    m = summary.agg({"total_revenue": "sum", "total_transactions": "sum", "total_quantity_sold": "sum"}).first()
    staged_rows = s["count(1)"]
    assert (d["sum(txn_count)"] or 0) == staged_rows == (m["sum(total_transactions)"] or 0)
    assert d["sum(total_qty)"] == s["sum(sales_quantity)"] == m["sum(total_quantity_sold)"]
    revs = [s["sum(revenue)"], d["sum(total_revenue)"], m["sum(total_revenue)"]]
    assert all(r is None for r in revs) or all(
        r is not None and math.isclose(r, revs[0], rel_tol=1e-9, abs_tol=1e-9) for r in revs
    )


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(lines, min_size=1, max_size=40), seed=st.integers(min_value=0, max_value=10_000))
def test_order_and_partitioning_do_not_matter(spark, rows, seed):
    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    one = _frames(spark, rows).coalesce(1)
    many = _frames(spark, shuffled).repartition(7)
    for build in (
        lambda raw: models.sales_summary(models.daily_channel_sales(models.stage_sales(models.enrich_sales(raw)))),
        lambda raw: models.promotion_impact(models.promotion_effectiveness(models.stage_sales(models.enrich_sales(raw)))),
        lambda raw: models.product_dimension(models.stage_sales(models.enrich_sales(raw))),
    ):
        assert_same_rows([tuple(r) for r in build(one).collect()], [tuple(r) for r in build(many).collect()])
