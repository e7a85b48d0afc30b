"""Hand-worked rows through the CSV loader and every model.

The nine feed lines cover a promoted and a baseline row of one group, an unknown promotion flag,
a missing delivery lag, a zero baseline, one-sided promotion groups, a return (negative units),
both ISO-week year boundaries, a leap day and an undated line.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from shelfline.plans import models
from shelfline.plans.quality import source_freshness

FEED_CSV = """date,sku,brand,segment,category,channel,region,pack_type,price_unit,promotion_flag,delivery_days,stock_available,delivered_qty,units_sold
2023-01-01,Y1,Alpha,Plain,Yogurt,Retail,North,Single,2.0,1,1,100,50,20
2023-01-01,Y2,Alpha,Plain,Yogurt,Retail,North,Multipack,4.0,0,3,80,40,10
2023-01-01,J1,Beta,Citrus,Juice,Retail,North,Carton,9.0,0,5,0,0,0
2023-01-02,Y1,Alpha,Plain,Yogurt,Retail,North,Single,2.0,,2,90,45,6
2023-01-02,Y1,Alpha,Plain,Yogurt,Retail,South,Single,2.5,1,,70,35,12
2023-01-02,J1,Beta,Citrus,Juice,Retail,North,Carton,8.0,1,4,60,30,5
2024-02-29,Y1,Alpha,Plain,Yogurt,Discount,Central,Multipack,3.0,1,2,50,25,4
2024-12-30,J1,Beta,Citrus,Juice,E-commerce,South,Carton,7.5,0,3,40,20,-2
,Y1,Alpha,Plain,Yogurt,Retail,North,Single,2.0,0,1,10,5,99
"""

WIDE_HEADER = ",".join(["date", "sku"] + [f"c{i}" for i in range(22)])

D = dt.date


@pytest.fixture(scope="module")
def landing() -> str:
    folder = tempfile.mkdtemp(prefix="landing-")
    with open(f"{folder}/fmcg_sales.csv", "w", encoding="utf-8") as f:
        f.write(FEED_CSV)
    # A 24-column file of the same delivery, which the loader must skip.
    with open(f"{folder}/fmcg_sales_extended.csv", "w", encoding="utf-8") as f:
        f.write(WIDE_HEADER + "\n" + ",".join(["2023-01-01", "Y1"] + ["x"] * 22) + "\n")
    return folder


def _feed_rows(spark, rows, columns):
    """Feed rows with the given columns set and every other column filled with a plain value."""
    defaults = {
        "date": "'2023-01-01'", "sku": "'S'", "brand": "'B'", "segment": "'G'", "category": "'C'",
        "channel": "'Retail'", "region": "'North'", "pack_type": "'Box'", "price_unit": "1.0D",
        "promotion_flag": "0L", "delivery_days": "1L", "stock_available": "1L", "delivered_qty": "1L",
        "units_sold": "1L",
    }
    df = spark.createDataFrame(rows, columns)
    given = set(df.columns)
    return df.selectExpr(*[c if c in given else f"{v} AS {c}" for c, v in defaults.items()])


def test_bad_dates_become_null(spark):
    raw = _feed_rows(
        spark,
        [("2024-02-30",), ("31.12.2023",), ("N/A",), ("",), (None,), ("2023-1-05",), ("2042-06-01",)],
        "date string",
    )
    got = [r["sale_date"] for r in models.enrich_sales(raw).collect()]
    assert got == [None, None, None, None, None, None, D(2042, 6, 1)]


def test_promotion_flag_and_staging_default(spark):
    raw = _feed_rows(spark, [(0,), (2,), (None,)], "promotion_flag bigint")
    enriched = models.enrich_sales(raw)
    assert [r["promotion_flag"] for r in enriched.collect()] == [False, True, None]
    assert [r["has_promotion"] for r in models.stage_sales(enriched).collect()] == [False, True, False]


def test_freshness_without_dated_rows_is_an_error(spark):
    enriched = models.enrich_sales(_feed_rows(spark, [("N/A",), (None,)], "date string"))
    row = source_freshness(enriched, D(2025, 1, 2), 3, 7).first()
    assert (row["latest_sale_date"], row["age_days"], row["status"]) == (None, None, "error")


def test_fractional_units_round_half_away_from_zero(spark):
    raw = _feed_rows(spark, [(2.5,), (-2.5,), (3.0,)], "units_sold double")
    staged = models.stage_sales(models.enrich_sales(raw)).collect()
    assert [r["revenue"] for r in staged] == [2.5, -2.5, 3.0]
    assert [r["sales_quantity"] for r in staged] == [3, -3, 3]
