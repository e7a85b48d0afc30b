"""Operators against brute-force Python versions on rows the tests build, odd ones included."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from shelfline.operators.ranking import prefix_share_until, top_n_per_group
from shelfline.operators.series import consecutive_day_runs
from pyspark.sql import functions as F


def _pareto_brute(rows, threshold):
    out = []
    groups = {}
    for g, item, v in rows:
        groups.setdefault(g, []).append((item, v))
    for g, items in groups.items():
        items.sort(key=lambda t: (-t[1], t[0]))
        total = sum(v for _, v in items)
        running = 0.0
        for rank, (item, v) in enumerate(items, start=1):
            before = running
            running += v
            if before / total < threshold:
                out.append((g, item, v, rank, running / total))
    return out


def _order(t):
    return (t[0] or "", t[1])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_prefix_share_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for g in ["A", "B", None]:
        for i in range(rng.randint(50, 400)):
            # Mix of spread-out values, repeated values (ties broken by item) and a dense cluster.
            kind = rng.random()
            if kind < 0.3:
                v = 100.0
            elif kind < 0.6:
                v = round(rng.uniform(99.0, 101.0), 2)
            else:
                v = round(10 ** rng.uniform(-2, 6), 2) or 0.01
            rows.append((g, f"sku-{i:04d}", v))
    df = spark.createDataFrame(rows, "g string, item string, v double")
    got = prefix_share_until(df, "g", "item", "v", 0.8).select("g", "item", "v", "rank", "cumulative_share").collect()
    want = _pareto_brute(rows, 0.8)
    got = sorted((tuple(r) for r in got), key=_order)
    want = sorted(want, key=_order)
    assert [t[:4] for t in got] == [t[:4] for t in want]
    for a, b in zip(got, want):
        assert abs(a[4] - b[4]) < 1e-9


def test_top_n_breaks_ties_by_item(spark):
    rows = [("r", f"s{i}", float(i % 3)) for i in range(20)] + [(None, "x", 1.0), (None, "y", 1.0)]
    df = spark.createDataFrame(rows, "g string, item string, v double")
    got = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("item").asc()], 4).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["rank"], r["item"]))
    assert sorted(by_group["r"]) == [(1, "s11"), (2, "s14"), (3, "s17"), (4, "s2")]
    assert sorted(by_group[None]) == [(1, "x"), (2, "y")]


def test_consecutive_day_runs(spark):
    d = dt.date
    days = [d(2024, 2, 27), d(2024, 2, 28), d(2024, 2, 29), d(2024, 3, 1), d(2024, 3, 3), d(2024, 3, 4), d(2024, 3, 5)]
    rows = [("a", "N", x) for x in days] + [("a", None, d(2024, 1, 1)), ("a", None, d(2024, 1, 2))]
    df = spark.createDataFrame(rows, "sku string, region string, sale_date date")
    got = sorted(tuple(r) for r in consecutive_day_runs(df, ["sku", "region"], "sale_date", 3).collect())
    assert got == [
        ("a", "N", d(2024, 2, 27), d(2024, 3, 1), 4),
        ("a", "N", d(2024, 3, 3), d(2024, 3, 5), 3),
    ]
