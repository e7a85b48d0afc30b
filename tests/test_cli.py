"""The command-line jobs, run in-process against the test session."""

from __future__ import annotations

import json
import tempfile

from shelfline.__main__ import main
from shelfline.sources import catalog
from tests.conftest import data_dir
from tests.test_golden import FEED_CSV


def test_enrich_reports_rows_and_schema(spark, capsys):
    store = tempfile.mkdtemp(prefix="store-")
    raw = f"{tempfile.mkdtemp(prefix='raw-')}/raw"
    spark.read.parquet(f"{data_dir()}/sf0.001/sales_feed.parquet").write.parquet(raw)
    assert main(["enrich", "--input", raw, "--output", store]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["status"] == "succeeded"
    assert out["rows_read"] == out["rows_written"] == spark.read.parquet(raw).count()
    assert out["schema"].startswith("struct<sale_date:date,sku:string")
    assert catalog.current_path(spark, store, "sales_enrichment") == out["path"]


def test_refresh_and_failure_status(spark, capsys):
    landing = tempfile.mkdtemp(prefix="landing-")
    with open(f"{landing}/fmcg_sales.csv", "w", encoding="utf-8") as f:
        f.write(FEED_CSV)
    store = tempfile.mkdtemp(prefix="store-")
    specs = f"{data_dir()}/sf0.001"
    assert main(["refresh", "--landing", landing, "--specs", specs, "--output", store]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert {o["table_name"] for o in out["outputs"]} >= {"raw_feed_load", "sales_summary"}
    # A landing folder without the feed file fails the whole run.
    assert main(["refresh", "--landing", tempfile.mkdtemp(prefix="empty-"), "--specs", specs, "--output", store]) == 1
