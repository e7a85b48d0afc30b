"""The daily refresh and the model build over hand-made landing folders."""

from __future__ import annotations

import gzip
import tempfile

import pytest
from shelfline.plans import refresh
from shelfline.sources import catalog

# Row 1 again with another pack type: same sale_id, so the uniqueness check fails.
CONFLICT_LINE = "2023-01-01,Y1,Alpha,Plain,Yogurt,Retail,North,Multipack,2.0,1,1,100,50,20\n"


def _landing(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="landing-")
    with open(f"{folder}/fmcg_sales.csv", "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def _report(df) -> dict:
    return {r["table_name"]: (r["row_count"], r["published"]) for r in df.collect()}


def test_one_publish_writes_one_file(spark, tmp_path):
    catalog.publish(spark, str(tmp_path), {"a": "a-1", "b": "b-1", "c": "c-1"}, "run")
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 1
    assert catalog.current_paths(spark, str(tmp_path)) == {"a": "a-1", "b": "b-1", "c": "c-1"}
