"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfline-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("shelfline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd_root() -> str:
    return f"{data_dir()}/odd"


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return int(v)
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _same(a, b, rel=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False, rel: float = 1e-7) -> None:
    got = [tuple(_norm(v) for v in r) for r in got]
    want = [tuple(_norm(v) for v in r) for r in want]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: {len(g)} columns, expected {len(w)}"
        assert all(_same(x, y, rel) for x, y in zip(g, w)), f"row {i} differs:\n got {g}\nwant {w}"


def assert_matches_sql(df, sql: str, root: str, ordered: bool = False) -> None:
    """Compare a Spark result with the DuckDB result of `sql` over the same tables."""
    con = duck(root)
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert df.columns == want_cols, f"columns {df.columns}, expected {want_cols}"
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, want, ordered=ordered)
