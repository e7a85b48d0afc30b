"""The daily run: load the landed feed, rebuild every model, check, and publish on success.

Tables are written as new versions and made current through the publish log of
`shelfline.sources.catalog`, so a failed check or a stop part way leaves the previously published
marts in place, and a rerun on the same input yields the same tables and report.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.quality import Check, evaluate_checks
from shelfline.plans import models
from shelfline.sources import catalog
from shelfline.sources.feed_csv import FeedNotFound, load_feed, write_observed
from shelfline.sources.workspace import run_id

SUMMARY_LAYOUT = {"date_col": "sale_date", "cluster_cols": ("sales_channel", "region"), "partition_col": "part_month"}
IMPACT_LAYOUT = {"date_col": "report_month", "cluster_cols": ("category", "sales_channel"), "partition_col": "report_month"}

# Model -> (the models it is built from, how it is built, how it is stored: None for a plain table).
MODEL_GRAPH = {
    "sales_staging": ((), None, None),
    "daily_channel_sales": (("sales_staging",), models.daily_channel_sales, None),
    "promotion_effectiveness": (("sales_staging",), models.promotion_effectiveness, None),
    "sales_summary": (("daily_channel_sales",), models.sales_summary, SUMMARY_LAYOUT),
    "promotion_impact": (("promotion_effectiveness",), models.promotion_impact, IMPACT_LAYOUT),
    "product_dimension": (("sales_staging",), models.product_dimension, None),
    "calendar_dimension": (("sales_staging",), models.calendar_dimension, None),
}
VIEWS = ("sales_staging", "daily_channel_sales", "promotion_effectiveness")
REPORT_SCHEMA = "table_name string, row_count bigint, published boolean"


@dataclass
class Load:
    path: str
    rows: int
    schema: str


def load_raw(spark: SparkSession, landing_dir: str, store: str, run: str) -> Load:
    """Load the feed CSV into a new raw-table version and publish it; fail on no rows."""
    raw = load_feed(spark, landing_dir)
    path = catalog.version_path(store, "raw_feed_load", run)
    rows = write_observed(raw, path, f"raw-{run}")
    if rows == 0:
        raise FeedNotFound(f"the feed file under {landing_dir} holds no rows")
    catalog.publish(spark, store, {"raw_feed_load": path}, run)
    return Load(path, rows, raw.schema.simpleString())


def enrich_stored(spark: SparkSession, raw_path: str, store: str, run: str) -> Load:
    """Enrich a stored raw version into a new processed-table version and publish it."""
    return enrich_table(spark, raw_path, store, run)[0]


def enrich_table(spark: SparkSession, input_path: str, store: str, run: str | None = None) -> tuple[Load, int]:
    """Enrich the raw table at `input_path` into a new, published processed-table version.

    Returns the load (folder, rows written, schema) and the rows read. Both counts are observed
    during the single write job, so the input is scanned once.
    """
    run = run or run_id()
    read_obs = Observation(f"enrich-read-{run}")
    raw = spark.read.parquet(input_path).observe(read_obs, F.count(F.lit(1)).alias("rows"))
    enriched = models.enrich_sales(raw)
    path = catalog.version_path(store, "sales_enrichment", run)
    rows = write_observed(enriched, path, f"enriched-{run}")
    catalog.publish(spark, store, {"sales_enrichment": path}, run)
    return Load(path, rows, enriched.schema.simpleString()), int(read_obs.get["rows"])


def _write_model(df: DataFrame, name: str, path: str, layout, run: str) -> int:
    if layout is None:
        return write_observed(df, path, f"{name}-{run}")
    obs = Observation(f"{name}-{run}")
    catalog.write_month_partitioned(df, path, observation=obs, **layout)
    return int(obs.get["rows"])


def _stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a stored version back with the columns and types of the frame it was written from."""
    return spark.read.parquet(path).select(*[F.col(c).cast(like.schema[c].dataType) for c in like.columns])


def _levels(graph) -> list[list[str]]:
    """Models grouped so that each group depends only on earlier groups."""
    done: set[str] = set()
    levels: list[list[str]] = []
    while len(done) < len(graph):
        ready = [n for n, (deps, _, _) in graph.items() if n not in done and all(d in done for d in deps)]
        levels.append(ready)
        done.update(ready)
    return levels


def build_models(spark: SparkSession, enriched_path: str, store: str, run: str) -> tuple[dict[str, str], dict[str, int], dict[str, DataFrame]]:
    """Write a version of every model built from a processed-table version.

    Staging is a view: it is not written but defined over the processed version, whose folder
    is what gets published under its name (`staged_view` reads it back). Every consumer reads
    only the columns it needs from the processed table, and the MD5 key is computed only by the
    key checks, which saves a full write of the staged rows. Its row count is observed while the
    daily channel aggregate reads it. The other models are written and read back from storage,
    which cuts their lineage; models whose inputs are ready are submitted as concurrent Spark
    jobs, so small aggregations share the executors instead of queueing.
    """
    paths: dict[str, str] = {"sales_staging": enriched_path}
    counts: dict[str, int] = {}
    frames: dict[str, DataFrame] = {"sales_staging": staged_view(spark, enriched_path)}
    staged_rows = Observation(f"sales_staging-{run}")

    def build(name: str) -> tuple[str, str, int, DataFrame]:
        deps, make, layout = MODEL_GRAPH[name]
        source = frames[deps[0]]
        if name == "daily_channel_sales":
            source = source.observe(staged_rows, F.count(F.lit(1)).alias("rows"))
        df = make(source)
        path = catalog.version_path(store, name, run)
        rows = _write_model(df, name, path, layout, run)
        return name, path, rows, _stored(spark, path, df)

    with ThreadPoolExecutor(max_workers=len(MODEL_GRAPH)) as pool:
        for level in _levels(MODEL_GRAPH)[1:]:
            for name, path, rows, frame in pool.map(build, level):
                paths[name], counts[name], frames[name] = path, rows, frame
    counts["sales_staging"] = int(staged_rows.get["rows"])
    return paths, counts, frames


def staged_view(spark: SparkSession, processed_path: str) -> DataFrame:
    """The staging view over a processed-table version (the folder published as sales_staging)."""
    return models.stage_sales(spark.read.parquet(processed_path))


def full_refresh(spark: SparkSession, landing_dir: str, store: str, checks: list[Check]) -> DataFrame:
    """Run the whole daily build and return (table_name, row_count, published) per output.

    Raw and processed tables are always replaced. The seven models are published together, and
    only when every declared check passes; otherwise the previous versions stay current. A check
    on a table that this build does not make is an error before anything is built.
    """
    unknown = sorted({c.model for c in checks} - {*MODEL_GRAPH, "sales_enrichment"})
    if unknown:
        raise ValueError(f"checks name tables that the refresh does not build: {', '.join(unknown)}")
    run = run_id()
    raw = load_raw(spark, landing_dir, store, run)
    enriched = enrich_stored(spark, raw.path, store, run)
    paths, counts, frames = build_models(spark, enriched.path, store, run)
    frames["sales_enrichment"] = spark.read.parquet(enriched.path)
    report = evaluate_checks(spark, frames, checks).collect()
    passed = all(r["status"] == "pass" for r in report)
    if passed:
        catalog.publish(spark, store, paths, run)
    rows = [("raw_feed_load", raw.rows, True), ("sales_enrichment", enriched.rows, True)]
    rows += [(name, counts[name], passed) for name in MODEL_GRAPH]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


NODE_SCHEMA = "node string, kind string, status string, failures bigint"


def mart_build(spark: SparkSession, staged: DataFrame, store: str, checks: list[Check]) -> DataFrame:
    """Build models in dependency order, check each right after it is built, skip what depends
    on a failed check, and return (node, kind, status, failures) per model and check.

    Staging and the intermediate models are published as temporary views; the four marts are
    stored and published as tables.
    """
    run = run_id()
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        by_model.setdefault(c.model, []).append(c)
    failed: set[str] = set()
    frames: dict[str, DataFrame] = {}
    published: dict[str, str] = {}
    nodes: list[tuple] = []
    for name, (deps, build, layout) in MODEL_GRAPH.items():
        upstream_failed = any(d in failed for d in deps)
        if upstream_failed:
            failed.add(name)
            nodes.append((name, "model", "skip", None))
            nodes += [(f"{c.model}.{c.column_name}.{c.check_type}", "check", "skip", None) for c in by_model.get(name, [])]
            continue
        df = staged if build is None else build(frames[deps[0]])
        if name in VIEWS:
            df.createOrReplaceTempView(name)
            frames[name] = spark.table(name)
        else:
            path = catalog.version_path(store, name, run)
            _write_model(df, name, path, layout, run)
            frames[name] = _stored(spark, path, df)
            published[name] = path
        nodes.append((name, "model", "success", None))
        own = by_model.get(name, [])
        if own:
            for r in evaluate_checks(spark, {name: frames[name]}, own).collect():
                nodes.append((f"{r['model']}.{r['column_name']}.{r['check_type']}", "check", r["status"], r["failures"]))
                if r["status"] == "fail":
                    failed.add(name)
    catalog.publish(spark, store, {n: p for n, p in published.items()}, run)
    return spark.createDataFrame(nodes, NODE_SCHEMA)


def checks_for_models(checks: list[Check], names: Mapping[str, object] = MODEL_GRAPH) -> list[Check]:
    return [c for c in checks if c.model in names]
