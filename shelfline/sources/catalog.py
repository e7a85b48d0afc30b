"""Stored tables that are replaced in full, without ever exposing a half-written table.

A Parquet overwrite deletes the old files before the new ones are complete, so a failure part
way leaves an empty or partial table. Instead every build writes a new version folder, and a
table only changes when a row naming that folder is appended to the root's publish log
(`<root>/_catalog`). One append is one Spark job commit, so several tables can be published
together or not at all. Readers resolve a name to the folder of its latest log row.

Old version folders are left in place for the storage's retention policy to expire; a job only
removes what it wrote itself in the same run.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LOG_NAME = "_catalog"


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/{LOG_NAME}"


def version_path(root: str, name: str, run: str) -> str:
    return f"{root.rstrip('/')}/{name}/v_{run}"


def write_month_partitioned(
    df: DataFrame,
    path: str,
    date_col: str,
    cluster_cols: Iterable[str] = (),
    partition_col: str = "part_month",
    only_written_months: bool = False,
    observation: Observation | None = None,
) -> str:
    """Store a fact by calendar month of `date_col`, rows sorted within each month.

    A date filter alone prunes no folder, so the month is materialised as a partition column
    (`partition_col`; when it equals `date_col`, that column already holds month starts). Range
    partitioning on (month, cluster columns) spreads a large month over several tasks while each
    written file stays sorted, so row-group statistics on the cluster columns can skip data.

    By default the whole folder is replaced. With `only_written_months`, only the month folders
    present in `df` are replaced and every other month is left untouched. An `observation`, if
    given, receives the number of rows written as `rows`.
    """
    cluster = list(cluster_cols)
    if partition_col != date_col:
        df = df.withColumn(partition_col, F.trunc(F.col(date_col), "month"))
    laid_out = df.repartitionByRange(partition_col, *cluster).sortWithinPartitions(partition_col, *cluster)
    if observation is not None:
        # Observed above the exchange: the range sampler's extra pass must not be counted.
        laid_out = laid_out.observe(observation, F.count(F.lit(1)).alias("rows"))
    (
        laid_out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if only_written_months else "static")
        .partitionBy(partition_col)
        .parquet(path)
    )
    return path


def publish(spark: SparkSession, root: str, versions: Mapping[str, str], run: str) -> None:
    """Make the given version folders current together: one file of the log names them all."""
    if not versions:
        return
    rows = [(name, path, run) for name, path in versions.items()]
    (
        spark.createDataFrame(rows, "table_name string, path string, run_id string")
        .withColumn("published_at", F.current_timestamp())
        .coalesce(1)
        .write.mode("append")
        .parquet(_log_path(root))
    )


def current_paths(spark: SparkSession, root: str, names: list[str] | None = None) -> dict[str, str]:
    """Name -> folder of the published tables of the root (all of them, or only `names`).

    The log holds one row per table and publish.
    """
    try:
        log = spark.read.parquet(_log_path(root))
    except AnalysisException as error:
        # Nothing has been published yet.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return {}
    if names is not None:
        log = log.where(F.col("table_name").isin(list(names)))
    latest = log.groupBy("table_name").agg(
        F.max_by("path", F.struct("published_at", "run_id")).alias("path")
    )
    return {r["table_name"]: r["path"] for r in latest.collect()}


def current_path(spark: SparkSession, root: str, name: str) -> str | None:
    return current_paths(spark, root, [name]).get(name)


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = current_path(spark, root, name)
    if path is None:
        raise LookupError(f"no published version of {name} under {root}")
    return spark.read.parquet(path)
