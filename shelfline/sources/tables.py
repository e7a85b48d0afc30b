"""Reading the input tables of a warehouse root.

A root is a folder (or object-store prefix) holding one Parquet table per name, such as
`<root>/sales_feed.parquet`. Columns are selected by the callers, so Catalyst prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a whole table of the root by name."""
    return spark.read.parquet(table_path(root, name))


def sales_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sales_feed")


def feed_drops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_drops")


def check_specs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "check_specs")


def content_key(spark: SparkSession, root: str, *names: str) -> str:
    """A key of the tables' files (names, sizes and times of change): equal only while no file changes.

    Lists the files and reads none of them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(root, name) for name in names])
    each = F.struct("path", "length", "modificationTime")
    total = files.agg(F.count("*").alias("n"), F.sum(F.xxhash64(each).cast("decimal(38,0)")).alias("x"), F.sum(F.hash(each)).alias("y"))
    return total.select(F.md5(F.concat_ws(":", "n", "x", "y"))).first()[0]
