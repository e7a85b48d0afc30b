"""Shared steps of the corpus operators: stored intermediate tables and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.sources import workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared work folder and read back from there."""
    return workspace.stored(df, "corpus", name)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def row_key(*names: str) -> Column:
    """One 64-bit key of the named columns: rows that agree in all of them share it."""
    return F.xxhash64(*[F.col(n) for n in names])


def keyed(docs: DataFrame) -> DataFrame:
    """`doc_id` and `text` only, with the key of both in place of the id.

    Decisions made on this table hold for one row even where documents share an id or lack one.
    """
    return docs.select(row_key("doc_id", "text").alias("doc_id"), "text")


def rows_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, whose key is in `chosen.doc_id`."""
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    own = docs.select(row_key("doc_id", "text").alias("key"), columns)
    return own.join(chosen.select(F.col("doc_id").alias("key")), "key", "left_semi").select("row.*")
