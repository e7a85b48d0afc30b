"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage gets what the one before it kept and decides on that alone. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm.decontamination import without_contaminated
from shelfline.llm.exact_duplicates import without_exact_duplicates
from shelfline.llm.near_duplicates import without_near_duplicates
from shelfline.llm.piece_tokens import tokenized
from shelfline.llm.tables import stored
from shelfline.llm.toxicity import without_toxic
from shelfline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_toxic(docs, read_table(spark, root, "labels"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_contaminated(docs, read_table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return tokenized(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("piece tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below `root`; each result is stored before the next stage."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
