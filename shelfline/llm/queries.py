"""Corpus jobs over a folder of tables, one function of (spark, root) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm.decontamination import benchmark_overlap
from shelfline.llm.exact_duplicates import exact_duplicates
from shelfline.llm.license_scan import license_notices
from shelfline.llm.near_duplicates import near_duplicates
from shelfline.llm.personal_data import personal_data_report
from shelfline.llm.piece_tokens import tokenized
from shelfline.llm.ranked_search import ranked_documents
from shelfline.llm.repeated_passages import without_repeats
from shelfline.llm.secret_scan import secret_report
from shelfline.llm.token_alignment import alignment_report
from shelfline.llm.toxicity import toxicity_report
from shelfline.llm.warc_archive import page_report, write_archive
from shelfline.sources.tables import read_table
from shelfline.sources.workspace import run_id, work_root


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of each document and the text they decode to."""
    return tokenized(read_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials left in documents, by place."""
    return secret_report(read_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the rest."""
    return without_repeats(read_table(spark, root, "documents")).drop("kept_text")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document."""
    return toxicity_report(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Web pages written to a new WARC archive in the shared work folder and read back from it."""
    path = f"{work_root(spark, 'warc')}/{run_id()}"
    write_archive(read_table(spark, root, "pages"), path)
    return page_report(spark, path)


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates each document is in."""
    return near_duplicates(read_table(spark, root, "documents"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(read_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stems from benchmark items."""
    return benchmark_overlap(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in each document."""
    return license_notices(read_table(spark, root, "documents"))


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The documents closest to each benchmark item by the words they share."""
    return ranked_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def token_links(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document."""
    return alignment_report(read_table(spark, root, "documents"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Addresses and numbers of persons in documents, by place."""
    return personal_data_report(read_table(spark, root, "documents"))
