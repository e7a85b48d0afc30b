"""Exact duplicates by progressive refinement: length, then a hash of the head, then the full hash.

Only texts that agree in length go on to the comparison of heads, and only those that agree in both
to the grouping by full digest. All grouping works on one small row per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.tables import stored, text_or_empty
from shelfline.llm.text_columns import ascii_lower

HEAD_CHARS = 256

#: The same result for documents with different ids, as one statement.
REFERENCE_SQL = """
WITH folded AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       text_sha256
FROM folded
WINDOW same AS (PARTITION BY text_sha256)
"""


def _digest():
    return F.sha2(ascii_lower(text_or_empty()), 256)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A to Z; null counts as empty. The row with
    the largest doc_id stays (a null doc_id is the smallest); of repeated rows with that doc_id,
    one stays. `text_sha256` is the digest of the lower-cased text, given for every row.
    """
    text = text_or_empty()
    rows = stored(
        docs.select(
            "doc_id",
            F.octet_length(text).alias("size"),
            F.xxhash64(ascii_lower(F.substring(text, 1, HEAD_CHARS))).alias("head"),
            _digest().alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    same_size = rows.groupBy("size").agg(F.count("*").alias("n")).where("n > 1").select("size")
    same_head = rows.join(same_size, "size", "left_semi").groupBy("size", "head").agg(F.count("*").alias("n")).where("n > 1").select("size", "head")
    groups = (
        rows.join(same_head, ["size", "head"], "left_semi")
        .groupBy("text_sha256")
        .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("n"))
        .where("n > 1")
    )
    alone = F.col("n").isNull()
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep.row"))).alias("kept"),
        "text_sha256",
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; one row where a document is repeated.

    Whole rows are shuffled once: the choice among repeated rows uses the join's partitioning.
    """
    key = F.concat_ws(":", F.col("doc_id").cast("string"), F.col("digest"))
    kept = exact_duplicates(docs).where("kept").select("doc_id", F.col("text_sha256").alias("digest")).select(key.alias("key"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, "doc_id", _digest().alias("digest")).select("row", key.alias("key")).join(kept, "key", "left_semi")
    place = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.withColumn("place", place).where("place = 1").select("row.*")
