"""Exact duplicates against the reference SQL and on odd rows."""

from __future__ import annotations

import hashlib

import duckdb

from shelfline.llm.exact_duplicates import REFERENCE_SQL, exact_duplicates, without_exact_duplicates

SCHEMA = "doc_id long, text string, size int, digest string, row int"


def test_equals_reference_sql(spark, small_root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{small_root}/documents.parquet')")
    expected = con.execute(REFERENCE_SQL).fetchall()
    got = exact_duplicates(spark.read.parquet(f"{small_root}/documents.parquet")).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_odd_rows(spark):
    head = "x" * 300
    rows = [(1, "Ab É", 1, "d", 0), (2, "aB É", 1, "d", 0), (3, "ab é", 1, None, 0), (4, None, None, "", 1), (5, "", 1, "", 1)]
    rows += [(6, head + "a", 1, "", 1), (7, head + "b", 1, "", 1), (8, head + "B", 1, "", 1), (8, head + "B", 1, "", 1), (None, "ab É", 0, "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {(r.doc_id, r.keep_id, r.group_size) for r in exact_duplicates(docs).collect()}
    assert got == {(1, 2, 3), (2, 2, 3), (None, 2, 3), (3, 3, 1), (4, 5, 2), (5, 5, 2), (6, 6, 1), (7, 8, 3), (8, 8, 3)}
    kept = without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6, 8]
    digest = exact_duplicates(docs).where("doc_id = 1").first().text_sha256
    assert digest == hashlib.sha256("ab É".encode()).hexdigest()


def test_empty_table(spark):
    assert without_exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
