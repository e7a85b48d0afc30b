"""Repeated passages against a brute-force count of every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from shelfline.llm.repeated_passages import without_repeats

SCHEMA = "doc_id long, text string, key string, n_words int"


def brute(rows, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, *_ in rows]
    count = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (doc_id, *_), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - window + 1):
            if count[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc_id, len(w), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def made_rows(seed: int):
    """Made-up texts of few different words, so that windows repeat within and across them."""
    rng = random.Random(seed)
    passages = [[rng.choice("abcdefgh") for _ in range(rng.randint(5, 60))] for _ in range(6)]
    rows = [(1, None, "x", 1), (2, "", None, None), (3, " \t\n", "x", 1), (4, " é  b", "", 0)]
    for i in range(5, 60):
        words = [w for _ in range(rng.randint(0, 5)) for w in rng.choice([*passages, [f"w{rng.random()}"], ["a"] * 40])]
        rows.append((i, rng.choice([" ", "\n", " \x0b "]).join(words), "k", i))
    return [*rows, rows[10], rows[10], (None, rows[11][1], None, None)]


@pytest.mark.parametrize(("window", "common_from"), [(35, 2000), (12, 2000), (12, 3), (4, 2)])
def test_equals_brute_force(spark, window, common_from):
    rows = made_rows(window)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted((tuple(r) for r in without_repeats(docs, window, common_from).collect()), key=str)
    assert got == brute(rows, window)


def test_whole_table_equals_brute_force(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in without_repeats(docs).collect()), key=str) == brute(rows, 35)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
