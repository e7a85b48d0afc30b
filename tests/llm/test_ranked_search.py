"""Ranked search against scores added up term by term, for every item and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from shelfline.llm import ranked_search
from shelfline.llm.ranked_search import TILE_WEIGHT, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, limit=20):
    held = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs]
    n_docs, total = sum(n > 0 for *_, n in held), sum(n for *_, n in held)
    df = Counter(t for _, own, _ in held for t in own)
    rows = []
    for item, text in items:
        found = []
        for doc, own, n in held:
            m = 75 + 25 * n * n_docs // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m)) for t in terms(text) if own[t]
            )
            if score > 0:
                found.append((-score, doc is None, doc or 0, doc))
        rows += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(found)[:limit], 1)]
    return sorted(rows, key=str)


def corpus():
    rng = random.Random(3)
    words = [f"word{i}" for i in range(60)] + ["Ärger", "ärger", "ÄRGER", "x1", "日本", "a-b", " gap"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300])))) for i in range(400)]
    docs += [(500 + i, "word1 word2 word3") for i in range(60)] + [(600, None), (601, ""), (602, "--"), (None, "word1 word2 word3"), (500, "word1 word2 word3")]
    docs += [(603, "word7 " * 200_000)]
    items = [(i, " ".join(rng.choices(words, k=30))) for i in range(25)] + [(30, "WORD1, word2; word3!"), (31, None), (32, ""), (33, "absent"), (34, "word5 " * 5_000)]
    return docs, items


def test_ranks_match_scores_added_term_by_term(spark, monkeypatch):
    docs, items = corpus()
    frame = spark.createDataFrame([(*d, "x", 0) for d in docs], "doc_id long, text string, terms string, rank int").repartition(5)
    asked = spark.createDataFrame(items + items[:2], "item_id int, text string")
    want = expected(docs, items)
    assert sorted(map(tuple, ranked_documents(frame, asked).collect()), key=str) == want
    # Several query blocks and small tiles give the same.
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 300)
    monkeypatch.setattr(ranked_search, "TILE_TERMS", 7)
    assert sorted(map(tuple, ranked_documents(frame, asked).collect()), key=str) == want


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([("a", "one word")], "item_id string, text string")
    assert ranked_documents(docs, items).count() == 0
    assert ranked_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_tiles_stay_exact_for_very_frequent_query_terms():
    """A query that repeats its terms millions of times still adds up from tiles below the limit."""
    queries = ranked_search.Queries([0, 1], np.arange(3, dtype=np.uint64), np.array([0, 0, 1]), np.array([0, 2, 1]), np.array([10**6, 3 * 10**6, 5]))
    weight = np.array([9_000, 40_000, 7_000], np.int64)
    total = np.zeros((3, 2), np.int64)
    for first, tile in ranked_search._tiles(queries, weight):
        assert (tile.sum(0) < TILE_WEIGHT).all()
        total[first : first + len(tile)] += tile.astype(np.int64)
    assert total.tolist() == [[9 * 10**9, 0], [0, 200_000], [21 * 10**9, 0]]
