"""Benchmark overlap against a brute-force search of every window."""

from __future__ import annotations

import hashlib
import random
import re

from shelfline.llm.decontamination import benchmark_overlap

DOCS = "doc_id long, text string, key string, term int, place int"
ITEMS = "item_id long, text string, size int"


def split(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(docs, items, window=13):
    out = []
    for doc_id, text, *_ in docs:
        words, hit, found = split(text), set(), set()
        for item_id, item, *_ in items:
            own = split(item)
            n = min(window, len(own))
            windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= {str(item_id)} - {"None"}
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)))
    return sorted(out, key=str)


def checked(spark, docs, items):
    got = benchmark_overlap(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == brute(docs, items)
    return got


def test_equals_brute_force(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "the", "É", "x9", f"r{rng.randint(0, 40)}"])
    items = [(i, " ".join(word() for _ in range(rng.choice([3, 12, 13, 14, 30]))), 1) for i in range(12)]
    items += [(20, None, 1), (21, "", 1), (22, "...", 1), (23, "Solo", None), (None, items[3][1], 1), items[2], (24, "a a a a a a a a a a a a a a a a", 1)]
    docs = [(1, None, "k", 1, 1), (2, "", None, 1, 1), (3, "solo. SOLO", "", 1, 1), (4, "a " * 50, "", 1, 1)]
    for i in range(5, 40):
        parts = [rng.choice([items[rng.randint(0, 11)][1].upper(), " ".join(word() for _ in range(20))]) for _ in range(3)]
        docs.append((i, ", ".join(parts), "k", 1, 1))
    checked(spark, [*docs, docs[7], docs[7], (None, docs[8][1], "", 1, 1)], items)


def test_near_match(spark):
    item = " ".join(f"w{i}" for i in range(20))
    shifted = " ".join([*(f"w{i}" for i in range(10)), "new", *(f"w{i}" for i in range(10, 20))])
    got = checked(spark, [(1, shifted, "", 1, 1), (2, "w1 other words", "", 1, 1)], [(1, item, 1)])
    assert {r.doc_id: r.n_near_items for r in got} == {1: 1, 2: 0}


def test_near_match_lacks_any_fifth_of_the_words(spark):
    rng = random.Random(3)
    items = [(i, " ".join(f"i{i}w{j}" for j in range(n)), 1) for i, n in enumerate([1, 4, 5, 12, 15, 31])]
    docs, want = [(0, " ".join(text for _, text, _ in items), "", 1, 1)], {0: len(items)}
    for item_id, text, _ in items:
        own = text.split()
        for lacking in range(min(len(own), len(own) // 5 + 2)):
            for _ in range(4):
                gone = set(rng.sample(range(len(own)), lacking))
                doc_id = len(docs)
                docs.append((doc_id, " ".join(["so", *("other" if i in gone else w for i, w in enumerate(own))]), "", 1, 1))
                want[doc_id] = int(5 * (len(own) - lacking) >= 4 * len(own))
    unseen = " ".join([*(f"i9w{j}" for j in range(11)), "nowhere"])
    docs.append((len(docs), unseen.replace("nowhere", "other"), "", 1, 1))
    want[len(docs) - 1] = 1
    two_added = " ".join([*(f"i5w{j}" for j in range(10)), "new", *(f"i5w{j}" for j in range(10, 20)), "new", *(f"i5w{j}" for j in range(20, 31))])
    docs.append((len(docs), two_added, "", 1, 1))
    want[len(docs) - 1] = 1
    got = checked(spark, docs, [*items, (9, unseen, 1)])
    assert {r.doc_id: r.n_near_items for r in got} == want


def test_empty_tables(spark):
    checked(spark, [], [(1, "a b", 1)])
    checked(spark, [(1, "a b", "", 1, 1)], [])


def test_whole_table(spark, small_root):
    docs, items = (spark.read.parquet(f"{small_root}/{t}.parquet") for t in ("documents", "benchmark"))
    got = sorted((tuple(r)[:6] for r in benchmark_overlap(docs, items).collect()), key=str)
    assert got == brute([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
