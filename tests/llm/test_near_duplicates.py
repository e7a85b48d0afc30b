"""Near duplicates against all pairs compared directly, and the whole pipeline on odd rows."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from shelfline.llm import near_duplicates as near_duplicates_module
from shelfline.llm.components import connected_components
from shelfline.llm.near_duplicates import inverse_frequencies, near_duplicates, without_near_duplicates

SCHEMA = "doc_id long, text string, node string, band int, class int"


def shingles(text):
    words = text.lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_classes(rows, similarity):
    sets, parent = {i: shingles(t or "") for i, t, *_ in rows}, {i: i for i, *_ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and len(a & b) / len(a | b) >= similarity:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return {i: root(i) for i in sets}


def made_rows():
    """Made-up texts: unrelated ones, and families whose members differ in a word or two."""
    rng = random.Random(11)
    word = lambda: f"w{rng.randint(0, 5000)}"
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one TWO"), (5, "a b c"), (6, "word " * 30_000)]
    for _ in range(25):
        base = [word() for _ in range(rng.randint(150, 300))]
        for copy in range(rng.choice([1, 2, 12])):
            edited = list(base)
            for place in rng.sample(range(len(base)), min(copy, 2)):
                edited[place] = word()
            rows.append((len(rows), " ".join(edited)))
    return [(*r, "n", 1, 2) for r in rows]


def test_equals_all_pairs(spark):
    rows = made_rows()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    expected = brute_classes(rows, 0.8)
    assert {r.doc_id: r.class_id for r in got} == expected
    sizes = Counter(expected.values())
    assert all(r.class_size == sizes[r.class_id] for r in got)


def family(rng, members, words=200, changes=5):
    """Texts that differ from a common one in places of their own: any two of them are just under 0.8 alike."""
    base = [f"w{rng.randint(0, 5000)}" for _ in range(words)]
    for _ in range(members):
        text = list(base)
        for place in range(rng.randint(0, 19), words, words // changes):
            text[place] = f"x{rng.randint(0, 10**9)}"
        yield " ".join(text)


def test_pairs_grow_with_a_family_and_not_with_its_square(spark, monkeypatch):
    compared = []
    similarity = near_duplicates_module._pairs_by_shared_differences
    monkeypatch.setattr(near_duplicates_module, "_pairs_by_shared_differences", lambda *a: compared.append(similarity(*a)) or compared[-1])
    for members in (200, 400):
        rows = [(i, t, "", 0, 0) for i, t in enumerate(family(random.Random(6), members))]
        got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
        want = brute_classes(rows, 0.8)
        assert sum(got[i] == want[i] for i in want) >= 0.9 * members
    assert all(pairs.distinct().count() <= 20 * members for pairs, members in zip(compared, (200, 400)))


def test_texts_alike_only_in_common_passages_stay_apart(spark):
    """Of 100 words, 92 are the same in both pairs: many other texts have those of the first, no other text those of the second."""
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randint(0, 10**9)}" for _ in range(n)]
    common, rare = words(92), words(92)
    texts = [" ".join(shared + words(8)) for shared in (common, common, rare, rare)]
    texts += [" ".join(common + words(500)) for _ in range(150)] + [" ".join(words(100)) for _ in range(150)]
    assert all(len(a & b) >= 0.8 * len(a | b) for a, b in (map(shingles, texts[:2]), map(shingles, texts[2:4])))
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame([(i, t, "", 0, 0) for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert got[0] != got[1] and got[2] == got[3]


def test_copies_change_no_frequency(spark):
    rows = [(i, " ".join([f"w{i}-{k}" for k in range(60)] + [f"p{i % 7}-{k}" for k in range(8)])) for i in range(60)]
    once, often = (inverse_frequencies(spark.createDataFrame(r, "doc_id long, text string")) for r in (rows, rows + [rows[3]] * 50))
    assert len(set(once.tolist())) > 2 and abs(once - often).max() < 1e-6


def test_recall_on_a_whole_table(spark, small_root):
    """At least nine in ten pairs that are 0.8 alike without any weights are in one class."""
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    sets = {r.doc_id: shingles(r.text or "") for r in docs.collect()}
    got = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    alike = [(i, j) for i, a in sets.items() for j, b in sets.items() if i < j and a and b and len(a & b) >= 0.8 * len(a | b)]
    assert len(alike) > 10 and sum(got[i] == got[j] for i, j in alike) >= 0.9 * len(alike)


def test_one_of_each_class_stays(spark):
    rows = made_rows()
    docs = spark.createDataFrame([*rows, (None, "none", "", 1, 1)], SCHEMA)
    kept = without_near_duplicates(docs)
    classes = brute_classes(rows, 0.8)
    assert kept.columns == docs.columns
    assert sorted(classes[r.doc_id] for r in kept.where("doc_id is not null").collect() if r.doc_id > 2) == sorted({c for i, c in classes.items() if i > 2})


def test_components(spark):
    rng = random.Random(2)
    chain = [(i, i + 1) for i in range(40)]
    links = [*chain, *((rng.randint(100, 160), rng.randint(100, 160)) for _ in range(40)), (200, 200)]
    parent = {x: x for pair in links for x in pair}
    for _ in range(60):
        for a, b in links:
            parent[a] = parent[b] = min(parent[a], parent[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {x: p for x, p in parent.items() if any(x in pair and pair[0] != pair[1] for pair in links)}
    assert {r.node: r.component for r in got} == expected and len(got) == len(expected)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pipeline(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    odd = docs.limit(1).selectExpr("cast(null as long) doc_id", "cast(null as string) text", "lang", "source", "n_chars")
    rows = docs.unionByName(docs.limit(20)).unionByName(odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, rows, small_root)
        assert kept.columns == docs.columns and 0 < kept.count() <= rows.count(), name
    tokens = corpus_pipeline.run(spark, small_root)
    assert 0 < tokens.count() < docs.count()
    assert tokens.join(docs.withColumnRenamed("text", "own"), "doc_id").where("text <=> own").count() == tokens.count()
