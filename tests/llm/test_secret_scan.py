"""Secret spans against plain regular expressions. All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from shelfline.llm.secret_scan import secret_report

SCHEMA = "doc_id long, text string, kind string, row int, match string"
PATTERNS = {
    "assign": re.compile(r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD])|(?:[pP][aA][sS][sS][wW][dD])|(?:[sS][eE][cC][rR][eE][tT])|(?:[tT][oO][kK][eE][nN])|(?:[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}


def expected(text):
    spans = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in pattern.finditer(text or ""):
            size = len(m[2]) if kind == "assign" else len(m[0])
            if size >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [s for *_, s in sorted(spans)]


def check(rows, got):
    by_id = {r.doc_id: r for r in got}
    for doc_id, text, *_ in rows:
        base, r = expected(text), by_id[doc_id]
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == base
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert r.n_assign + r.n_access + r.n_hex == len(base)


def test_shapes_and_random_tokens(spark):
    rng = random.Random(3)
    token = lambda n: "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(n))
    texts = [None, "", "secret: token = abcdefgh", "TOKEN=token=abcdefgh x", "😀 password = 'hunter22' é AKIA" + "B7" * 9, "AKIASHORT AKIA" + "Q" * 15]
    texts += ["a" * 30 + " " + "0f" * 12 + "g", "passwd: ab api_key='" + "0123456789abcdef" * 2 + "'", "ſecret=abcdefgh apiKey:x.y.z/1"]
    texts += ["verheitschungen" * 4 + " the/path/of/a/file/in/a/folder " + "-" * 40]
    texts += [f"über {token(44)} und {token(60)}" for _ in range(40)]
    rows = [(i, t, "k", 1, "m") for i, t in enumerate(texts)]
    got = secret_report(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(got) == len(rows)
    check(rows, got)
    found = {r.doc_id: r.n_random for r in got}
    assert found[9] == 0 and sum(found[i] for i in range(10, 50)) >= 70


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "secret=abcdef", "", 1, ""), (1, "secret=abcdef", "", 1, ""), (None, None, None, None, None)]
    assert sorted(r.n_assign for r in secret_report(spark.createDataFrame(rows, SCHEMA)).collect()) == [0, 1, 1]
    assert secret_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_table(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    check([(r.doc_id, r.text) for r in docs.collect()], secret_report(docs).collect())


def test_copies_change_no_spans(spark):
    """Forty copies of a table have the spans of one; the tokens are made up, half of them not quite random."""
    rng = random.Random(8)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    token = lambda i: "".join(rng.choice(symbols if i % 2 else symbols[i % 5 :: 2]) for _ in range(30 + i % 20))
    texts = [f"key {token(i)} end" for i in range(60)]
    once = secret_report(spark.createDataFrame([(i, t, "", 0, "") for i, t in enumerate(texts)], SCHEMA)).collect()
    often = secret_report(spark.createDataFrame([(i, t, "", 0, "") for i, t in enumerate(texts)] * 40, SCHEMA)).collect()
    want = {r.doc_id: r.spans for r in once}
    assert len(often) == 40 * len(once) and all(r.spans == want[r.doc_id] for r in often)
    assert sum(r.n_random for r in once) > 20
