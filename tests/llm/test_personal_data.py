"""Personal data against plain regular expressions. All addresses and numbers here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from shelfline.llm.personal_data import _trained, personal_data_report

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SCHEMA = "doc_id long, text string, kind string, spans int"
TEXTS = [
    None,
    "",
    "a@b.cd_e@f.gh and a@b@c.d, x..y@z, @q.r .@-.-",
    "1.2.3.4.5 256.1.1.1 000255.0.0.1 1.2.3 99999999999999999999.1.1.1 éé 10.0.0.1",
    "4111 1111 1111 1111 4111-1111-1111-1112 41111111111111111111 4111  1111 1111 1111 378282246310005",
    "+1 (017) 555-7713 +49.30.123456, +1 2, ++12345678 +1234567890123456 +7 (((((99999999",
    "日本 user@host.example.com 日本 +81 3-1234-5678",
    "0" * 10_000,
    "a" * 10_000 + "@",
    "1 " * 10_000,
    "+1" + " " * 10_000,
    "x@y.z " * 5_000,
    "x@y.z " * 5_000,
]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def strict(text):
    spans = []
    for kind, pattern in FORMATS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(p[-400:]) <= 255 for p in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if valid[kind]:
                spans.append(f"{kind}:{m.start()}:{m.end()}")
    return spans


def is_right(row, text):
    want = strict(text)
    listed = row.spans.split(",") if row.spans else []
    assert listed[: len(want)] == want, text[:80]
    assert len(listed) == len(want) + row.n_added
    assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
    assert [row[f"n_{k}"] for k in FORMATS] == [sum(s.startswith(k + ":") for s in want) for k in FORMATS]


def test_strict_spans_match_plain_patterns(spark):
    rng = random.Random(9)
    texts = TEXTS + ["".join(rng.choices("0123456789012345 .-+()@aé_", k=rng.randint(5, 400))) for _ in range(300)]
    got = {r.doc_id: r for r in personal_data_report(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        is_right(got[i], text)


def test_finds_loosely_written_numbers_and_leaves_others(spark):
    """Phone numbers without a country code are found after those with one; order numbers are not."""
    rng, words = random.Random(4), "the quick brown fox jumps over lazy dogs".split()
    number = lambda: f"({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"
    said = lambda x: f"{' '.join(rng.choices(words, k=6))} {x} {' '.join(rng.choices(words, k=6))}"
    docs = [said(f"+1 {number()}") for _ in range(600)] + [said(f"no {rng.randint(10**8, 10**9)}") for _ in range(600)]
    loose, orders = [said(number()) for _ in range(20)], [said(f"no {rng.randint(10**8, 10**9)}") for _ in range(20)]
    table = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(docs + loose + orders)], SCHEMA)
    got = {r.doc_id: r for r in personal_data_report(table).collect()}
    found = [got[len(docs) + i].n_added for i in range(40)]
    assert sum(found[:20]) >= 18 and sum(found[20:]) <= 1
    assert loose[0][slice(*map(int, got[len(docs)].spans.split(":")[1:]))].strip("( ") == re.search(r"\d.*\d", loose[0])[0]


def test_every_proposal_teaches_or_calibrates(spark):
    """Among many thousand proposals, kinds with a single one in a left-out document get their needed score too."""
    left_out = "pmod(xxhash64(id, 'held out'), 5) = 0"
    many = spark.range(60_000).withColumn("kind", F.lit("number"))
    single = spark.range(100_000, 101_000).where(left_out).orderBy("id").limit(30).withColumn("kind", F.concat(F.lit("k"), "id"))
    rows = many.unionByName(single).withColumn("label", F.when(F.col("kind") == "number", F.col("id") % 2).otherwise(1).cast("double"))
    rows = rows.select(F.col("id").alias("doc_id"), F.lit(0).alias("start"), "kind", "label", F.col("label").alias("x"), F.lit(1.0).alias("y"))
    _, needed = _trained(VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(rows))
    assert len(needed) == 31


def test_very_long_runs(spark):
    texts = ["0" * 2_000_000, "a" * 2_000_000 + "@", "1 " * 1_000_000, "+1" + " " * 2_000_000, "." * 2_000_000]
    got = personal_data_report(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert [r.base_sha256 for r in got] == [hashlib.sha256(b"").hexdigest()] * len(texts)


def test_empty_table(spark):
    assert personal_data_report(spark.createDataFrame([], SCHEMA)).count() == 0
