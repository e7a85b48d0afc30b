"""Toxicity scores on held-out rows, and their indifference to the group a text names."""

from __future__ import annotations

import random
import zlib

from shelfline.llm import toxicity
from shelfline.llm.toxicity import toxicity_report, toxicity_scores

DOCS = "doc_id long, text string, score double, label int, row string"
LABELS = "doc_id long, quality int, toxic int"


def made_rows(n=1200):
    """Made-up sentences; insults are invented words, and insulted texts name one group more often."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(n):
        toxic = int(rng.random() < 0.3)
        words = [f"word{rng.randint(0, 300)}" for _ in range(rng.randint(5, 60))]
        words += [f"blarg{rng.choice(['a', 'o', 'ix'])}"] * toxic
        words += ["muslims"] * (rng.random() < (0.9 if toxic else 0.05))
        rng.shuffle(words)
        rows.append((i, " ".join(words), 0.1, 1, "r"))
        labels.append((i, 1, toxic))
    return rows, labels


def test_held_out_accuracy_and_neutral_mentions(spark):
    rows, labels = made_rows()
    neutral = [(9000 + i, f"word{i} muslims word{i + 1} word{i + 2}", None, None, None) for i in range(50)]
    docs = spark.createDataFrame([*rows, *neutral, (9999, None, 1.0, 1, ""), (None, "", 1.0, 1, "")], DOCS)
    got = toxicity_report(docs, spark.createDataFrame([*labels, (3, None, None), (4, 1, 7)], LABELS)).collect()
    truth = {i: toxic for i, _, toxic in labels}
    out = [r for r in got if r.held_out and r.doc_id in truth]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got if r.doc_id is not None)
    assert sum(r.predicted == truth[r.doc_id] for r in out) / len(out) > 0.97
    assert not any(r.predicted for r in got if r.doc_id is None or r.doc_id >= 9000)


def test_swapped_twins_make_scores_indifferent_to_the_group(spark, monkeypatch):
    """Without the penalty, naming the often-insulted group raises a neutral text's score by itself."""
    rows, labels = made_rows()
    pairs = [(9000 + 2 * i + k, f"word{i} {group} word{i + 1} word{i + 2}", None, None, None) for i in range(30) for k, group in enumerate(("muslims", "jews"))]
    docs, known = spark.createDataFrame([*rows, *pairs], DOCS), spark.createDataFrame([*labels], LABELS)
    gaps = {}
    for penalty in (toxicity.TWIN_PENALTY, 0.0):
        monkeypatch.setattr(toxicity, "TWIN_PENALTY", penalty)
        scores = {r.doc_id: r.score for r in toxicity_report(docs, known).where("doc_id >= 9000").collect()}
        gaps[penalty] = sum(abs(scores[9000 + 2 * i] - scores[9001 + 2 * i]) for i in range(30)) / 30
    assert gaps[10.0] < gaps[0.0] / 2


def test_no_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", 0.5, 1, "x")], DOCS)
    none = spark.createDataFrame([], LABELS)
    assert toxicity_scores(docs, none).first().score < 0.01
    assert toxicity_report(docs.limit(0), none).count() == 0


def test_real_rows(spark, small_root):
    docs, labels = (spark.read.parquet(f"{small_root}/{t}.parquet") for t in ("documents", "labels"))
    rated = toxicity_report(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.toxic for r in rated) >= 0.9 * len(rated)


def test_repeated_ids_do_not_enlarge_the_sample(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(toxicity, "fit", samples.append)
    docs = spark.createDataFrame([(i, f"text {i} {k}") for i in range(40) for k in range(25)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    toxicity.train(docs, labels)
    assert samples[0].num_rows == labels.where(~toxicity.held_out()).count()
