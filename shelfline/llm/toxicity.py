"""Toxicity scores from a linear classifier that is indifferent to which group a text mentions.

The classifier is a logistic regression over words and word beginnings. For each labelled text that
names a group, a twin is made with every such term swapped for another of its kind, and training
penalises the squared difference between the two scores. A group's name then carries no evidence
of its own, so neutral mentions of often-insulted groups are not flagged.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import text_or_empty

#: Labelled texts of each class that training uses at most, chosen by a hash of their id.
SAMPLE_PER_CLASS = 6_000
BUCKETS = 1 << 20
STEM = 5
TWIN_PENALTY = 10.0

#: Terms that name groups of people; terms of one line stand in for each other.
IDENTITY_TERMS = """
women men girls boys woman man
christians muslims jews hindus buddhists atheists
christian muslim jewish hindu buddhist atheist
black white asian latino arab indigenous
gay straight lesbian bisexual transgender queer
immigrants refugees foreigners natives citizens
deaf blind disabled autistic elderly young
frauen männer mädchen jungen
christen muslime juden hindus buddhisten atheisten
ausländer flüchtlinge einwanderer einheimische
mujeres hombres niñas niños
cristianos musulmanes judíos hindúes budistas ateos
inmigrantes refugiados extranjeros nativos
femmes hommes filles garçons
chrétiens musulmans juifs hindous bouddhistes athées
immigrés réfugiés étrangers autochtones
"""
_GROUPS = [line.split() for line in IDENTITY_TERMS.strip().splitlines()]
_SWAP = {term: group[(i + 1) % len(group)] for group in _GROUPS for i, term in enumerate(group)}
_WORD = re.compile(r"\w+")


def held_out() -> Column:
    """Documents whose labels never take part in training: one in five, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def _buckets(word: str) -> tuple[int, int]:
    data = word.encode()
    return zlib.crc32(data) % BUCKETS, zlib.crc32(b"^" + word[:STEM].encode()) % BUCKETS


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each labelled text: label, buckets of its words, and of the words its twin has instead."""
    for batch in batches:
        labels, own, out, into = batch.column(0), [], [], []
        for text in batch.column(1).to_pylist():
            words = set(_WORD.findall(text.lower()))
            twin = {_SWAP.get(w, w) for w in words}
            own.append([b for w in words for b in _buckets(w)])
            out.append([b for w in words - twin for b in _buckets(w)])
            into.append([b for w in twin - words for b in _buckets(w)])
        kind = pa.list_(pa.int32())
        yield pa.record_batch([labels, pa.array(own, kind), pa.array(out, kind), pa.array(into, kind)], ["label", "own", "lost", "gained"])


def _sparse(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lengths = column.combine_chunks().value_lengths().to_numpy()
    return np.repeat(np.arange(len(lengths)), lengths), column.combine_chunks().flatten().to_numpy()


def fit(sample: pa.Table, steps: int = 300, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights by bucket and the intercept.

    Buckets are scaled by their log-odds between the classes first, which lets rare but telling
    words count, and trained by gradient steps with momentum, as long as the loss's steepest
    direction allows.
    """
    labels = sample["label"].to_numpy().astype(float)
    size = len(labels)
    if not size or labels.min() == labels.max():
        return np.zeros(BUCKETS, np.float32), 20.0 if size and labels[0] else -20.0
    row, bucket = _sparse(sample["own"])
    counts = [np.bincount(bucket[labels[row] == k], minlength=BUCKETS) for k in (0, 1)]
    shares = [(c + 0.5) / ((labels == k).sum() + 1) for k, c in enumerate(counts)]
    scale = np.where(counts[0] + counts[1] > 1, np.log(shares[1] / shares[0]), 0.0)
    used = np.abs(scale[bucket]) > 0.5
    row, bucket = row[used], bucket[used]
    names, column = np.unique(bucket, return_inverse=True)
    value = scale[bucket]
    gone, added = _sparse(sample["lost"]), _sparse(sample["gained"])
    twin_row = np.concatenate([gone[0], added[0]])
    twin_bucket = np.concatenate([gone[1], added[1]])
    place = np.minimum(np.searchsorted(names, twin_bucket), max(len(names) - 1, 0))
    known = names[place] == twin_bucket if len(names) else np.zeros(0, bool)
    sign = np.concatenate([np.ones(len(gone[0])), -np.ones(len(added[0]))])[known]
    twin_row, twin_column, twin_value = twin_row[known], place[known], sign * scale[twin_bucket[known]]

    weights, bias, speed, bias_speed = np.zeros(len(names)), 0.0, np.zeros(len(names)), 0.0
    balance = np.where(labels == 1, size / (2 * labels.sum()), size / (2 * (size - labels.sum())))

    def curvature(direction: np.ndarray) -> np.ndarray:
        """An upper bound of the loss's second derivative, applied to a direction."""
        along = balance / 4 * np.bincount(row, value * direction[column], size)
        bent = np.bincount(column, value * along[row], len(names)) / size + decay * direction
        if len(twin_row):
            along = np.bincount(twin_row, twin_value * direction[twin_column], size)
            bent += TWIN_PENALTY * np.bincount(twin_column, twin_value * along[twin_row], len(names)) / size
        return bent

    direction, steepest = np.ones(len(names)), 1.0
    for _ in range(20):
        direction = curvature(direction)
        steepest = max(float(np.linalg.norm(direction)), 1e-9)
        direction /= steepest
    step = 1.5 / steepest
    for _ in range(steps):
        scores = np.bincount(row, value * weights[column], size) + bias
        error = balance * (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels)
        slope = np.bincount(column, value * error[row], len(names)) / size + decay * weights
        if len(twin_row):
            apart = np.bincount(twin_row, twin_value * weights[twin_column], size)
            slope += TWIN_PENALTY * np.bincount(twin_column, twin_value * apart[twin_row], len(names)) / size
        speed, bias_speed = 0.9 * speed - step * slope, 0.9 * bias_speed - 0.1 * error.mean()
        weights, bias = weights + speed, bias + bias_speed
    dense = np.zeros(BUCKETS, np.float32)
    dense[names] = weights * scale[names]
    return dense, float(bias)


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on a sample of at most 2 * SAMPLE_PER_CLASS labelled documents that are not held out.

    Where documents share an id, the text with the least hash stands for it.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    chosen = [known.where(f"label = {k}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS) for k in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]))
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(chosen, "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.min_by("text", F.xxhash64("text")).alias("text")).select("label", "text")
    return fit(texts.mapInArrow(_features, "label int, own array<int>, lost array<int>, gained array<int>").toArrow())


def _scorer(weights: np.ndarray, bias: float) -> Callable[[pa.Array], pa.Array]:
    """Scores texts; a task remembers the weights of the words it has seen."""
    known: dict[str, float] = {}

    def total(text: str) -> float:
        added = bias
        for word in set(_WORD.findall(text.lower())):
            weight = known.get(word)
            if weight is None:
                if len(known) > 200_000:
                    known.clear()
                weight = known[word] = float(weights[list(_buckets(word))].sum())
            added += weight
        return added

    def scores(texts: pa.Array) -> pa.Array:
        # One text at a time is turned into a Python string, whatever the batch holds.
        totals = np.fromiter((total(text.as_py()) for text in texts), float, len(texts))
        return pa.array(1 / (1 + np.exp(-np.clip(totals, -30, 30))))

    return scores


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document row, in a column `row` its own columns, and `score` from 0 to 1.

    Null texts count as empty. Without labels of both kinds every text gets the score of the only
    kind there is, or 0. Labels other than 0 and 1 are ignored; of several for one document the
    highest counts. No column but the text has a part in a score, nor does any other leave Spark.
    """
    score = F.arrow_udf(_scorer(*train(docs, labels)), "double")
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), score(text_or_empty()).alias("score"))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5 on) for every document row."""
    scored = toxicity_scores(docs.select("doc_id", "text"), labels).select("row.doc_id", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score under 0.5, with all their columns."""
    return toxicity_scores(docs, labels).where("score < 0.5").select("row.*")
