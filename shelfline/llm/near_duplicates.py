"""Near duplicates by improved consistent weighted sampling over TF-IDF weighted shingles.

A document is the set of its five-word sequences, each weighted by how often it occurs (damped)
times its inverse document frequency, in which a family of near copies counts as one document. Every sample of a document is one shingle, drawn so that two
documents draw the same one with a probability equal to their weighted Jaccard similarity.
Samples are banded; documents that share a band are compared on all their shingles.

Copies with the same shingles are one node. A band shared by many nodes is not expanded into
pairs: its nodes are compared with the one that shares the most bands, what stays apart with another
one, and nodes still in different classes after that are joined where they differ from this other
one in the same shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.components import connected_components
from shelfline.llm.tables import keyed, rows_of, stored, text_or_empty
from shelfline.llm.word_hashes import WordChunk, mix, sequence_hashes, word_chunks

WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 12, 4
#: Document frequencies are counted in this many cells, to which shingles are hashed. Each cell then holds the
#: same share of rare shingles on top of a common one, so the table stays small however large the corpus is.
CELLS = 1 << 18
#: Bands by which near copies are recognised for the frequencies, and the share of all documents from which a
#: band marks a family. The frequency of a smaller family's shingles hardly changes any weight.
FAMILY_BANDS, FAMILY_ROWS = 6, 3
FAMILY_SHARE = 0.0001
PIVOT_ROUNDS = 1

#: Different draws of a sample. The values of all weights must fit a processor's cache.
_DRAWS = 1 << 13
_POOL = np.random.default_rng(77)
_RATES, _SCALES, _SHIFTS = _POOL.gamma(2, 1, _DRAWS), _POOL.gamma(2, 1, _DRAWS), _POOL.random(_DRAWS)
_SEEDS = _POOL.integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)
_WEIGHT_STEP = 0.1
_WEIGHT_LEVELS = 128
#: One document in whole numbers, so that sums do not depend on their order.
_DOCUMENT = 1 << 30


def _shingles(chunk: WordChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different shingles of a chunk: row, 48-bit hash, count. A text of under five words has one, of all its words."""
    sizes = np.diff(chunk.offsets)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    hashes = sequence_hashes(chunk.hashes, WORDS)
    inside = np.arange(len(hashes)) + WORDS <= chunk.offsets[rows[: len(hashes)] + 1]
    keys = (rows[: len(hashes)][inside].astype(np.uint64) << np.uint64(48)) | (hashes[inside] >> np.uint64(16))
    short = [(r, chunk.hashes[chunk.offsets[r] : chunk.offsets[r + 1]]) for r in np.flatnonzero((sizes > 0) & (sizes < WORDS))]
    whole = [(r << 48) | int(sequence_hashes(words, len(words))[0] >> np.uint64(16)) for r, words in short]
    found, counts = np.unique(np.concatenate([keys, np.array(whole, np.uint64)]), return_counts=True)
    return (found >> np.uint64(48)).astype(np.int64), found & np.uint64((1 << 48) - 1), counts


def _nodes(rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray, size: int) -> pa.Array:
    """A name for the shingles of each of `size` rows, equal where all shingles and counts are; null without any."""
    node, first = np.zeros(size, np.uint64), np.flatnonzero(np.diff(rows, prepend=-1))
    if len(first):
        node[rows[first]] = mix(np.add.reduceat(mix(hashes * (counts.astype(np.uint64) * np.uint64(2) + np.uint64(1))), first))
    return pa.array(node.view(np.int64), mask=np.bincount(rows, minlength=size) == 0)


def _shingle_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node of each text with all its shingles, repeats included, as 32-bit hashes."""
    for batch in batches:
        for chunk in _narrow(word_chunks(batch.column(0), fold_case=True)):
            rows, hashes, counts = _shingles(chunk)
            size = len(chunk.offsets) - 1
            every = np.repeat((hashes >> np.uint64(16)).astype(np.uint32), counts)
            ends = (np.concatenate([[0], np.cumsum(np.bincount(rows, counts, size).astype(np.int64))]) * 4).astype(np.int32)
            lists = pa.Array.from_buffers(pa.binary(), size, [None, pa.py_buffer(ends), pa.py_buffer(every)])
            yield pa.record_batch([_nodes(rows, hashes, counts, size), lists], ["node", "shingles"])


def _narrow(chunks: Iterator[WordChunk]) -> Iterator[WordChunk]:
    """Chunks of at most 2**16 rows, the room for a row number in a shingle key."""
    for c in chunks:
        for first in range(0, len(c.offsets) - 1, 1 << 16):
            offsets = c.offsets[first : first + (1 << 16) + 1]
            yield WordChunk(c.first_row + first, c.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])


def _family_bands(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Bands of least shingle hashes of each text that has words: near copies have most of them in common."""
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    bands = np.zeros((len(first), FAMILY_BANDS), np.uint64)
    if len(first):
        for k, seed in enumerate(_SEEDS[: FAMILY_BANDS * FAMILY_ROWS]):
            least = np.minimum.reduceat((hashes ^ (seed >> np.uint64(16))) * seed >> np.uint64(16), first)
            bands[:, k // FAMILY_ROWS] = mix(bands[:, k // FAMILY_ROWS] + least + np.uint64(k))
    return bands.view(np.int64)


def _all_family_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in _narrow(word_chunks(batch.column(0), fold_case=True)):
            yield pa.record_batch([pa.array(_family_bands(*_shingles(chunk)[:2]).ravel())], ["band"])


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint32(CELLS - 1)).astype(np.int64)


def _frequencies(batches: Iterable[pa.RecordBatch], bands: np.ndarray, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents by the cells of their shingles, and all documents in a last cell; one of a family of n counts 1/n."""
    counts = np.zeros(CELLS + 1, np.int64)
    for batch in batches:
        for chunk in _narrow(word_chunks(batch.column(0), fold_case=True)):
            rows, hashes, _ = _shingles(chunk)
            own = _family_bands(rows, hashes)
            size = np.ones(len(own), np.int64)
            if len(bands):
                at = np.minimum(np.searchsorted(bands, own), len(bands) - 1)
                size = np.where(bands[at] == own, sizes[at], 1).max(axis=1)
            part = _DOCUMENT // size
            counts[CELLS] += part.sum()
            np.add.at(counts, _cells((hashes >> np.uint64(16)).astype(np.uint32)), np.repeat(part, np.unique(rows, return_counts=True)[1]))
    cells = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(cells.astype(np.int32)), pa.array(counts[cells])], ["cell", "documents"])


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of the shingles in each cell, ln((1 + documents) / (1 + those with it)) + 1.

    Near copies are one document here. Otherwise a large family would make its own shingles common, and
    its members would differ by the few that are not.
    """
    texts = docs.select("text")
    found = texts.mapInArrow(_all_family_bands, "band long").groupBy("band").agg(F.count("*").alias("n"))
    families = found.where(F.col("n") >= max(2, FAMILY_SHARE * docs.count())).orderBy("band").toArrow()
    bands, sizes = (families.column(i).to_numpy() for i in (0, 1))
    counted = texts.mapInArrow(lambda batches: _frequencies(batches, bands, sizes), "cell int, documents long")
    total = counted.groupBy("cell").agg(F.sum("documents").alias("documents")).toArrow()
    documents = np.zeros(CELLS + 1)
    documents[total.column(0).to_numpy()] = total.column(1).to_numpy() / _DOCUMENT
    documents = np.maximum(documents, 1)
    return (np.log((1 + documents[CELLS]) / (1 + np.minimum(documents[:CELLS], documents[CELLS]))) + 1).astype(np.float32)


def _weights(shingles: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return (1 + np.log(counts)) * rarity[_cells(shingles)]


def _sample_order(level: int) -> np.ndarray:
    """For one weight and each draw of the pool: the sample's value, as integers in the same order."""
    log_weight = level * _WEIGHT_STEP
    steps = np.floor(log_weight / _RATES + _SHIFTS)
    values = _SCALES / (np.exp(_RATES * (steps - _SHIFTS)) * np.exp(_RATES))
    return values.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)


def _profiles(batches: Iterable[pa.RecordBatch], rarity: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The node and the bands of samples of each document."""
    orders, known = np.zeros((_WEIGHT_LEVELS, _DRAWS), np.uint64), np.zeros(_WEIGHT_LEVELS, bool)
    for batch in batches:
        for chunk in _narrow(word_chunks(batch.column(1), fold_case=True)):
            rows, hashes, counts = _shingles(chunk)
            size = len(chunk.offsets) - 1
            short = (hashes >> np.uint64(16)).astype(np.uint32)
            levels = np.minimum(np.rint(np.log(_weights(short, counts, rarity)) / _WEIGHT_STEP).astype(np.int64), _WEIGHT_LEVELS - 1)
            for level in np.unique(levels[~known[levels]]).tolist():
                orders[level], known[level] = _sample_order(level), True
            shift = levels * _DRAWS
            first = np.flatnonzero(np.diff(rows, prepend=-1))
            present = rows[first]
            bands = np.zeros((size, BANDS), np.uint64)
            if len(first):
                for k, seed in enumerate(_SEEDS):
                    drawn = ((hashes ^ (seed >> np.uint64(16))) * seed) >> np.uint64(32)
                    sample = np.minimum.reduceat(orders.ravel()[shift + (drawn & np.uint64(_DRAWS - 1)).astype(np.int64)] | drawn, first)
                    bands[present, k // BAND_ROWS] = mix(bands[present, k // BAND_ROWS] + sample + np.uint64(k))
            offsets = pa.array(np.arange(size + 1, dtype=np.int32) * BANDS)
            lists = pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64)))
            kept = [batch.column(i).slice(chunk.first_row, size) for i in (0, 2)]
            yield pa.record_batch([*kept, _nodes(rows, hashes, counts, size), lists], ["doc_id", "key", "node", "bands"])


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A thousand pairs at a time: what is worked out for a pair takes several times its size."""
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            yield batch.slice(first, 1000)


def _similarity(batches: Iterable[pa.RecordBatch], rarity: np.ndarray, least: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose weighted Jaccard similarity is at least `least`."""
    for batch in _parts(batches):
        found = []
        for left, right in zip(batch.column(2), batch.column(3)):
            (a, n), (b, m) = (np.unique(np.frombuffer(x.as_buffer(), np.uint32), return_counts=True) for x in (left, right))
            v, w = _weights(a, n, rarity), _weights(b, m, rarity)
            _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            shared = np.minimum(v[i], w[j]).sum()
            found.append(shared >= least * (v.sum() + w.sum() - shared) - 1e-9)
        yield batch.select([0, 1]).filter(pa.array(found, pa.bool_()))


def _differences(batches: Iterable[pa.RecordBatch], rarity: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each shingle whose weight in a node differs from that in the node it was compared with."""
    for batch in _parts(batches):
        found = []
        for own, other in zip(batch.column(3), batch.column(4)):
            (a, n), (p, m) = (np.unique(np.frombuffer(x.as_buffer(), np.uint32), return_counts=True) for x in (own, other))
            v, w = _weights(a, n, rarity), _weights(p, m, rarity)
            names, place = np.unique(np.concatenate([a, p]), return_inverse=True)
            amount = np.abs(np.bincount(place, np.concatenate([v, -w]), len(names)))
            differs = amount > 1e-9
            found.append((names[differs].view(np.int32), amount[differs], amount.sum(), v.sum(), w.sum()))
        lengths = np.array([len(f[0]) for f in found])
        row = pa.array(np.repeat(np.arange(len(found)), lengths))
        parts = [np.concatenate([f[i] for f in found]) for i in (0, 1)] + [np.repeat([f[i] for f in found], lengths) for i in (2, 3, 4)]
        yield pa.record_batch([*[batch.column(i).take(row) for i in range(3)], *map(pa.array, parts)], ["pivot", "node", "class", "shingle", "amount", "apart", "size", "pivot_size"])


def _pairs_by_shared_differences(compared: DataFrame, rarity: np.ndarray, least: float) -> DataFrame:
    """All pairs of different classes that can reach the similarity, among nodes compared with the same pivot.

    Two sets are alike when the weights in which they differ are a small share of their joint weight.
    If one of two nodes is not alike to the pivot, then the two can only be alike where they differ from
    the pivot in the same shingles, by `needed` at least. The first such shingle, in order of rarity,
    therefore comes before the last `needed` of either node's differences. Members of a family that each
    have their own changes share few of them, so their pairs never arise.
    """
    schema = "pivot long, node long, class long, shingle int, amount double, apart double, size double, pivot_size double"
    rows = stored(compared.select("pivot", "node", "class", "own", "other").mapInArrow(lambda batches: _differences(batches, rarity), schema), "differences")
    holders = rows.groupBy("pivot", "shingle").agg(F.count("*").alias("n"))
    before = Window.partitionBy("pivot", "node").orderBy("n", "shingle").rowsBetween(Window.unboundedPreceding, -1)
    rare = rows.join(holders, ["pivot", "shingle"]).withColumn("rarer", F.coalesce(F.sum("amount").over(before), F.lit(0.0)))
    share = (1 - least) / (1 + least)
    apart, size, pivot = F.col("apart"), F.col("size"), F.col("pivot_size")
    # Whatever the other node, at least this much must be shared: more if this one is alike to the pivot, as then the other is not.
    alike = apart <= share * (size + pivot)
    at_least = (apart - share * size + F.when(alike, share * pivot).otherwise(-share * pivot)) / 2
    rare = rare.where((F.col("n") > 1) & (F.col("rarer") <= apart - F.greatest(at_least, F.lit(0.0)) + 1e-6))
    rare = rare.select("pivot", "shingle", "node", "class", "apart", "size", "rarer")
    a, b = rare.alias("a"), rare.alias("b")
    needed = (F.col("a.apart") + F.col("b.apart") - share * (F.col("a.size") + F.col("b.size"))) / 2 - 1e-6
    fits = (F.col("a.rarer") <= F.col("a.apart") - needed) & (F.col("b.rarer") <= F.col("b.apart") - needed)
    same = (F.col("a.pivot") == F.col("b.pivot")) & (F.col("a.shingle") == F.col("b.shingle"))
    different = (F.col("a.node") < F.col("b.node")) & (F.col("a.class") != F.col("b.class"))
    return a.join(b, same & different & fits).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def _joined_classes(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members with their class by the links so far; a node without a link is its own class."""
    classes = connected_components(links)
    return stored(members.join(classes, "node", "left").withColumn("class", F.coalesce("component", "node")).select("band", "node", "shares", "class"), "classes")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document row: doc_id, class_id, class_size.

    Documents are in one class when links of at least `similarity` lead from one to the other;
    class_id is the least doc_id of the class. Words are compared in lower case for A to Z. A text
    of one to four words is a single shingle. Null and empty texts are never near duplicates: each
    is a class of its own with its doc_id. A class whose rows all lack a doc_id has a null class_id.
    """
    own = docs.select("doc_id", text_or_empty().alias("text")).withColumn("key", F.unhex(F.md5("text")))
    rarity = inverse_frequencies(own)
    profiles = stored(own.mapInArrow(lambda batches: _profiles(batches, rarity), "doc_id long, key binary, node long, bands array<long>"), "profiles")
    nodes = profiles.where("node is not null").select("node", F.explode("bands").alias("band")).distinct()
    shared = nodes.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = nodes.join(shared, "band")
    central = members.groupBy("node").agg(F.sum("n").alias("shares"))
    members = stored(members.select("band", "node").join(central, "node"), "bands")
    # Only nodes that share a band are compared, so only one text of each is turned into shingles again.
    named = profiles.where("node is not null").groupBy("node").agg(F.min("key").alias("key"))
    chosen = named.join(members.select("node").distinct(), "node", "left_semi")
    texts = own.select("key", "text").dropDuplicates(["key"]).join(chosen, "key", "left_semi").select("text")
    shingles = stored(texts.mapInArrow(_shingle_lists, "node long, shingles binary"), "shingles")

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        sides = pairs.join(shingles.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b").join(shingles.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
        return stored(sides.select("a", "b", "left", "right").mapInArrow(lambda batches: _similarity(batches, rarity, similarity), "a long, b long"), "links")

    links, classes = None, members.withColumn("class", F.col("node"))
    for turn in range(PIVOT_ROUNDS + 1):
        order = F.col("shares") if turn == 0 else F.xxhash64("node", F.lit(turn))
        apart = classes.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.max(F.struct(order.alias("order"), "node", "class")).alias("pivot")).where("low <> high")
        if turn < PIVOT_ROUNDS:
            pairs = classes.join(apart.select("band", "pivot"), "band").where("class <> pivot.class").select(F.col("node").alias("a"), F.col("pivot.node").alias("b"))
        else:
            undecided = classes.join(apart.select("band", F.col("pivot.node").alias("pivot")), "band").select("pivot", "node", "class").distinct()
            others = shingles.select(F.col("node").alias("pivot"), F.col("shingles").alias("other"))
            compared = undecided.join(shingles.withColumnRenamed("shingles", "own"), "node").join(others, "pivot")
            with_pivot = undecided.where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
            pairs = with_pivot.unionByName(_pairs_by_shared_differences(compared, rarity, similarity))
        new = linked(pairs)
        links = new if links is None else links.unionByName(new)
        if not new.isEmpty():
            classes = _joined_classes(members, links)

    of_node = classes.select("node", "class").distinct()
    own_class = profiles.select("doc_id", "node").join(of_node, "node", "left").withColumn("class", F.coalesce("class", "node"))
    sizes = own_class.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return own_class.join(sizes, "class", "left").select("doc_id", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"))


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, with all its columns; which one does not depend on the row order.

    Repeated rows of the document that stays all stay, so exact duplicates should go first.
    """
    return rows_of(docs, near_duplicates(keyed(docs), similarity).where("doc_id = class_id"))
