"""Ranked lexical search: the best documents for each of a set of query texts, by exact integer scores.

A document's terms have impacts, a query's terms have weights, and a score is the sum of their
products. Tiles of the query vocabulary times tiles of documents are multiplied as dense float64
matrices by BLAS. All values are whole numbers and every tile's sums stay below 2**53, so they are
exact in any order of addition; sums over tiles are 64-bit integers.

Each task keeps the best documents of its own rows only, ties at the limit decided by doc_id, and
sends these on: what is shuffled does not depend on the length of the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfline.llm.tables import stored
from shelfline.llm.word_hashes import PUNCTUATION, word_chunks

BEST = 20
#: Queries, and their terms with repeats, that are searched for in one pass over the documents; a longer query has one alone.
QUERIES, QUERY_TERMS = 256, 20_000
TILE_DOCUMENTS, TILE_TERMS = 512, 2048
#: Impacts stay below this, so a tile's weights may add up to 2**53 divided by it.
IMPACT_LIMIT = 1_000_000
TILE_WEIGHT = (1 << 53) // IMPACT_LIMIT
#: How much a document's length counts, in percent.
LENGTH_SHARE = 25
_SPLITS = 64


@dataclass
class Queries:
    """Query ids, and by query and term how often it occurs; `terms` are the terms' ascending hashes."""

    ids: list
    terms: np.ndarray
    query: np.ndarray
    term: np.ndarray
    times: np.ndarray


def _term_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in word_chunks(batch.column(1), fold_case=True, gaps=PUNCTUATION):
            ids = batch.column(0).slice(chunk.first_row, len(chunk.offsets) - 1)
            terms = pa.ListArray.from_arrays(pa.array(chunk.offsets.astype(np.int32)), pa.array(chunk.hashes.view(np.int64)))
            yield pa.record_batch([ids, terms], ["item_id", "terms"])


def _query_block(rows: list[tuple]) -> Queries:
    sizes = [len(terms) for _, terms in rows]
    every = np.array([t for _, terms in rows for t in terms], np.int64).view(np.uint64)
    names, term = np.unique(every, return_inverse=True)
    pairs, times = np.unique(np.repeat(np.arange(len(rows)), sizes) * max(len(names), 1) + term, return_counts=True)
    return Queries([i for i, _ in rows], names, pairs // max(len(names), 1), pairs % max(len(names), 1), times)


def _query_blocks(items: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of bounded size, so that neither the driver nor a task holds all of them."""
    made = StructType([items.schema["item_id"], StructField("terms", items.sparkSession.range(0).select(F.array(F.col("id"))).schema[0].dataType)])
    block, size = [], 0
    for row in items.select("item_id", "text").distinct().mapInArrow(_term_hashes, made).toLocalIterator():
        if block and (len(block) == QUERIES or size + len(row.terms) > QUERY_TERMS):
            yield _query_block(block)
            block, size = [], 0
        block.append((row.item_id, row.terms))
        size += len(row.terms)
    if block:
        yield _query_block(block)


def _occurrences(batches: Iterable[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each document with terms: their number, and which query terms it holds how often."""
    for batch in batches:
        for chunk in word_chunks(batch.column(1), fold_case=True, gaps=PUNCTUATION):
            sizes = np.diff(chunk.offsets)
            place = np.minimum(np.searchsorted(terms, chunk.hashes), len(terms) - 1)
            known = terms[place] == chunk.hashes
            found, times = np.unique((np.repeat(np.arange(len(sizes)), sizes)[known] << 32) | place[known], return_counts=True)
            ends = pa.array(np.searchsorted(found >> 32, np.arange(len(sizes) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (found & 0xFFFFFFFF, times)]
            ids = batch.column(0).slice(chunk.first_row, len(sizes))
            yield pa.record_batch([ids, pa.array(sizes), *lists], ["doc_id", "size", "terms", "times"]).filter(pa.array(sizes > 0))


def _tiles(queries: Queries, weight: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The first term of a tile and its terms' weights by query, which add up to less than TILE_WEIGHT for each query."""
    edges = np.arange(0, len(queries.terms) + TILE_TERMS, TILE_TERMS)
    order = np.argsort(queries.term, kind="stable")
    cuts = np.searchsorted(queries.term[order], edges)
    for first, a, b in zip(edges, cuts, cuts[1:]):
        own = order[a:b]
        left = np.zeros((min(TILE_TERMS, len(queries.terms) - first), len(queries.ids)), np.int64)
        left[queries.term[own] - first, queries.query[own]] = queries.times[own] * weight[queries.term[own]]
        while left.any():
            # What does not fit below the limit is left for another tile of the same terms.
            room = np.maximum(TILE_WEIGHT - 1 - (np.cumsum(left, 0) - left), 0)
            tile = np.minimum(left, room)
            left = left - tile
            yield int(first), tile.astype(np.float64)


class _Best:
    """The best documents of each query among the rows seen so far."""

    def __init__(self, queries: int, limit: int):
        self._limit, self._least = limit, np.ones(queries, np.int64)
        self.query, self.score, self.no_id, self.doc = (np.zeros(0, np.int64) for _ in range(4))

    def add(self, scores: np.ndarray, doc: np.ndarray, no_id: np.ndarray) -> None:
        row, query = np.nonzero(scores >= self._least)
        query, score = np.append(self.query, query), np.append(self.score, scores[row, query])
        no_id, doc = np.append(self.no_id, no_id[row]), np.append(self.doc, doc[row])
        order = np.lexsort((doc, no_id, -score, query))
        first = np.searchsorted(query[order], np.arange(len(self._least) + 1))
        rank = np.arange(len(order)) - first[query[order]]
        kept = order[rank < self._limit]
        full = np.flatnonzero(np.diff(first) >= self._limit)
        self._least[full] = score[order[first[full] + self._limit - 1]]
        self.query, self.score, self.no_id, self.doc = query[kept], score[kept], no_id[kept], doc[kept]


def _scored(batches: Iterable[pa.RecordBatch], queries: Queries, weight: np.ndarray, documents: int, total: int, limit: int) -> Iterator[pa.RecordBatch]:
    tiles, best = list(_tiles(queries, weight)), _Best(len(queries.ids), limit)
    for whole in batches:
        for start in range(0, len(whole), TILE_DOCUMENTS):
            batch = whole.slice(start, TILE_DOCUMENTS)
            size, terms, times = batch.column(1).to_numpy(), batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
            doc = np.repeat(np.arange(len(batch)), batch.column(2).value_lengths().to_numpy())
            length = 100 - LENGTH_SHARE + LENGTH_SHARE * size * documents // total
            impact = 1_000_000_000 * times // (1000 * times + 12 * length[doc])
            scores = np.zeros((len(batch), len(queries.ids)), np.int64)
            for first, weights in tiles:
                here = (terms >= first) & (terms < first + len(weights))
                dense = np.zeros((len(batch), len(weights)))
                dense[doc[here], terms[here] - first] = impact[here]
                scores += (dense @ weights).astype(np.int64)
            best.add(scores, batch.column(0).fill_null(0).to_numpy(), np.asarray(batch.column(0).is_null(), np.int64))
    ids = pa.array(best.doc, mask=best.no_id.astype(bool))
    yield pa.record_batch([pa.array(best.query.astype(np.int32)), ids, pa.array(best.score)], ["query", "doc_id", "score"])


def _search(docs: DataFrame, queries: Queries, limit: int, id_field: StructField) -> DataFrame:
    spark = docs.sparkSession
    schema = "doc_id long, size long, terms array<int>, times array<int>"
    held = stored(docs.select("doc_id", "text").mapInArrow(lambda batches: _occurrences(batches, queries.terms), schema), "occurrences")
    documents, total = held.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    frequency = np.zeros(len(queries.terms), np.int64)
    for term, n in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64)
    found = held.mapInArrow(lambda batches: _scored(batches, queries, weight, documents, max(total, 1), limit), "query int, doc_id long, score long")
    # Every task sends its best for each query; they are cut down in parts before one task sees a query's all.
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = F.row_number().over(Window.partitionBy("query", F.pmod(F.xxhash64("doc_id"), F.lit(_SPLITS))).orderBy(*order))
    found = found.withColumn("rank", part).where(F.col("rank") <= limit)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= limit)
    ids = spark.createDataFrame(list(enumerate(queries.ids)), StructType([StructField("query", IntegerType()), id_field]))
    return found.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, limit: int = BEST) -> DataFrame:
    """The `limit` best documents for each item: item_id, rank, doc_id, score.

    Terms are runs of characters other than ASCII ones that are no digit or letter; A to Z count as
    a to z. A term's weight falls with the number of documents that hold it, and its impact grows
    with its occurrences in a document and falls with the document's length. Documents that share no
    term with an item are not ranked, so null and empty texts never are; equal scores are ranked by
    ascending doc_id, rows without one last. Every document row counts, repeated ones too. Items are
    different pairs of item_id and text.
    """
    id_field = StructField("item_id", items.schema["item_id"].dataType)
    found = [_search(docs, block, limit, id_field) for block in _query_blocks(items) if len(block.terms)]
    if not found:
        return docs.sparkSession.createDataFrame([], StructType([id_field])).selectExpr("item_id", "0 rank", "0L doc_id", "0L score")
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole
