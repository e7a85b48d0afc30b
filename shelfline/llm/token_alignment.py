"""Which tokens of two tokenizers cover the same stretches of a text, and which pairs end together.

Both token sequences of a text spell the same bytes. Merging their end positions finds the bytes at
which a token of either ends: each such pair of tokens is linked, and the text is cut there into the
smallest groups of tokens that spell the same bytes.

The merge runs over a whole batch at once. One state vector holds a pointer into either sequence for
every document, and each step advances all of them; a long document has several pointers, each for
its own stretch of bytes, so that no document keeps the others waiting.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import stored

#: Bytes of text aligned at once, and at most covered by one pointer pair.
BATCH_BYTES, LANE_BYTES = 1 << 20, 1 << 10
#: How a byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder cannot split longer runs of white space.
_LONG_SPACE = re.compile(r"\s{1000}")
_NO_TOKENS = np.zeros(0, np.int32)


@dataclass(frozen=True)
class Tokenizers:
    """The contents of a byte-level BPE file (`a`) and of a SentencePiece model file (`b`)."""

    a: str
    b: bytes


def read_tokenizers(a_file: str, b_file: str) -> Tokenizers:
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        return Tokenizers(a.read(), b.read())


def default_tokenizers() -> Tokenizers:
    """The files in the folder that the environment variable TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return read_tokenizers(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def _byte_level_tokens(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Token bytes of a byte-level vocabulary, which writes bytes without a visible character as U+0100 and on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    value = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(map(value.__getitem__, token)): i for token, i in vocabulary.items()}


def _spelling(tokens: dict[int, bytes]) -> pa.Array:
    return pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary())


class _Encoders:
    """Both tokenizers, built once in each Python worker, and the bytes of every token by id."""

    def __init__(self, files: Tokenizers):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        made = json.loads(files.a)
        special = {t["content"] for t in made["added_tokens"] if t["special"]}
        ranks = _byte_level_tokens({t: i for t, i in made["model"]["vocab"].items() if t not in special})
        self._fast = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._any = Tokenizer.from_str(files.a)
        self._any.encode_special_tokens = True
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=files.b)
        self.bytes_a = _spelling({i: t for t, i in ranks.items()})
        self.bytes_b = _spelling({i: self._piece(i) for i in range(self._pieces.get_piece_size())})
        self.written = pa.array([f"{i}{end}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for end in ",|;"])

    def _piece(self, i: int) -> bytes:
        piece = self._pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def a(self, text: str) -> np.ndarray:
        if not text:
            return _NO_TOKENS
        text = " " + text
        if _LONG_SPACE.search(text):
            return np.array(self._any.encode(text, add_special_tokens=False).ids, np.int32)
        return self._fast.encode_to_numpy(text, disallowed_special=()).astype(np.int32)

    def b(self, text: str) -> np.ndarray:
        return np.array(self._pieces.encode(text, num_threads=1), np.int32) if text else _NO_TOKENS


@lru_cache(maxsize=2)
def _encoders(files: Tokenizers) -> _Encoders:
    return _Encoders(files)


@dataclass
class Aligned:
    """Token ids of a batch's texts, one after the other, where each text's begin, and which are linked.

    `linked_a[i]` and `linked_b[i]` are the places of two tokens that end at the same byte.
    """

    ids_a: np.ndarray
    ids_b: np.ndarray
    first_a: np.ndarray
    first_b: np.ndarray
    linked_a: np.ndarray
    linked_b: np.ndarray


def shared_ends(ends_a: np.ndarray, ends_b: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two ascending sequences that hold the same value; `bounds` are the documents' first and last bytes."""
    pieces = -(-np.diff(bounds) // LANE_BYTES)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    edges = np.append(np.repeat(bounds[:-1], pieces) + within * LANE_BYTES, bounds[-1])
    starts_a, starts_b = np.searchsorted(ends_a, edges, "right"), np.searchsorted(ends_b, edges, "right")
    a, b, stop_a, stop_b = starts_a[:-1], starts_b[:-1], starts_a[1:], starts_b[1:]
    found_a, found_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    while True:
        going = (a < stop_a) & (b < stop_b)
        if not going.all():
            a, b, stop_a, stop_b = a[going], b[going], stop_a[going], stop_b[going]
        if not len(a):
            return np.flatnonzero(found_a), np.flatnonzero(found_b)
        x, y = ends_a[a], ends_b[b]
        together = x == y
        found_a[a[together]] = True
        found_b[b[together]] = True
        a, b = a + (x <= y), b + (y <= x)


def _flat(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([_NO_TOKENS, *ids]), np.cumsum([0, *map(len, ids)])


def _spelled(ids: np.ndarray, first: np.ndarray, spelling: pa.Array) -> tuple[memoryview, np.ndarray, np.ndarray]:
    """The tokens' joined bytes, where each token ends, and the texts' first and last bytes."""
    taken = spelling.take(pa.array(ids))
    ends = np.frombuffer(taken.buffers()[1], np.int32)[taken.offset : taken.offset + len(taken) + 1].astype(np.int64)
    return memoryview(taken.buffers()[2] or b"").cast("B"), ends[1:], ends[first]


def align(texts: list[str | None], encoders: _Encoders) -> Aligned:
    """Null and empty texts have no tokens, nor has one that either tokenizer does not spell exactly."""
    present = [t or "" for t in texts]
    ids_a, ids_b = [encoders.a(t) for t in present], [encoders.b(t) for t in present]
    while True:
        (flat_a, first_a), (flat_b, first_b) = _flat(ids_a), _flat(ids_b)
        (data_a, ends_a, bounds), (data_b, ends_b, bounds_b) = _spelled(flat_a, first_a, encoders.bytes_a), _spelled(flat_b, first_b, encoders.bytes_b)
        whole = b"".join(b" " + t.encode() for t in present if t)
        if len(data_a) == len(data_b) == len(whole) and data_a == whole and data_b == whole and (bounds == bounds_b).all():
            break
        for i, text in enumerate(present):
            exact = b" " + text.encode()
            if text and not exact == data_a[bounds[i] : bounds[i + 1]] == data_b[bounds_b[i] : bounds_b[i + 1]]:
                present[i], ids_a[i], ids_b[i] = "", _NO_TOKENS, _NO_TOKENS
    return Aligned(flat_a, flat_b, first_a, first_b, *shared_ends(ends_a, ends_b, bounds))


def _batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts of about BATCH_BYTES at a time; a longer text comes alone."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(batch):
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + BATCH_BYTES, "right")))
            yield batch.column(0).slice(first, last - first), batch.column(1).slice(first, last - first).to_pylist()
            first = last


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def _sequences(batches: Iterable[pa.RecordBatch], files: Tokenizers) -> Iterator[pa.RecordBatch]:
    encoders = _encoders(files)
    for ids, texts in _batches(batches):
        got = align(texts, encoders)
        groups = np.searchsorted(got.linked_a, got.first_a)
        text = np.repeat(np.arange(len(texts)), np.diff(groups))
        lasts = [(got.linked_a - got.first_a[text]).astype(np.int32), (got.linked_b - got.first_b[text]).astype(np.int32)]
        columns = [_lists(got.ids_a, got.first_a), _lists(got.ids_b, got.first_b), *[_lists(x, groups) for x in lasts]]
        yield pa.record_batch([ids, *columns], ["doc_id", "ids_a", "ids_b", "last_a", "last_b"])


def aligned_tokens(docs: DataFrame, files: Tokenizers | None = None) -> DataFrame:
    """One row per document row: doc_id, ids_a, ids_b, and by group the places of its last tokens, last_a and last_b.

    Texts are encoded with a space before them and without special tokens: the strings of these are
    ordinary text. The two last tokens of a group are linked. Null and empty texts have empty lists.
    """
    files = files or default_tokenizers()
    schema = "doc_id long, ids_a array<int>, ids_b array<int>, last_a array<int>, last_b array<int>"
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _sequences(batches, files), schema)


def _digests(got: Aligned, written: pa.Array) -> list[str]:
    """By text, the digest of its groups written as `a1,a2|b1;a3|b2,b3`; empty without tokens."""
    is_last_a, is_last_b = np.zeros(len(got.ids_a), np.int64), np.zeros(len(got.ids_b), np.int64)
    is_last_a[got.linked_a], is_last_b[got.linked_b] = 1, 1
    b_before = np.append(0, got.linked_b + 1)[np.cumsum(is_last_a) - is_last_a]
    a_before = np.append(got.linked_a + 1, 0)[np.cumsum(is_last_b) - is_last_b]
    order = np.empty(len(got.ids_a) + len(got.ids_b), np.int64)
    order[np.arange(len(got.ids_a)) + b_before] = got.ids_a * 3 + is_last_a
    order[np.arange(len(got.ids_b)) + a_before] = got.ids_b * 3 + 2 * is_last_b
    taken = written.take(pa.array(order))
    ends = np.frombuffer(taken.buffers()[1], np.int32)[taken.offset :][got.first_a + got.first_b].tolist()
    data = memoryview(taken.buffers()[2] or b"")
    return [hashlib.sha256(data[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(ends, ends[1:])]


def _summaries(batches: Iterable[pa.RecordBatch], files: Tokenizers) -> Iterator[pa.RecordBatch]:
    encoders = _encoders(files)
    for ids, texts in _batches(batches):
        got = align(texts, encoders)
        pairs = (got.ids_a[got.linked_a].astype(np.int64) << 32) | got.ids_b[got.linked_b]
        links = _lists(pairs, np.searchsorted(got.linked_a, got.first_a))
        sizes = [pa.array(np.diff(first)) for first in (got.first_a, got.first_b)]
        yield pa.record_batch([ids, *sizes, pa.array(_digests(got, encoders.written)), links], ["doc_id", "n_a", "n_b", "groups_sha256", "links"])


def _rated(batches: Iterable[pa.RecordBatch], pairs: np.ndarray, counts: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each document's links, how many have the best count of their B token, and the sum of their counts."""
    for batch in batches:
        links = batch.column(4)
        first = np.append(0, np.cumsum(links.value_lengths().to_numpy()))
        place = np.searchsorted(pairs, links.flatten().to_numpy())
        sums = [np.append(0, np.cumsum(x[place]))[first] for x in (best.astype(np.int64), counts)]
        sizes = pa.array(np.diff(first))
        yield pa.record_batch([*batch.columns[:3], sizes, sizes, *[pa.array(np.diff(x)) for x in sums], batch.column(3)], RATED)


RATED = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def alignment_report(docs: DataFrame, files: Tokenizers | None = None) -> DataFrame:
    """How each document's tokens align: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    A pair of ids counts how often it is linked in all documents. `n_best` are the document's links
    whose count is the highest that their B id has with any A id, ties included; `count_sum` adds the
    counts of all its links. `groups_sha256` is the digest of the groups, with `a1,a2|b1;a3|b2,b3` for
    two groups. Every document row counts, repeated ones too; null and empty texts have zeros and ''.

    Of two tokens that end together the shorter one spells the end of the longer one. A token has no
    more ends than bytes, so there are at most as many linked pairs as bytes in both vocabularies
    (times the few ids that spell the same), whatever the size of the corpus; each task gets them all.
    """
    files = files or default_tokenizers()
    schema = "doc_id long, n_a long, n_b long, groups_sha256 string, links array<long>"
    aligned = stored(docs.select("doc_id", "text").mapInArrow(lambda batches: _summaries(batches, files), schema), "aligned")
    counted = aligned.select(F.explode("links").alias("pair")).groupBy("pair").count().toArrow().sort_by("pair")
    pairs, counts = (counted[name].to_numpy() for name in ("pair", "count"))
    highest = np.zeros(1 + int((pairs & 0xFFFFFFFF).max(initial=0)), np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, counts)
    best = counts == highest[pairs & 0xFFFFFFFF]
    rated = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return aligned.mapInArrow(lambda batches: _rated(batches, pairs, counts, best), rated)
