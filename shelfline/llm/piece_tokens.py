"""Encoding to and decoding from the pieces of a SentencePiece model.

An Aho-Corasick automaton holds all pieces. One pass over a text reports, at every position, each
piece that ends there (the automaton's output links); a Viterbi search keeps the best total score
up to every position and so finds the segmentation with the highest sum of piece scores. Characters
no piece covers become their UTF-8 bytes, for which the model has pieces of their own.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

SPACE = "▁"
_CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: Segmented words a worker keeps: as many recent ones, and as many from before them. A word takes about 180 bytes.
_REMEMBERED = 100_000
_ROWS = 256


@dataclass(frozen=True)
class Pieces:
    """A model's pieces: text and score by id for ordinary ones, the ids of the 256 byte pieces."""

    texts: tuple[tuple[int, str, float], ...]
    byte_ids: tuple[int, ...]


def read_pieces(model_file: str) -> Pieces:
    """The pieces of a SentencePiece model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    by_byte = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
    if len(by_byte) != 256:
        raise ValueError(f"{model_file} has no pieces for all bytes, so not every text could be encoded")
    ordinary = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    return Pieces(tuple((i, model.id_to_piece(i), model.get_score(i)) for i in ordinary), tuple(by_byte[b] for b in range(256)))


def _automaton(pieces: Iterable[tuple[int, str, float]]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for i, text, score in pieces:
        found.add_word(text, (len(text), i, score))
    found.make_automaton()
    return found


class _Segmented(dict):
    """Packed piece ids by word: computed when first asked for, kept for short words only."""

    def __init__(self, segment: Callable[[str], tuple[int, ...]]):
        self._segment, self._earlier = segment, {}

    def __missing__(self, word: str) -> bytes:
        found = self._earlier.get(word) or array("i", self._segment(word)).tobytes()
        if len(self) >= _REMEMBERED:
            self._earlier = dict(self)
            self.clear()
        if len(word) < 64:
            self[word] = found
        return found


class PieceCodec:
    """Encodes and decodes single texts; built once in each Python worker."""

    def __init__(self, pieces: Pieces):
        self._bytes = pieces.byte_ids
        self._unknown = min((score for *_, score in pieces.texts), default=0.0) - 10
        self._found = _automaton(pieces.texts)
        # A piece that scores no better than other pieces of the same text is never needed.
        self._found = _automaton([p for p in pieces.texts if p[2] > self._search(p[1], len(p[1]))[0]])
        # Pieces with a space mark only at their start cannot reach over the start of the next word.
        self._by_word = not any(re.search(f"[^{SPACE}]{SPACE}", text) for _, text, _ in pieces.texts)
        self._words = _Segmented(self.segment)
        self._mark = array("i", [self._bytes[b] for b in SPACE.encode()]).tobytes()
        self._as_bytes = {i: text.replace(SPACE, " ").encode() for i, text, _ in pieces.texts} | {i: bytes([b]) for b, i in enumerate(pieces.byte_ids)}

    def _search(self, text: str, barred: int = 0) -> tuple[float, list]:
        """The best total score, and by end the last piece of the best way there; no piece of length `barred`."""
        best, last, reached, unknown = [0.0] * (len(text) + 1), [None] * (len(text) + 1), 0, self._unknown
        for end, found in self._found.iter(text):
            while reached <= end:
                best[reached + 1] = best[reached] + unknown
                reached += 1
            length, _, score = found
            total = best[reached - length] + score
            if total > best[reached] and length != barred:
                best[reached], last[reached] = total, found
        return best[reached] + unknown * (len(text) - reached), last

    def segment(self, text: str) -> tuple[int, ...]:
        """Ids of the best segmentation of a text in which spaces are already marked."""
        last = self._search(text)[1]
        ids, at = [], len(text)
        while at:
            if last[at]:
                length, piece, _ = last[at]
                ids.append(piece)
                at -= length
            else:
                ids += [self._bytes[b] for b in reversed(text[at - 1].encode())]
                at -= 1
        return tuple(reversed(ids))

    def encode(self, text: str) -> bytes:
        """The text's piece ids, packed as 32-bit integers."""
        if not text:
            return b""
        # A space mark that stands in the text itself is kept apart from spaces by its bytes.
        parts = [part.replace(" ", SPACE) for part in text.split(SPACE)]
        parts[0] = SPACE + parts[0]
        return self._mark.join(map(self._encode_part, parts))

    def _encode_part(self, part: str) -> bytes:
        return b"".join(map(self._words.__getitem__, _CHUNK.findall(part) if self._by_word else [part]))

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self._as_bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def _codec(pieces: Pieces) -> PieceCodec:
    return PieceCodec(pieces)


def _batched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), _ROWS):
            yield batch.slice(first, _ROWS)


def _id_lists(packed: list[bytes | None]) -> pa.Array:
    """An array of id lists over the packed ids, without an object for each id."""
    ends = np.cumsum([0, *(len(ids or b"") // 4 for ids in packed)], dtype=np.int32)
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids or b"" for ids in packed))])
    return pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array([ids is None for ids in packed], pa.bool_()))


def _encoded(batches: Iterable[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    codec = _codec(pieces)
    for batch in _batched(batches):
        ids = _id_lists([None if t is None else codec.encode(t) for t in batch.column(1).to_pylist()])
        yield pa.record_batch([batch.column(0), ids], ["row", "ids"])


def _decoded(batches: Iterable[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    codec = _codec(pieces)
    for batch in _batched(batches):
        texts = pa.array([None if i is None else codec.decode(i) for i in batch.column(1).to_pylist()], pa.string())
        yield pa.record_batch([batch.column(0), texts], ["row", "text"])


def _both_ways(batches: Iterable[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    """Encodes and decodes in one worker, so the ids cross between Spark and Python only once."""
    codec = _codec(pieces)
    for batch in _batched(batches):
        ids = [None if t is None else codec.encode(t) for t in batch.column(1).to_pylist()]
        texts = pa.array([None if i is None else codec.decode(memoryview(i).cast("i")) for i in ids], pa.string())
        sizes = pa.array([len(i or b"") // 4 for i in ids], pa.int32())
        yield pa.record_batch([batch.column(0), sizes, _id_lists(ids), texts], ["doc_id", "n_ids", "ids", "text"])


def _mapped(df: DataFrame, column: str, function, made: StructField) -> DataFrame:
    others = F.struct(*[F.col(f"`{c}`") for c in df.columns if c != column] or [F.lit(None).alias("none")]).alias("row")
    rows = df.select(others, F.col(f"`{column}`"))
    return rows.mapInArrow(function, StructType([rows.schema["row"], made])).select("row.*", made.name)


def encode_texts(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """The rows with `text` replaced by `ids`. An empty text has no ids, a null text null."""
    docs = docs.drop("ids")
    return _mapped(docs, "text", lambda batches: _encoded(batches, pieces), StructField("ids", ArrayType(IntegerType())))


def decode_ids(tokens: DataFrame, pieces: Pieces) -> DataFrame:
    """The rows with `ids` replaced by `text`, the exact text that was encoded."""
    return _mapped(tokens.drop("text"), "ids", lambda batches: _decoded(batches, pieces), StructField("text", StringType()))


def default_model() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenized(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id, n_ids, ids and the text decoded from them, for every document row."""
    pieces = read_pieces(model_file or default_model())
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _both_ways(batches, pieces), "doc_id long, n_ids int, ids array<int>, text string")
