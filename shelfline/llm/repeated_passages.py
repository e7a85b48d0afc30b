"""Removal of word passages that occur more than once in a corpus, by seeds and their extension.

Every window of `window` words picks one anchor inside it: the word sequence with the smallest
hash. Equal windows pick equal anchors, so occurrences meet by joining on anchors alone, of which
there are few. Around an anchor that occurs again, the match is extended to both sides as far as
the windows that picked the anchor agree; what windows agree on is a repeat, and adjacent ones
merge into maximal repeats.

Anchors of very common lines would bring a large share of the corpus into one group. The most
common ones are therefore counted first; their windows are matched one by one, spread by their own
hash, and those that one task sees twice are settled there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import row_key, text_or_empty
from shelfline.llm.word_hashes import WordChunk, sequence_hashes, word_chunks

WINDOW = 35
SEED = 10
#: Anchors with more occurrences than this are matched by window, as far as COMMON_MOST of them.
COMMON_FROM = 2_000
COMMON_MOST = 50_000

_PLACE_BITS = 28
_HASH_BYTES = 5
_SETTLED = -1


def _anchor_runs(chunk: WordChunk, window: int) -> tuple[np.ndarray, ...] | None:
    """Windows of a chunk and, per stretch of windows with one anchor: first, length, anchor place, anchor hash."""
    rows = np.repeat(np.arange(len(chunk.offsets) - 1), np.diff(chunk.offsets))
    starts = np.arange(max(0, len(chunk.hashes) - window + 1))
    starts = starts[starts + window <= chunk.offsets[rows[starts] + 1]] if len(starts) else starts
    if not len(starts):
        return None
    seed = min(SEED, window)
    seeds = sequence_hashes(chunk.hashes, seed)
    mask = np.uint64((1 << _PLACE_BITS) - 1)
    keys = (seeds & ~mask) | (mask - np.arange(len(seeds), dtype=np.uint64))
    least, span, reach = keys, 1, window - seed + 1
    while span * 2 <= reach:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < reach:
        least = np.minimum(least[: len(least) - (reach - span)], least[reach - span :])
    places = (mask - (least[starts] & mask)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(places) != 0) | (np.diff(starts) != 1)
    first = np.flatnonzero(new)
    return starts, rows, first, np.diff(np.append(first, len(starts))), places[first], seeds[places[first]]


def _anchors(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in word_chunks(batch.column(0)):
            if found := _anchor_runs(chunk, window):
                yield pa.record_batch([pa.array(found[5].view(np.int64))], ["anchor"])


def _occurrences(batches: Iterable[pa.RecordBatch], window: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows (anchor, lead, key, start, windows): the windows of one anchor occurrence as 5-byte hashes.

    A window of a common anchor makes a row of its own. Its second and later occurrences in this
    task are known to be repeats, as is then the first; they leave with lead -1.
    """
    seen: dict[int, tuple[int, int] | None] = {}
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for chunk in word_chunks(batch.column(1)):
            if not (found := _anchor_runs(chunk, window)):
                continue
            starts, rows, first, lengths, places, anchors = found
            hashes = sequence_hashes(chunk.hashes, window)[starts]
            row = rows[starts[first]]
            row_keys, begin = keys[chunk.first_row + row], starts[first] - chunk.offsets[row]
            lead = places - starts[first]
            usual = ~np.isin(anchors, common)
            kept = np.repeat(usual, lengths)
            yield _batch(anchors[usual], lead[usual], row_keys[usual], begin[usual], lengths[usual], hashes[kept])
            if usual.all():
                continue
            ahead, settled = [], []
            at = np.flatnonzero(~kept)
            run = np.repeat(np.arange(len(first)), lengths)[at]
            for hashed, key, start in zip(hashes[at].tolist(), row_keys[run].tolist(), (begin[run] + at - first[run]).tolist()):
                if hashed not in seen:
                    seen[hashed] = (key, start)
                    ahead.append((hashed, key, start))
                else:
                    if earlier := seen[hashed]:
                        settled.append((hashed, *earlier))
                        seen[hashed] = None
                    settled.append((hashed, key, start))
            for lead_value, found_rows in ((0, ahead), (_SETTLED, settled)):
                if found_rows:
                    own = np.array([x[0] for x in found_rows], np.uint64)
                    spread = own if lead_value == 0 else own + np.arange(len(own), dtype=np.uint64)
                    yield _batch(spread, np.full(len(own), lead_value), np.array([x[1] for x in found_rows]), np.array([x[2] for x in found_rows]), np.ones(len(own), np.int64), own)


def _batch(anchors, lead, keys, begin, lengths, hashes) -> pa.RecordBatch:
    packed = np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES])
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32) * _HASH_BYTES
    windows = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(packed)])
    return pa.record_batch([pa.array(anchors.view(np.int64)), pa.array(lead.astype(np.int16)), pa.array(keys.astype(np.int64)), pa.array(begin.astype(np.int32)), windows], ["anchor", "lead", "key", "start", "windows"])


def _agreeing(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Stretches of words covered by windows that occur again; batches come sorted by anchor."""
    names = ["anchor", "lead", "key", "start", "windows"]
    held: list[pa.RecordBatch] = []
    for batch in batches:
        anchors = batch.column(0).to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
        if cut or (held and len(anchors) and held[-1].column(0)[-1].as_py() != anchors[0]):
            yield _repeats(pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks(), window)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _repeats(pa.Table.from_batches(held).select(names).combine_chunks(), window)


def _repeats(rows: pa.Table, window: int) -> pa.RecordBatch:
    anchors, lead, keys, start = (rows.column(i).to_numpy() for i in range(4))
    column = rows.column(4).combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) and column.num_chunks else column
    if not len(anchors):
        return pa.record_batch([pa.array([], pa.int64()), pa.array([], pa.int32()), pa.array([], pa.int32())], ["key", "start", "end"])
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    packed = np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]].reshape(-1, _HASH_BYTES)
    lengths = np.diff(ends) // _HASH_BYTES
    hashes = np.zeros((len(packed), 8), np.uint8)
    hashes[:, :_HASH_BYTES] = packed
    run = np.repeat(np.arange(len(anchors)), lengths)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    group = np.cumsum(np.concatenate([[0], np.diff(anchors) != 0])).astype(np.uint64)
    # An anchor's place in its window is a function of the window's words, so equal windows agree in it too.
    place = (lead[run] - offset * (lead[run] >= 0)).astype(np.int64) + 1
    order = np.lexsort((hashes.view("<u8").ravel(), place, group[run]))
    same = np.zeros(len(order) + 1, bool)
    a, b = order[:-1], order[1:]
    same[1:-1] = (hashes.view("<u8").ravel()[a] == hashes.view("<u8").ravel()[b]) & (place[a] == place[b]) & (group[run[a]] == group[run[b]])
    repeated = np.zeros(len(order), bool)
    repeated[order] = same[1:] | same[:-1]
    repeated |= lead[run] == _SETTLED
    at = np.flatnonzero(repeated)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(run[at]) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    begin = start[run] + offset
    return pa.record_batch([pa.array(keys[run[at[first]]]), pa.array(begin[at[first]].astype(np.int32)), pa.array((begin[at[last]] + window).astype(np.int32))] if len(at) else [pa.array([], pa.int64()), pa.array([], pa.int32()), pa.array([], pa.int32())], ["key", "start", "end"])


def repeated_spans(docs: DataFrame, window: int = WINDOW, common_from: int = COMMON_FROM) -> DataFrame:
    """Word stretches (key, start, end) of `docs` (key, text) covered by windows that occur again.

    Stretches of one key may overlap or touch. Texts shorter than a window have none.
    """
    texts = docs.select("text")
    counts = texts.mapInArrow(lambda batches: _anchors(batches, window), "anchor long").groupBy("anchor").count()
    most = counts.where(F.col("count") > common_from).orderBy(F.desc("count"), "anchor").limit(COMMON_MOST).collect()
    common = np.array([r.anchor for r in most], np.int64).view(np.uint64)
    found = docs.select("key", "text").mapInArrow(lambda batches: _occurrences(batches, window, common), "anchor long, lead short, key long, start int, windows binary")
    grouped = found.repartition("anchor").sortWithinPartitions("anchor")
    return grouped.mapInArrow(lambda batches: _agreeing(batches, window), "key long, start int, end int")


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = (text.as_py() or "").encode().split()
            kept, at = [], 0
            for span in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                kept += words[at : span[0]]
                at = max(at, span[1])
            kept += words[at:]
            joined = b" ".join(kept)
            out.append((len(words), len(words) - len(kept), joined.decode(), hashlib.sha256(joined).hexdigest()))
        columns = list(zip(*out)) or [[], [], [], []]
        types = (pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])


def without_repeats(docs: DataFrame, window: int = WINDOW, common_from: int = COMMON_FROM) -> DataFrame:
    """Each document without the words that a repeated window covers.

    Columns: doc_id, n_words, n_removed, kept_text (kept words joined by one space), kept_sha256.
    Words are runs of characters other than space and \\t\\n\\v\\f\\r. A null text has none. Repeated
    rows of a document count as occurrences of each other; every input row gives one row.
    """
    own = docs.select("doc_id", text_or_empty().alias("text")).withColumn("key", row_key("doc_id", "text"))
    spans = repeated_spans(own, window, common_from).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = own.join(spans, "key", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
