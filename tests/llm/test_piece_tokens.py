"""Piece encoding: exact round trips, and segmentations against a search of all of them."""

from __future__ import annotations

import os
import sys
from itertools import product

import pytest

from shelfline.llm.piece_tokens import PieceCodec, Pieces, _Segmented, decode_ids, default_model, encode_texts, read_pieces, tokenized

SCHEMA = "doc_id long, text string, ids string, kept int, row int"


def test_best_segmentation():
    texts = [(1, "a", -3.0), (2, "b", -3.0), (3, "ab", -4.0), (4, "ba", -3.5), (5, "aba", -8.0), (6, "▁", -2.0), (7, "▁a", -2.5), (8, "bb", -5.9)]
    codec = PieceCodec(Pieces(tuple(texts), tuple(range(100, 356))))
    score = {i: s for i, _, s in texts}
    piece = {t: i for i, t, _ in texts}

    def best(text):
        if not text:
            return 0.0
        return max((score[piece[text[:k]]] + best(text[k:]) for k in range(1, 4) if text[:k] in piece and k <= len(text)), default=-1e9)

    for size in range(1, 8):
        for letters in product("ab▁", repeat=size):
            text = "".join(letters)
            assert sum(score[i] for i in codec.segment(text)) == pytest.approx(best(text))


def test_remembered_words_take_little_memory():
    words = _Segmented(lambda word: (1, 2))
    for i in range(450_000):
        words[str(i)]
    kept = [*words.items(), *words._earlier.items()]
    assert sum(sys.getsizeof(word) + sys.getsizeof(ids) for word, ids in kept) < 25_000_000


def test_round_trip(spark):
    texts = [None, "", " ", "  a  b ", "▁x ▁", "é\n\t\x00\U0001f600 <s></s><0x0A>", "word " * 50_000, "x" * 100_000, "́‍梦梦"]
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA)
    pieces = read_pieces(default_model())
    encoded = encode_texts(docs, pieces)
    assert encoded.columns == ["doc_id", "kept", "row", "ids"]
    assert {r.doc_id: r.text for r in decode_ids(encoded, pieces).collect()} == dict(enumerate(texts))
    assert {r.doc_id: r.text for r in tokenized(docs).collect()} == dict(enumerate(texts))
    assert tokenized(docs.limit(0)).count() == 0


def test_whole_table(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    out = tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert out.join(docs.select("doc_id", docs.text.alias("own")), "doc_id").where("text <=> own").count() == docs.count()
