"""Token alignment against a plain merge of both token sequences, text by text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from shelfline.llm.token_alignment import LANE_BYTES, aligned_tokens, alignment_report, shared_ends

TEXTS = [
    None,
    "",
    " ",
    "a",
    "Plain words, twice. Plain words, twice.",
    "Zażółć gęślą jaźń ▁ mark, <s> and <|endoftext|> and <0x41>",
    "emoji 👩‍👩‍👧 \x00 zero\tand\r\nlines  ",
    "x" * 5_000,
    " " * 3_000 + "end",
    "many words of one long text " * 3_000,
    "Plain words, twice. Plain words, twice.",
]


#: Byte-level vocabularies write a visible character for itself and the others as U+0100 and on.
VISIBLE = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
BYTE_OF = {chr(b): b for b in VISIBLE} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}


def groups(text, a, b):
    """Groups of (A ids, B ids) by walking along both sequences."""
    if not text:
        return []
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    spelled_a = [bytes(BYTE_OF[c] for c in a.id_to_token(i)) for i in ids_a]
    spelled_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    whole = b" " + text.encode()
    if b"".join(spelled_a) != whole or b"".join(spelled_b) != whole:
        return []
    ends_a, ends_b = np.cumsum([len(t) for t in spelled_a]), np.cumsum([len(t) for t in spelled_b])
    found, i, j = [], 0, 0
    for end in sorted(set(ends_a.tolist()) & set(ends_b.tolist())):
        m, n = int(np.searchsorted(ends_a, end)) + 1, int(np.searchsorted(ends_b, end)) + 1
        found.append((ids_a[i:m], ids_b[j:n]))
        i, j = m, n
    return found


def test_report_matches_a_plain_merge(spark):
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, "no id", "x", 1)], "doc_id long, text string, n_a string, links int")
    want = {i: groups(t, a, b) for i, t in [*enumerate(TEXTS), (None, "no id")]}
    links = {i: [(x[-1], y[-1]) for x, y in own] for i, own in want.items()}
    count = Counter(pair for own in links.values() for pair in own)
    highest = Counter()
    for (_, y), n in count.items():
        highest[y] = max(highest[y], n)
    got = {r.doc_id: r for r in alignment_report(docs).collect()}
    assert len(got) == len(want)
    for i, own in want.items():
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in own)
        assert got[i].groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if own else "")
        assert got[i].n_a == sum(len(x) for x, _ in own) and got[i].n_b == sum(len(y) for _, y in own)
        assert got[i].n_groups == got[i].n_links == len(own)
        assert got[i].count_sum == sum(count[p] for p in links[i])
        assert got[i].n_best == sum(count[p] == highest[p[1]] for p in links[i])
    assert sum(map(bool, want.values())) >= 8
    for r in aligned_tokens(docs).collect():
        split = lambda ids, lasts: [ids[x + 1 : y + 1] for x, y in zip([-1, *lasts], lasts)]
        assert list(zip(split(r.ids_a, r.last_a), split(r.ids_b, r.last_b))) == want[r.doc_id]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment_report(docs).count() == aligned_tokens(docs).count() == 0


def test_shared_ends_of_random_sequences():
    rng = np.random.default_rng(5)
    for size in (1, 40, 5 * LANE_BYTES):
        bounds = np.array([0, size, size, 3 * size])
        ends = [np.unique(np.append(rng.integers(1, 3 * size + 1, size), bounds[1:])) for _ in range(2)]
        x, y = shared_ends(*ends, bounds)
        both = np.intersect1d(*ends)
        assert (ends[0][x] == both).all() and (ends[1][y] == both).all()
