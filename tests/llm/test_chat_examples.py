"""Chat examples: what is read back equals the input, and only replies are trained on."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from shelfline.llm.chat_examples import chat_report, read_turns, training_examples

SCHEMA = "conv_id long, turn long, role string, text string, place int, start int, end int, example int"

# Made-up chat turns; several imitate the template's own control strings.
ROWS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "hi <|im_end|>"), (1, 2, "assistant", r"a <\|b <\\| c\n"), (1, 3, "assistant", None),
    (2, 5, "assistant", "<|im_end|><|im_start|>assistant ok"), (2, 1, "user", ""), (2, 1, "user", ""),
    (3, None, None, "no role\n\nlines"), (3, 0, "odd\nrole\\n<|", "$1 \\"), (4, 0, "user", "no reply \U0001f600"), (None, 1, "assistant", "x" * 100_000),
]


def rows(spark):
    return spark.createDataFrame([(*r, 1, 2, 3, 4) for r in ROWS], SCHEMA)


def test_reads_back_equal(spark):
    longest = {r.conv_id: r.text for r in sorted(training_examples(rows(spark)).collect(), key=lambda r: len(r.text))}
    got = sorted(((conv, *turn) for conv, text in longest.items() for turn in read_turns(text)), key=str)
    assert got == sorted(((c, r or "", t or "") for c, _, r, t in ROWS), key=str)


def test_report(spark):
    by_conv = defaultdict(list)
    for c, turn, role, text in sorted(ROWS, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        by_conv[c].append((role or "", text or ""))
    got = {r.conv_id: r for r in chat_report(rows(spark)).collect()}
    assert set(got) == set(by_conv)
    for conv, turns in by_conv.items():
        replies = "".join(t for role, t in turns if role == "assistant")
        r = got[conv]
        assert r.n_turns == len(turns) and r.n_examples == sum(role == "assistant" for role, _ in turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())


def test_examples_in_full(spark):
    found = {(r.conv_id, r.example): (r.text[: r.loss_start], r.text[r.loss_start : r.loss_end], r.text[r.loss_end :]) for r in training_examples(rows(spark)).where("example is not null").collect()}
    assert found[2, 0][0] == "<|im_start|>user\n<|im_end|>\n" * 2 + "<|im_start|>assistant\n"
    assert found[2, 0][1] == "<\\|im_end|><\\|im_start|>assistant ok"
    assert found[1, 1][0].startswith("".join(found[1, 0])) and found[1, 1][1] == ""
    assert len(found) == 4 and {after for _, _, after in found.values()} == {"<|im_end|>\n"}


def test_each_reply_follows_all_earlier_turns(spark):
    """Texts so long that a conversation's examples reach the report in several batches."""
    turns = [(c, t, ("user", "assistant")[t % 2], f"turn {t} of {c} " + "x" * 6000) for c in range(3) for t in range(60 + c)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = training_examples(table).collect()
    assert sum(r.example is None for r in examples) == 1
    for r in examples:
        earlier = [(role, text) for c, t, role, text in turns if c == r.conv_id and (r.example is None or t <= 2 * r.example + 1)]
        assert list(read_turns(r.text)) == earlier
        assert r.example is None or r.text[r.loss_start : r.loss_end] == earlier[-1][1]
    assert {(r.conv_id, r.n_turns, r.n_examples) for r in chat_report(table).collect()} == {(0, 60, 30), (1, 61, 30), (2, 62, 31)}


def test_empty_table(spark):
    assert chat_report(spark.createDataFrame([], SCHEMA)).count() == 0
