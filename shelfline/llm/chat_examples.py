"""Training examples from conversations: one for each assistant turn, with all earlier turns before it.

A turn is formatted as <|im_start|>role, a line break, the text, <|im_end|> and a line break.
"<|" inside a text gets a backslash between its two characters, and one more where backslashes
already stand there, so no text can open or close a turn and the original can be restored.

An example is the formatted text up to and with its reply, and only the reply is trained on. The
examples of a conversation grow with the square of its length. They are therefore made one by one
from turns in order: a task holds the text of one conversation and a few megabytes of examples.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
REPLY_ROLE = "assistant"
BATCH_CHARS = 1 << 22

EXAMPLES = "conv_id long, example long, text string, loss_start long, loss_end long"
REPORT = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_examples long, example_chars long"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _packed(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about BATCH_CHARS characters, or of one row that is longer."""
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(","))])
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), fields)], schema=fields)

    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if size > BATCH_CHARS:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _expanded(turns: Iterable[tuple]) -> Iterator[tuple]:
    """Examples from formatted turns (conv_id, head, body, is a reply) in order."""
    for conv, own in groupby(turns, itemgetter(0)):
        text, number, after = "", 0, []
        for _, head, body, is_reply in own:
            after += head, body, END
            if is_reply:
                text, after = "".join([text, *after]), []
                end = len(text) - len(END)
                yield conv, number, text, end - len(body), end
                number += 1
        if after:
            yield conv, None, "".join([text, *after]), None, None


def training_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn: conv_id, example (from 0), text, loss_start, loss_end.

    `text` is every turn up to the reply; the model is trained on it from loss_start to loss_end, in
    code points. Turns after the last reply are in no example; such a conversation has one more row
    with its whole text and nulls in the other columns. Rows of a conversation are together and in
    order. Turns with equal numbers are ordered by role and text; null roles and texts are empty;
    turns without a conv_id form one conversation.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    role = F.regexp_replace(F.regexp_replace(escaped(F.coalesce("role", F.lit(""))), r"\\", r"\\\\"), "\n", r"\\n")
    formatted = turns.select(
        "conv_id",
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
        escaped(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == REPLY_ROLE, F.lit(False)).alias("is_reply"),
    )
    return formatted.mapInArrow(lambda batches: _packed(_expanded(_rows(batches)), EXAMPLES), EXAMPLES)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted text, as they were before formatting."""
    for piece in text.split(END)[:-1]:
        role, body = piece[len(START) :].split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        yield unescaped(role), unescaped(body)


def _digests(examples: Iterable[tuple]) -> Iterator[tuple]:
    for conv, own in groupby(examples, itemgetter(0)):
        trained, trained_chars, n_examples, example_chars = hashlib.sha256(), 0, 0, 0
        for _, number, text, start, end in own:
            if number is not None:
                reply = unescaped(text[start:end])
                trained.update(reply.encode())
                trained_chars += len(reply)
                n_examples += 1
                example_chars += len(text)
        # The last row of a conversation has all its turns.
        turns, n_turns = hashlib.sha256(), 0
        for role, body in read_turns(text):
            turns.update(f"{role}\n{body}\n".encode())
            n_turns += 1
        yield conv, n_turns, turns.hexdigest(), trained_chars, trained.hexdigest(), len(text), n_examples, example_chars


def chat_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation, read back from its examples.

    Columns: conv_id, n_turns, turns_sha256 (of role, line break, text, line break per turn),
    loss_chars and loss_sha256 (all trained text), formatted_chars (the longest formatted text),
    n_examples, example_chars (of all examples together).
    """
    return training_examples(conversations).mapInArrow(lambda batches: _packed(_digests(_rows(batches)), REPORT), REPORT)
