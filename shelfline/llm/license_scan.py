"""Licence notices in documents: a trained paragraph classifier, confirmed against templates.

The classifier is a multinomial logistic regression over word pairs. It learns the licence families
from varied copies of the notices below and the class "unknown" from paragraphs of the corpus
itself. The probability a family must reach is calibrated on paragraphs and notices kept out of
training. A paragraph that reaches it is then compared with the family's templates and reported
only if it has enough of one template's wording.

A paragraph is a line, or neighbouring lines over which a notice is wrapped. Comment marks have no
words, so they neither part a wrapped notice nor join two paragraphs.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import text_or_empty

#: Paragraphs of the corpus that stand for "unknown" in training and calibration, at most.
BACKGROUND = 6_000
COPIES = 60
FALSE_NOTICES = 0.001
SHARED_WORDING = 0.6

#: Usual notices by licence family.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "public-domain": ["This work is in the public domain.", "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0."],
    "proprietary": ["All rights reserved.", "No part of this publication may be reproduced without the prior written permission of the publisher."],
}
FAMILIES = [*TEMPLATES]
_WORD = re.compile(r"\w+")


def word_pairs(paragraph: str) -> list[tuple[str, str]]:
    """Neighbouring words in lower case; the first and last are paired with the paragraph's edges."""
    words = _WORD.findall(paragraph.lower())
    return list(zip(["", *words], [*words, ""])) if words else []


class NoticeModel:
    """Weights by word pair, the calibrated level, and the templates' wording."""

    def __init__(self, background: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.templates = [(k, frozenset(_inner(word_pairs(t)))) for k, family in enumerate(FAMILIES) for t in TEMPLATES[family]]
        notices = [(k, copy) for k, family in enumerate(FAMILIES) for t in TEMPLATES[family] for copy in _varied(t, rng)]
        self.wording = defaultdict(list)
        for t, (_, pairs) in enumerate(self.templates):
            for pair in pairs:
                self.wording[pair].append(t)
        self.wording = dict(self.wording)
        usual = [(len(FAMILIES), p) for p in background if self.likeness(p, None) < SHARED_WORDING and not self.fragment(p)]
        names = sorted({pair for _, t in notices for pair in word_pairs(t)})
        self.column = {pair: i for i, pair in enumerate(names)}
        examples = notices + usual
        places = rng.permutation(len(examples))
        cut = len(places) * 3 // 4
        self.weights = self._fit([examples[i] for i in places[:cut]])
        kept_out = [examples[i] for i in places[cut:]]
        unknown = sorted(max(self.probabilities(t)[:-1]) for k, t in kept_out if k == len(FAMILIES))
        allowed = int(len(unknown) * FALSE_NOTICES)
        self.level = max(0.5, unknown[-1 - allowed] + 1e-6 if unknown else 0.5)

    def _fit(self, examples: list[tuple[int, str]], steps: int = 300) -> np.ndarray:
        classes = np.array([k for k, _ in examples])
        hits = [[self.column[p] for p in set(word_pairs(t)) if p in self.column] for _, t in examples]
        row, column = np.repeat(np.arange(len(hits)), [len(h) for h in hits]), np.array([c for h in hits for c in h], int)
        weights = np.zeros((len(self.column) + 1, len(FAMILIES) + 1))
        target = np.eye(len(FAMILIES) + 1)[classes]
        share = 1 / np.maximum(1, np.bincount(classes, minlength=len(FAMILIES) + 1))[classes][:, None]
        for _ in range(steps):
            scores = np.tile(weights[-1], (len(examples), 1))
            np.add.at(scores, row, weights[column])
            odds = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - target) * share
            slope = 1e-4 * weights
            np.add.at(slope, column, error[row])
            slope[-1] += error.sum(axis=0)
            weights -= 0.5 * slope
        return weights

    def probabilities(self, paragraph: str, pairs: list[tuple[str, str]] | None = None) -> np.ndarray:
        hits = [self.column[p] for p in set(word_pairs(paragraph) if pairs is None else pairs) if p in self.column]
        scores = self.weights[-1] + self.weights[hits].sum(axis=0)
        odds = np.exp(scores - scores.max())
        return odds / odds.sum()

    def likeness(self, paragraph: str, family: int | None) -> float:
        """The largest share of a template's word pairs that the paragraph has, for one family or all."""
        own = set(_inner(word_pairs(paragraph)))
        return max(len(own & t) / len(t) for k, t in self.templates if family in (None, k))

    def fragment(self, line: str) -> bool:
        """Whether a line is mostly a template's wording, as a line of a wrapped notice is."""
        own = set(_inner(word_pairs(line)))
        return any(len(own & t) >= max(4, SHARED_WORDING * len(own)) for _, t in self.templates)

    def wrapped(self, lines: list[str]) -> Iterator[tuple[int, int]]:
        """First and last line of each place where a template's wording runs over several lines."""
        hits, at, last = defaultdict(list), 0, None
        for i, line in enumerate(lines):
            words = _WORD.findall(line.lower())
            if not words:
                last = None
                at += 2 * max(len(t) for _, t in self.templates)
                continue
            for j, word in enumerate(words):
                for t in self.wording.get((last, word), ()):
                    hits[t].append((at + j, i - (j == 0), i, (last, word)))
                last = word
            at += len(words)
        for t, found in hits.items():
            size = len(self.templates[t][1])
            if len({pair for *_, pair in found}) >= SHARED_WORDING * size:
                yield from _dense(found, size)

    def notices(self, text: str) -> list[tuple[int, int, str, float, float]]:
        """Start, end, family, probability and likeness of each notice, by place.

        A notice in one line is part of a wrapped one of its family around it.
        """
        lines, starts = text.split("\n"), [0]
        for line in lines:
            starts.append(starts[-1] + len(line) + 1)
        found = [(i, i, *notice) for i, line in enumerate(lines) if (notice := self.notice(line))]
        for first, last in sorted(set(self.wrapped(lines)), key=lambda w: (w[0] - w[1], w)) if len(lines) > 1 else ():
            notice = self.notice("\n".join(lines[first : last + 1]))
            if notice and not any(a < b and a <= last and first <= b and family == notice[0] for a, b, family, *_ in found):
                found = [f for f in found if not (first <= f[0] and f[1] <= last and f[2] == notice[0])]
                found.append((first, last, *notice))
        return [(starts[a], starts[b + 1] - 1, *notice) for a, b, *notice in sorted(found)]

    def notice(self, paragraph: str) -> tuple[str, float, float] | None:
        """Family, probability and likeness of a paragraph that is a licence notice."""
        pairs = word_pairs(paragraph)
        if self.column.keys().isdisjoint(pairs):
            return None
        odds = self.probabilities(paragraph, pairs)
        family = int(odds[:-1].argmax())
        if odds[family] < self.level:
            return None
        likeness = self.likeness(paragraph, family)
        return (FAMILIES[family], float(odds[family]), likeness) if likeness >= SHARED_WORDING else None


def _inner(pairs: list[tuple[str, str]]) -> list[tuple[str, str]]:
    return pairs[1:-1]


def _dense(found: list[tuple], size: int) -> Iterator[tuple[int, int]]:
    """Lines of the stretches, at most twice a template long, that hold enough of its word pairs."""
    i = 0
    while i < len(found):
        seen, end, best = set(), i, i
        while end < len(found) and found[end][0] - found[i][0] < 2 * size:
            if found[end][3] not in seen:
                seen.add(found[end][3])
                best = end
            end += 1
        if len(seen) < SHARED_WORDING * size:
            i += 1
            continue
        while any(found[i][3] == pair for *_, pair in found[i + 1 : best + 1]):
            i += 1
        if found[i][1] < found[best][2]:
            yield found[i][1], found[best][2]
        i = best + 1


def _varied(template: str, rng: np.random.Generator) -> Iterator[str]:
    """Copies of a notice with words left out or other text around it."""
    words = template.split()
    for _ in range(COPIES):
        kept = [w for w in words if rng.random() > 0.08] or words
        yield " ".join([*["copyright"] * int(rng.integers(0, 2)), *kept, *["2024"] * int(rng.integers(0, 2))])


def train(docs: DataFrame) -> NoticeModel:
    """Fit on the templates and at most BACKGROUND paragraphs of the corpus, chosen by hash.

    Lines are drawn where they are read, so about as many as are used reach the driver.
    """
    lines = docs.select("doc_id", F.posexplode(F.split(text_or_empty(), "\n")).alias("place", "line")).where("length(line) between 1 and 10000")
    draw = F.pmod(F.xxhash64("doc_id", "place", "line"), F.lit(1 << 40))
    drawn = lines.where(draw < int((1 << 40) * min(1.0, BACKGROUND / max(lines.count(), 1))))
    sample = drawn.orderBy(F.xxhash64("doc_id", "place"), "line").limit(BACKGROUND).select("line").collect()
    return NoticeModel([r.line for r in sample])


_NOTICES = 0.001
SHARED_WORDING = 0.6

#: Usual notices by licence family.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "public-domain": ["This work is in the public domain.", "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0."],
    "proprietary": ["All rights reserved.", "No part of this publication may be reproduced without the prior written permission of the publisher."],
}
FAMILIES = [*TEMPLATES]
_WORD = re.compile(r"\w+")


def word_pairs(paragraph: str) -> list[tuple[str, str]]:
    """Neighbouring words in lower case; the first and last are paired with the paragraph's edges."""
    words = _WORD.findall(paragraph.lower())
    return list(zip(["", *words], [*words, ""])) if words else []


class NoticeModel:
    """Weights by word pair, the calibrated level, and the templates' wording."""

    def __init__(self, background: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.templates = [(k, frozenset(_inner(word_pairs(t)))) for k, family in enumerate(FAMILIES) for t in TEMPLATES[family]]
        notices = [(k, copy) for k, family in enumerate(FAMILIES) for t in TEMPLATES[family] for copy in _varied(t, rng)]
        self.wording = defaultdict(list)
        for t, (_, pairs) in enumerate(self.templates):
            for pair in pairs:
                self.wording[pair].append(t)
        self.wording = dict(self.wording)
        usual = [(len(FAMILIES), p) for p in background if self.likeness(p, None) < SHARED_WORDING and not self.fragment(p)]
        names = sorted({pair for _, t in notices for pair in word_pairs(t)})
        self.column = {pair: i for i, pair in enumerate(names)}
        examples = notices + usual
        places = rng.permutation(len(examples))
        cut = len(places) * 3 // 4
        self.weights = self._fit([examples[i] for i in places[:cut]])
        kept_out = [examples[i] for i in places[cut:]]
        unknown = sorted(max(self.probabilities(t)[:-1]) for k, t in kept_out if k == len(FAMILIES))
        allowed = int(len(unknown) * FALSE_NOTICES)
        self.level = max(0.5, unknown[-1 - allowed] + 1e-6 if unknown else 0.5)

    def _fit(self, examples: list[tuple[int, str]], steps: int = 300) -> np.ndarray:
        classes = np.array([k for k, _ in examples])
        hits = [[self.column[p] for p in set(word_pairs(t)) if p in self.column] for _, t in examples]
        row, column = np.repeat(np.arange(len(hits)), [len(h) for h in hits]), np.array([c for h in hits for c in h], int)
        weights = np.zeros((len(self.column) + 1, len(FAMILIES) + 1))
        target = np.eye(len(FAMILIES) + 1)[classes]
        share = 1 / np.maximum(1, np.bincount(classes, minlength=len(FAMILIES) + 1))[classes][:, None]
        for _ in range(steps):
            scores = np.tile(weights[-1], (len(examples), 1))
            np.add.at(scores, row, weights[column])
            odds = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - target) * share
            slope = 1e-4 * weights
            np.add.at(slope, column, error[row])
            slope[-1] += error.sum(axis=0)
            weights -= 0.5 * slope
        return weights

    def probabilities(self, paragraph: str, pairs: list[tuple[str, str]] | None = None) -> np.ndarray:
        hits = [self.column[p] for p in set(word_pairs(paragraph) if pairs is None else pairs) if p in self.column]
        scores = self.weights[-1] + self.weights[hits].sum(axis=0)
        odds = np.exp(scores - scores.max())
        return odds / odds.sum()

    def likeness(self, paragraph: str, family: int | None) -> float:
        """The largest share of a template's word pairs that the paragraph has, for one family or all."""
        own = set(_inner(word_pairs(paragraph)))
        return max(len(own & t) / len(t) for k, t in self.templates if family in (None, k))

    def fragment(self, line: str) -> bool:
        """Whether a line is mostly a template's wording, as a line of a wrapped notice is."""
        own = set(_inner(word_pairs(line)))
        return any(len(own & t) >= max(4, SHARED_WORDING * len(own)) for _, t in self.templates)

    def wrapped(self, lines: list[str]) -> Iterator[tuple[int, int]]:
        """First and last line of each place where a template's wording runs over several lines."""
        hits, at, last = defaultdict(list), 0, None
        for i, line in enumerate(lines):
            words = _WORD.findall(line.lower())
            if not words:
                last = None
                at += 2 * max(len(t) for _, t in self.templates)
                continue
            for j, word in enumerate(words):
                for t in self.wording.get((last, word), ()):
                    hits[t].append((at + j, i - (j == 0), i, (last, word)))
                last = word
            at += len(words)
        for t, found in hits.items():
            size = len(self.templates[t][1])
            if len({pair for *_, pair in found}) >= SHARED_WORDING * size:
                yield from _dense(found, size)

    def notices(self, text: str) -> list[tuple[int, int, str, float, float]]:
        """Start, end, family, probability and likeness of each notice, by place.

        A notice in one line is part of a wrapped one of its family around it.
        """
        lines, starts = text.split("\n"), [0]
        for line in lines:
            starts.append(starts[-1] + len(line) + 1)
        found = [(i, i, *notice) for i, line in enumerate(lines) if (notice := self.notice(line))]
        for first, last in sorted(set(self.wrapped(lines)), key=lambda w: (w[0] - w[1], w)) if len(lines) > 1 else ():
            notice = self.notice("\n".join(lines[first : last + 1]))
            if notice and not any(a < b and a <= last and first <= b and family == notice[0] for a, b, family, *_ in found):
                found = [f for f in found if not (first <= f[0] and f[1] <= last and f[2] == notice[0])]
                found.append((first, last, *notice))
        return [(starts[a], starts[b + 1] - 1, *notice) for a, b, *notice in sorted(found)]

    def notice(self, paragraph: str) -> tuple[str, float, float] | None:
        """Family, probability and likeness of a paragraph that is a licence notice."""
        pairs = word_pairs(paragraph)
        if self.column.keys().isdisjoint(pairs):
            return None
        odds = self.probabilities(paragraph, pairs)
        family = int(odds[:-1].argmax())
        if odds[family] < self.level:
            return None
        likeness = self.likeness(paragraph, family)
        return (FAMILIES[family], float(odds[family]), likeness) if likeness >= SHARED_WORDING else None


def _inner(pairs: list[tuple[str, str]]) -> list[tuple[str, str]]:
    return pairs[1:-1]


def _dense(found: list[tuple], size: int) -> Iterator[tuple[int, int]]:
    """Lines of the stretches, at most twice a template long, that hold enough of its word pairs."""
    i = 0
    while i < len(found):
        seen, end, best = set(), i, i
        while end < len(found) and found[end][0] - found[i][0] < 2 * size:
            if found[end][3] not in seen:
                seen.add(found[end][3])
                best = end
            end += 1
        if len(seen) < SHARED_WORDING * size:
            i += 1
            continue
        while any(found[i][3] == pair for *_, pair in found[i + 1 : best + 1]):
            i += 1
        if found[i][1] < found[best][2]:
            yield found[i][1], found[best][2]
        i = best + 1


def _varied(template: str, rng: np.random.Generator) -> Iterator[str]:
    """Copies of a notice with words left out or other text around it."""
    words = template.split()
    for _ in range(COPIES):
        kept = [w for w in words if rng.random() > 0.08] or words
        yield " ".join([*["copyright"] * int(rng.integers(0, 2)), *kept, *["2024"] * int(rng.integers(0, 2))])


def train(docs: DataFrame) -> NoticeModel:
    """Fit on the templates and at most BACKGROUND paragraphs of the corpus, chosen by hash."""
    lines = docs.select("doc_id", F.posexplode(F.split(text_or_empty(), "\n")).alias("place", "line")).where("length(line) between 1 and 10000")
    sample = lines.orderBy(F.xxhash64("doc_id", "place"), "line").limit(BACKGROUND).select("line").collect()
    return NoticeModel([r.line for r in sample])


_NOTICES = "array<struct<start: long, end: long, family: string, probability: double, likeness: double>>"


def _scanned(batches: Iterable[pa.RecordBatch], model: NoticeModel) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("family", pa.string()), ("probability", pa.float64()), ("likeness", pa.float64())]))
    for batch in batches:
        found = []
        for text in batch.column(1).to_pylist():
            found.append([dict(zip(("start", "end", "family", "probability", "likeness"), n)) for n in model.notices(text)])
        yield pa.record_batch([batch.column(0), pa.array(found, kind)], ["doc_id", "notices"])


def license_notices(docs: DataFrame) -> DataFrame:
    """One row per document row: doc_id, families (sorted, comma-joined), n_notices, notices.

    A notice is a line, or the lines it is wrapped over, with its place in code points, family, probability and the
    share of a template's wording it has. Null and empty texts have none.
    """
    model = train(docs)
    own = docs.select("doc_id", text_or_empty().alias("text"))
    found = own.mapInArrow(lambda batches: _scanned(batches, model), f"doc_id long, notices {_NOTICES}")
    families = F.array_join(F.array_sort(F.array_distinct("notices.family")), ",")
    return found.select("doc_id", families.alias("families"), F.size("notices").cast("long").alias("n_notices"), "notices")
