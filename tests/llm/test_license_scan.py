"""Licence notices on texts built for the test and on notices found by their plain wording."""

from __future__ import annotations

import re

from shelfline.llm.license_scan import license_notices

SCHEMA = "doc_id long, text string, notices string, line int, place int"


def test_families_and_ordinary_mentions(spark):
    filler = [f"The committee met on day {i} and talked about the weather of the region." for i in range(300)]
    texts = [
        None, "", "\n\n", "über alles\nReleased under the MIT License.\nmore", "Licensed under the Apache License Version 2.0",
        "He lost his driving license under the bridge of the city.", "The rights of the author are reserved for a later chapter.",
        "All rights reserved.\nLicensed under CC BY-NC 4.0.", "MIT " * 50_000,
    ]
    rows = [(i, t, "n", 1, 2) for i, t in enumerate(texts)] + [(100 + i, t, "n", 1, 2) for i, t in enumerate(filler)]
    got = {r.doc_id: r for r in license_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    families = {i: got[i].families for i in range(len(texts))}
    assert families == {0: "", 1: "", 2: "", 3: "mit", 4: "apache", 5: "", 6: "", 7: "cc-by-nc,proprietary", 8: ""}
    assert [(n.start, n.end) for n in got[3].notices] == [(11, 42)]
    assert not any(got[100 + i].families for i in range(300))


def test_notices_wrapped_over_lines(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are
 * met:"""
    apache = """// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.
// You may obtain a copy of the License at"""
    filler = [f"The committee met on day {i} and talked about the weather of the region." for i in range(300)]
    texts = [mit, gpl, bsd, apache, f"{filler[0]}\n{gpl}\n\n{mit}\n{filler[1]}", "This work is\n\nin the public domain."]
    texts += [part for part in (mit, gpl, bsd) for _ in range(20)]
    rows = [(i, t, "n", 1, 2) for i, t in enumerate([*texts, *filler])]
    got = {r.doc_id: r for r in license_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(got[i].families, got[i].n_notices) for i in range(6)] == [("mit", 1), ("gpl", 1), ("bsd", 1), ("apache", 1), ("gpl,mit", 2), ("", 0)]
    assert got[4].notices[0].start == len(filler[0]) + 1
    assert (got[2].notices[0].start, got[2].notices[0].end) == (0, len(bsd))
    assert not any(got[i].families for i in range(len(texts), len(rows)))


def test_whole_table_finds_the_plain_notices(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    plain = {"apache": "under the Apache License", "mit": "under the MIT License", "gpl": "GNU General Public License", "cc-by-nc": "CC BY-NC", "proprietary": "All rights reserved"}
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in license_notices(docs).collect():
        assert r.families == ",".join(sorted(f for f, words in plain.items() if re.search(words, texts[r.doc_id] or "")))


def test_empty_table(spark):
    assert license_notices(spark.createDataFrame([], SCHEMA)).count() == 0
