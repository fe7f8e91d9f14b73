"""License notices in documents, found by patience alignment.

A notice can be changed a little: a word added, left out or replaced. Stretches
of a text that hold enough of a template's words are aligned with it: words that
occur once in both are anchors, the longest run of anchors in the same order is
kept, and the gaps between them are aligned in the same way. The share of the
template's words that the alignment covers decides. Words that tell licenses
apart, such as a version, must be the same in both, with none added.

Templates are the short notices, the headers of source files and the whole
license texts. A text is aligned with those whose words it holds close together.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm.frames import Shared, map_batches, read
from packline.llm.wordhash import ALNUM, words_of

COVERAGE = 0.85
# A stretch of text is at most this many times as long as the template.
SPREAD = 1.5

# Words that tell one license from another; a version's ".0" is often left out.
DECIDING = "1 2 3 4 5 6 7 8 9 nc nd sa noncommercial noderivatives noderivs sharealike lesser affero"

# Notices by which texts name their license, as the licenses' own instructions word them.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "reserved": "All rights reserved",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3",
}
_GNU = "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
# Headers of source files, as the licenses' own instructions word them.
HEADERS = {
    "GPL-2.0-header": "This program " + _GNU.format("General Public License", "2"),
    "GPL-3.0-header": "This program " + _GNU.format("General Public License", "3"),
    "LGPL-2.0-header": "This library " + _GNU.format("Library General Public License", "2"),
    "LGPL-2.1-header": "This library " + _GNU.format("Lesser General Public License", "2.1"),
    "LGPL-3.0-header": "This library " + _GNU.format("Lesser General Public License", "3"),
    "AGPL-3.0-header": "This program " + _GNU.format("Affero General Public License", "3"),
    "MPL-2.0-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at",
    "Apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
}


def license_texts() -> dict[str, str]:
    """The whole texts of licenses, named like ``GPL-3.0-full-text``."""
    files = (file for file in (resources.files("packline.llm") / "license_texts").iterdir() if file.name.endswith(".txt"))
    return {file.name.removesuffix(".txt") + "-full-text": file.read_text("utf-8") for file in sorted(files, key=lambda file: file.name)}


class Template(NamedTuple):
    name: str
    words: np.ndarray
    exact: list[int] | None  # its deciding words; None for a whole license text, which says enough without


class Templates:
    """Templates with an index of their words."""

    def __init__(self, notices: dict[str, str], texts: dict[str, str]) -> None:
        with np.errstate(over="ignore"):
            found = list(words_of(pa.array([*notices.values(), *texts.values(), DECIDING], pa.string()), ALNUM))
        *hashes, apart = [words.hashes[a:b] for words in found for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        self.deciding = frozenset(apart.tolist())
        named = [(name, own, i < len(notices)) for i, (name, own) in enumerate(zip([*notices, *texts], hashes, strict=True)) if len(own)]
        self.all = [Template(name, own, [word for word in own.tolist() if word in self.deciding] if short else None) for name, own, short in named]
        self.vocabulary = np.unique(np.concatenate([*(t.words for t in self.all), np.zeros(1, np.uint64)]))
        self.holds = np.stack([np.isin(self.vocabulary, t.words) for t in self.all], axis=1) if self.all else np.zeros((len(self.vocabulary), 0), bool)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest choice of ``pairs``, sorted by their first number, whose second numbers rise."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1], piles[pile : pile + 1] = [b], [i]
    found, i = [], piles[-1] if piles else -1
    while i >= 0:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


def align(text: Sequence[int], template: Sequence[int]) -> list[tuple[int, int]]:
    """Pairs of equal words of both, in order."""
    found, left = [], [(0, len(text), 0, len(template))]
    while left:
        a, b, c, d = left.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        once, place = Counter(text[a:b]), {word: i for i, word in enumerate(template[c:d], c)}
        known = Counter(template[c:d])
        anchors = _longest_rising([(i, place[w]) for i, w in enumerate(text[a:b], a) if once[w] == 1 and known[w] == 1])
        found += anchors
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            left += [(i + 1, j, k + 1, m) for (i, k), (j, m) in zip(edges[:-1], edges[1:], strict=True) if i + 1 < j and k + 1 < m]
    return sorted(found)


def notices_in(hashes: np.ndarray, templates: Templates, least: float = COVERAGE) -> list[tuple[str, float, int, int]]:
    """Notices in one text: name, coverage, first word and number of words; the fullest one at each place."""
    found = []
    at = np.minimum(np.searchsorted(templates.vocabulary, hashes), len(templates.vocabulary) - 1)
    known = np.flatnonzero(templates.vocabulary[at] == hashes)
    holds = templates.holds[at[known]]
    for (name, template, exact), held, n in zip(templates.all, holds.T, holds.sum(axis=0), strict=True):
        need, reach = int(np.ceil(least * len(template))), int(SPREAD * len(template))
        if n < need:
            continue
        places = known[held]
        full = np.flatnonzero(places[need - 1 :] - places[: len(places) - need + 1] < reach)
        # Long templates are tried at every eighth of their length, on a stretch that is longer by as much.
        step, done = len(template) // 8 if exact is None else 0, -1
        for start in places[full]:
            if start <= done:
                continue
            stretch = hashes[start : start + reach + step].tolist()
            pairs = align(stretch, template.tolist())
            done = start + step - 1
            if len(pairs) >= need:
                first, last = pairs[0][0], pairs[-1][0]
                if exact is not None and [word for word in stretch[first : last + 1] if word in templates.deciding] != exact:
                    continue
                found.append((len(pairs), len(pairs) / len(template), int(start + first), last - first + 1, name))
                done = start + last
    kept: list[tuple[str, float, int, int]] = []
    for _, coverage, start, length, name in sorted(found, key=lambda x: (-x[1] * x[0], x[2], x[4])):
        if all(start >= s + n or s >= start + length for _, _, s, n in kept):
            kept.append((name, coverage, start, length))
    return sorted(kept, key=lambda x: x[2])


def license_notices(documents: DataFrame, notices: dict[str, str] = NOTICES | HEADERS, texts: dict[str, str] | None = None, least: float = COVERAGE) -> DataFrame:
    """The notices in each row of ``documents``, and the whole license ``texts`` (by default those of the package).

    Returns ``doc_id`` and ``notices``, an array of ``license``, ``coverage``,
    ``start`` (index of the first word) and ``n_words``, in the order of the
    text. Words are lower-cased runs of letters, digits and non-ASCII
    characters. Null and empty texts have none. Other columns are not read.
    """
    shared = Shared(documents.sparkSession, Templates(notices, license_texts() if texts is None else texts))
    fields = ("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("n_words", pa.int64())

    def task(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, templates = [], shared.value
        for words in words_of(batch.column("text"), ALNUM):
            bounds = words.bounds
            some = np.concatenate(([0], np.cumsum(np.isin(words.hashes, templates.vocabulary))))[bounds]
            for a, b, n in zip(bounds[:-1], bounds[1:], np.diff(some), strict=True):
                rows.append([dict(zip(("license", "coverage", "start", "n_words"), x, strict=True)) for x in notices_in(words.hashes[a:b], templates, least)] if n else [])
        yield pa.record_batch([batch.column("doc_id"), pa.array(rows, pa.list_(pa.struct(fields)))], ["doc_id", "notices"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return map_batches(rows, task, "doc_id long, notices array<struct<license: string, coverage: double, start: long, n_words: long>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of the whole ``documents`` table."""
    return license_notices(read(spark, folder, "documents")).select("doc_id", F.size("notices").alias("n_notices"), "notices")
