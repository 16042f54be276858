"""Find license notices by patience alignment.

Words that are unique both in a stretch of text and in a notice's template
are anchors.  The longest run of anchors in the same order is kept, and the
gaps between them are aligned the same way.  The share of the template that
is matched is the coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from .words import ALPHANUMERIC, Words, with_column

NOTICES = {
    "AGPL-3.0": "This work is licensed under the [GNU Affero General Public License version 3].",
    "Apache-2.0": "Licensed under the [Apache License, Version 2.0].",
    "Apache-2.0-header": "Licensed under the [Apache License, Version 2.0] (the \"License\"); you may not use this file except "
                         "in compliance with the License. You may obtain a copy of the License at",
    "BSD": "Released under the [BSD License].",
    "BSD-2-Clause": "Released under the [BSD 2-Clause License].",
    "BSD-3-Clause": "Released under the [BSD 3-Clause License].",
    "BSD-grant": "[Redistribution and use in source and binary forms], with or without modification, are permitted provided that "
                 "the following conditions are met",
    "CC-BY-4.0": "Licensed under [CC BY 4.0].",
    "CC-BY-NC-4.0": "Licensed under [CC BY-NC 4.0].",
    "CC-BY-NC-ND-4.0": "Licensed under [CC BY-NC-ND 4.0].",
    "CC-BY-NC-SA-4.0": "Licensed under [CC BY-NC-SA 4.0].",
    "CC-BY-ND-4.0": "Licensed under [CC BY-ND 4.0].",
    "CC-BY-SA-4.0": "Licensed under [CC BY-SA 4.0].",
    "CC0-1.0": "Released under [CC0 1.0].",
    "EPL-2.0": "Licensed under the [Eclipse Public License, version 2.0].",
    "GPL-2.0": "This work is licensed under the [GNU General Public License, version 2].",
    "GPL-2.0-header": "under the terms of the [GNU General Public License] as published by the Free Software Foundation; "
                      "either [version 2] of the License",
    "GPL-3.0": "This work is licensed under the [GNU General Public License, version 3].",
    "GPL-3.0-header": "under the terms of the [GNU General Public License] as published by the Free Software Foundation, "
                      "either [version 3] of the License",
    "ISC": "Released under the [ISC License].",
    "ISC-grant": "[Permission to use, copy, modify, and/or distribute this software] for any purpose with or without fee is "
                 "hereby granted",
    "LGPL-2.1": "This work is licensed under the [GNU Lesser General Public License, version 2.1].",
    "LGPL-3.0": "This work is licensed under the [GNU Lesser General Public License, version 3].",
    "MIT": "Released under the [MIT License].",
    "MIT-grant": "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "MPL-2.0": "Licensed under the [Mozilla Public License, Version 2.0].",
    "Unlicense": "This is [free and unencumbered software] released into the public domain.",
}
"""Short license notices by name; callers may pass their own.

The words in brackets tell a license from all others.  They must all occur, side by side.
"""

COVERAGE = 0.8
"""Share of a template's words that a notice must match."""

FOUND = ArrayType(StructType([StructField("license", StringType()), StructField("coverage", DoubleType()),
                              StructField("first_word", LongType()), StructField("end_word", LongType())]))


def longest_rising(values: list[int]) -> list[int]:
    """Indexes of a longest strictly rising subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before = [-1] * len(values)
    for k, value in enumerate(values):
        pile = bisect_left(tops, value)
        before[k] = piles[pile - 1] if pile else -1
        if pile == len(tops):
            tops.append(value)
            piles.append(k)
        else:
            tops[pile], piles[pile] = value, k
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(k)
        k = before[k]
    return out[::-1]


def align(template: list, text: list) -> list[tuple[int, int]]:
    """Matched (template position, text position) pairs, both rising."""
    matched, gaps = [], [(0, len(template), 0, len(text))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and template[a] == text[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and template[b - 1] == text[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        ours, theirs = Counter(template[a:b]), Counter(text[c:d])
        at = {text[k]: k for k in range(c, d) if theirs[text[k]] == 1}
        anchors = [(k, at[template[k]]) for k in range(a, b) if ours[template[k]] == 1 and template[k] in at]
        kept = [anchors[k] for k in longest_rising([y for _, y in anchors])]
        matched += kept
        if kept:
            edges = [(a - 1, c - 1), *kept, (b, d)]
            gaps += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:]) if x + 1 < u and y + 1 < v]
    return sorted(matched)


class NoticeFinder:
    """Templates prepared for looking through many texts."""

    def __init__(self, notices: dict[str, str], coverage: float):
        self.coverage = coverage
        self.templates = {}
        for name, text in notices.items():
            words = Words(pa.array(re.split(r"[\[\]]", text)), ALPHANUMERIC, fold=True)
            telling = [(a, b) for a, b in zip(words.first[1::2].tolist(), words.first[2::2].tolist()) if a < b]
            if len(words.hash):
                self.templates[name] = words.hash.tolist(), telling

    def find(self, batch: pa.RecordBatch, text: str) -> pa.Array:
        """The notices of each row in order of place; of notices that overlap, the one with more matched words."""
        words = Words(batch.column(text), ALPHANUMERIC, fold=True)
        found: list[list[tuple]] = [[] for _ in range(len(words))]
        end_of = np.repeat(words.first[1:], np.diff(words.first))
        for name, (template, telling) in self.templates.items():
            size = len(template)
            told = self._places(words.hash, template[slice(*telling[0])]) if telling else None
            if telling and not len(told):
                continue
            known = np.zeros(1 << 16, bool)
            known[np.array(template, np.uint64) & np.uint64(0xFFFF)] = True
            inside = np.flatnonzero(known[words.hash & np.uint64(0xFFFF)])
            # Enough template words within two template lengths, counted from each of them.
            need = max(1, int(np.ceil(self.coverage * size)))
            reach = np.searchsorted(inside, np.minimum(inside + 2 * size, end_of[inside]))
            starts = inside[reach - np.arange(len(inside)) >= need]
            if telling:
                starts = starts[np.searchsorted(told, starts) < np.searchsorted(told, starts + 2 * size)]
            after = -1
            for at in starts.tolist():
                if at < after:
                    continue
                last = int(end_of[at])
                pairs = align(template, words.hash[at:min(at + 2 * size, last)].tolist())
                place = dict(pairs)
                side_by_side = all(b - 1 in place and a in place and place[b - 1] - place[a] == b - 1 - a
                                   and all(k in place for k in range(a, b)) for a, b in telling)
                if len(pairs) < self.coverage * size or not side_by_side:
                    continue
                begin, end = at + pairs[0][1], at + pairs[-1][1] + 1
                doc = int(np.searchsorted(words.first, at, "right")) - 1
                shift = int(words.first[doc])
                found[doc].append((len(pairs), name, len(pairs) / size, begin - shift, end - shift))
                after = end
        return pa.array([[{"license": n, "coverage": c, "first_word": b, "end_word": e} for _, n, c, b, e in self._best(f)]
                         for f in found],
                        pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                                            ("first_word", pa.int64()), ("end_word", pa.int64())])))

    @staticmethod
    def _places(hashes: np.ndarray, phrase: list[int]) -> np.ndarray:
        """Where the words of a phrase stand side by side."""
        at = np.flatnonzero(hashes[:max(0, len(hashes) - len(phrase) + 1)] == np.uint64(phrase[0]))
        for k, word in enumerate(phrase[1:], 1):
            at = at[hashes[at + k] == np.uint64(word)]
        return at

    @staticmethod
    def _best(found: list[tuple]) -> list[tuple]:
        kept: list[tuple] = []
        for one in sorted(found, key=lambda f: (-f[0], -f[2], f[1], f[3])):
            if all(one[4] <= k[3] or k[4] <= one[3] for k in kept):
                kept.append(one)
        return sorted(kept, key=lambda f: f[3])


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None, coverage: float = COVERAGE,
                  text: str = "text", out: str = "licenses") -> DataFrame:
    """``docs`` with an array column ``out`` of license notices.

    Each has its name, coverage, and word range (words of letters and digits,
    any case, counted from 0, end exclusive).  A notice may be reworded or
    interrupted as long as it lies within two template lengths.  Repeated
    notices are all listed; null, empty and notice-free texts get an empty
    array.  A column called ``out`` is replaced.
    """
    finder = NoticeFinder(NOTICES if notices is None else notices, coverage)
    return with_column(docs, out, FOUND, text, lambda batch: finder.find(batch, text))
