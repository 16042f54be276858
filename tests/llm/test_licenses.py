import random

from barlytics.llm import licenses as li


def test_longest_rising_run():
    assert [[3, 1, 2, 9, 5][k] for k in li.longest_rising([3, 1, 2, 9, 5])] == [1, 2, 5]
    assert li.longest_rising([]) == []


def test_alignment_fills_gaps_between_anchors():
    pairs = li.align("released under the mit license".split(), "the the released x under the mit license the".split())
    assert pairs == [(0, 2), (1, 4), (2, 5), (3, 6), (4, 7)]


def test_notices_are_found_in_any_place(spark):
    filler = " the license under " * 3
    rows = [(1, "Text. Released under the MIT License.", ["MIT"]), (2, None, []), (3, "", []),
            (4, "Released under the MIT License. " * 3, ["MIT"] * 3), (5, filler, []),
            (6, "w " * 30_000 + "LICENSED UNDER\nthe Apache License, Version 2.0!", ["Apache-2.0"]),
            (7, "This work is licensed, under the GNU General Public License version 3, and more", ["GPL-3.0"]),
            (8, li.NOTICES["Apache-2.0-header"].replace("[", "").replace("]", ""), ["Apache-2.0-header"]), (8, "released", [])]
    docs = spark.createDataFrame([(k, t, "x") for k, t, _ in rows], "doc_id long, text string, licenses string")
    got = li.find_licenses(docs).collect()
    assert [(r.doc_id, [f.license for f in r.licenses]) for r in got] == [(k, names) for k, _, names in rows]
    assert (got[5].licenses[0].first_word, got[5].licenses[0].end_word) == (30_000, 30_008)
    assert li.find_licenses(docs.limit(0)).count() == 0


def test_each_license_gets_its_own_name_or_none(spark):
    texts = {
        "Released under the BSD License.": ["BSD"], "Released under the ISC License": ["ISC"],
        "Licensed under the MIT License": ["MIT"], "Released under the Foo License.": [],
        "Licensed under the Mozilla Public License, Version 2.0": ["MPL-2.0"],
        "Licensed under the Apache License, Version 1.1": [],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"], "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"], "Licensed under CC BY-SA 3.0.": [],
        "This work is licensed under the GNU General Public License, version 2": ["GPL-2.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3": ["LGPL-3.0"],
        "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the "
        "following conditions are met:": ["BSD-grant"],
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of "
        "the License, or (at your option) any later version.": ["GPL-3.0-header"],
        "The license was licensed under protest; MIT released it.": [],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: [f.license for f in r.licenses] for r in li.find_licenses(docs).collect()} == texts


def longest_common(one, other):
    """Length of a longest common subsequence, by the usual table."""
    row = [0] * (len(other) + 1)
    for a in one:
        before, row = row, [0]
        for k, b in enumerate(other):
            row.append(before[k] + 1 if a == b else max(before[k + 1], row[k]))
    return row[-1]


def test_alignment_against_the_longest_match():
    """Both agree where words don't repeat; otherwise the alignment is valid and no longer than the longest."""
    rng = random.Random(2)
    for distinct in (True, False) * 150:
        words = [f"w{k}" for k in range(25 if distinct else 5)]
        one, other = ((rng.sample(words, 12) if distinct else rng.choices(words, k=12)) for _ in "ab")
        pairs = li.align(one, other)
        assert all(one[a] == other[b] for a, b in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
        best = longest_common(one, other)
        assert len(pairs) <= best and (len(pairs) == best or not distinct)
