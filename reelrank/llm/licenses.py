"""Finding license notices in texts by patience alignment.

Words that occur once in a template and once in a passage are anchors. The
longest series of them in the same order in both is kept, and the gaps between
them are aligned in the same way; a gap where every word is repeated pairs the
first occurrences, the second ones, and so on. How much of the template is covered tells
how surely the passage is that notice, edits and line breaks aside.

The templates are whole licenses, the headers that these tell authors to put
into their files, and the short lines that often stand for them. Licenses that
begin alike are told apart by the whole passage. Of lines and headers, a word or
two tell which license is meant, so its name and version must be there, and no
word of another name beside them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.llm.texts import keyed, map_batches, utf8

#: Short notices by license name, as authors put them into files and pages.
_LINES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
    ("All-rights-reserved", "All rights reserved"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
]


def _gnu_headers() -> Iterator[tuple[str, str]]:
    """The sentence that grants the license in the header of each GNU license, in its three usual forms.

    What follows it, on warranty and where to get a copy, is the same for all versions.
    """
    for name, license, version in [
        ("GPL-1.0", "GNU General Public License", "1"), ("GPL-2.0", "GNU General Public License", "2"),
        ("GPL-3.0", "GNU General Public License", "3"), ("LGPL-2.0", "GNU Library General Public License", "2"),
        ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3"),
        ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ]:
        for terms in (
            f"{license} as published by the Free Software Foundation, either version {version} of the License, or (at your "
            "option) any later version",
            f"{license} as published by the Free Software Foundation, version {version} of the License",
            f"{license} version {version} as published by the Free Software Foundation",
        ):
            yield name, f"This program is free software: you can redistribute it and/or modify it under the terms of the {terms}"


def _full_texts() -> Iterator[tuple[str, str]]:
    for file in sorted(files(__package__).joinpath("notices").iterdir(), key=lambda f: f.name):
        yield file.name.removesuffix(".txt"), file.read_text("utf-8")


#: Every template by license name: short lines, headers and whole licenses.
NOTICES = [*_LINES, *_gnu_headers(), *_full_texts()]
#: Share of a template's words that a passage must have in order, and share of the passage that they must make up.
COVERAGE = 0.8
#: Templates of up to so many words are lines and headers; the shortest whole license is longer.
LINE_WORDS = 90
#: Words that name a license or its clauses, and common words that are part of such names.
_NAMES = frozenset(b"apache mit gnu lesser library affero mozilla bsd isc zlib boost artistic eclipse cc nc nd sa cc0 unlicense sil ncsa".split())
_COMMON_NAMES = frozenset(b"general public".split())

_NORMAL = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


def align(a: list[bytes], b: list[bytes]) -> list[tuple[int, int]]:
    """Places of equal words in ``a`` and ``b``, ascending in both."""
    found, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            found.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        gap_a, gap_b = a[i:i_end], b[j:j_end]
        in_a, in_b = Counter(gap_a), Counter(gap_b)
        once = {w for w in in_a if in_a[w] == in_b[w] == 1}
        place = {w: k for k, w in enumerate(_numbered(gap_b), j) if not once or w[0] in once}
        anchors = _longest_rise([(k, place[w]) for k, w in enumerate(_numbered(gap_a), i) if w in place])
        found += anchors
        if anchors:
            edges = [(i - 1, j - 1), *anchors, (i_end, j_end)]
            gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:])]
    return sorted(found)


def _numbered(words: list[bytes]) -> Iterator[tuple[bytes, int]]:
    """Each word with the number of its occurrence."""
    seen: Counter = Counter()
    for word in words:
        yield word, seen[word]
        seen[word] += 1


def _longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second places ascend, by dealing them onto piles."""
    tops: list[int] = []
    last: list[int] = []
    before = []
    for n, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        before.append(last[pile - 1] if pile else -1)
        tops[pile : pile + 1], last[pile : pile + 1] = [place], [n]
    rise, n = [], last[-1] if last else -1
    while n >= 0:
        rise.append(pairs[n])
        n = before[n]
    return rise[::-1]


def names_it(template: list[bytes], words: list[bytes], pairs: list[tuple[int, int]]) -> bool:
    """Whether a passage aligned with a line or header names the same license.

    Every word of the template's name and version must be aligned somewhere, and
    next to them must be no other word of a name and no further digit of a version.
    """
    tells = lambda word: word in _NAMES or len(word) == 1 and word in b"123456789"
    aligned = {place for _, place in pairs}
    own = [place for i, place in pairs if tells(template[i])]
    if {w for w in template if tells(w) or w in _COMMON_NAMES} - {words[place] for place in aligned}:
        return False
    beside = {place + step for place in own for step in (-1, 1)} - aligned
    return not any(tells(words[place]) for place in beside if 0 <= place < len(words))


class WordCounts:
    """How often each word occurs in each template, to pass over the templates that a text cannot cover."""

    def __init__(self, templates: list[tuple[str, list[bytes]]]):
        self.sizes = np.array([len(template) for _, template in templates])
        self.rows = {word: row for row, word in enumerate(sorted({w for _, template in templates for w in template}))}
        self.counts = np.zeros((len(self.rows), len(templates)), np.int32)
        for column, (_, template) in enumerate(templates):
            for word, count in Counter(template).items():
                self.counts[self.rows[word], column] = count

    def within_reach(self, words: list[bytes], coverage: float) -> list[int]:
        """Places of the templates of which the text has enough words, in whatever order."""
        have = [(self.rows[word], count) for word, count in Counter(words).items() if word in self.rows]
        rows, counts = np.array(have, np.int64).reshape(-1, 2).T
        common = np.minimum(self.counts[rows], counts[:, None]).sum(axis=0)
        return np.flatnonzero(common >= coverage * self.sizes).tolist()


def scan(
    text: bytes, templates: list[tuple[str, list[bytes]]], coverage: float = COVERAGE, counts: WordCounts | None = None
) -> list[tuple[str, int, int, float]]:
    """License, first word, end and coverage of each notice in a text; where notices overlap, the best one.

    That is the one with the most words in common with its template, less the
    words that only one of them has: a whole license rather than a line of it,
    and of two licenses that begin alike the one that also goes on alike.
    ``counts`` are those of ``templates``, if they are at hand.
    """
    words, matches = words_of(text), []
    for place in (counts or WordCounts(templates)).within_reach(words, coverage):
        name, template = templates[place]
        matches += [(name, *m) for m in _occurrences(words, template, coverage)]
    kept: list[tuple[str, int, int, float]] = []
    for match in sorted(matches, key=lambda m: (-m[4], m[1] - m[2], m[1], m[0])):
        if all(match[2] <= start or end <= match[1] for _, start, end, _ in kept):
            kept.append(match[:4])
    return sorted(kept, key=lambda m: m[1])


def _occurrences(words: list[bytes], template: list[bytes], coverage: float) -> Iterator[tuple[int, int, float, int]]:
    """Start, end, coverage and common less other words of each passage that covers the template.

    Passages are looked for in overlapping windows, each long enough for any
    passage that begins in its first part, and only where enough words of the
    template occur.
    """
    own, size = Counter(template), len(template)
    longest, step = int(size / coverage), max(1, size // 4)
    seen = np.concatenate([[0], np.cumsum([w in own for w in words])])
    starts = np.arange(0, len(words), step)
    dense = seen[np.minimum(starts + longest + step, len(words))] - seen[starts] >= coverage * size
    done = 0
    for start in starts[dense].tolist():
        start = max(start, done)
        # A window may cut a notice short; a second one begins with what was found.
        for _ in range(2):
            window = words[start : start + longest + step]
            if (own & Counter(window)).total() < coverage * size:
                break
            pairs = [(i, start + place) for i, place in _trimmed(align(template, window), size)]
            if len(pairs) < coverage * size:
                break
            first, end = pairs[0][1], pairs[-1][1] + 1
            start = first
        else:
            if len(pairs) >= coverage * (end - first) and (size > LINE_WORDS or names_it(template, words, pairs)):
                yield first, end, len(pairs) / size, 3 * len(pairs) - size - (end - first)
                done = end


def _trimmed(pairs: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """The pairs without those at either end that lie too far off to be part of the notice."""
    if not pairs:
        return pairs
    places = np.array([place for _, place in pairs])
    starts = np.arange(min(len(pairs), size // 4 + 1))[:, None]
    ends = np.arange(len(pairs), max(0, len(pairs) - size // 4 - 1), -1)[None]
    closeness = np.where(starts < ends, 2 * (ends - starts) / (size + np.maximum(0, places[ends - 1] - places[starts]) + 1), 0)
    start, end = np.unravel_index(closeness.argmax(), closeness.shape)
    return pairs[starts[start, 0] : ends[0, end]]


def license_notices(
    docs: DataFrame,
    notices: list[tuple[str, str]] = NOTICES,
    coverage: float = COVERAGE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The license notices in every document.

    Returns one row per row of ``docs``: ``doc_id`` and ``notices``, a list of
    ``license, start, end`` (word positions, ``end`` not included) and
    ``coverage`` in the order of the text. Null and empty texts have none.
    """
    templates = [(name, words_of(text.encode())) for name, text in notices]
    counts = WordCounts(templates)

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        names = "license", "start", "end", "coverage"
        for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            yield doc, [dict(zip(names, found)) for found in scan(text, templates, coverage, counts)]

    schema = "doc_id long, notices array<struct<license:string, start:int, end:int, coverage:double>>"
    return map_batches(keyed(docs, id_col, text_col), rows, schema)
