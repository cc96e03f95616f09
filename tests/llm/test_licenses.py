import random

from reelrank.llm import licenses

TEMPLATES = [(name, licenses.words_of(text.encode())) for name, text in licenses.NOTICES]
COUNTS = licenses.WordCounts(TEMPLATES)


def longest_common(a, b):
    """Length of the longest common subsequence, by dynamic programming."""
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(new[-1], row[j + 1]))
        row = new
    return row[-1]


def test_alignment_is_common_and_near_the_longest():
    rng = random.Random(1)
    for _ in range(200):
        a = [rng.choice([b"the", b"of", b"%d" % rng.randrange(60)]) for _ in range(40)]
        b = [w for w in a if rng.random() > 0.1]
        b[10:10] = [b"new", b"words"]
        pairs = licenses.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
        assert len(pairs) >= 0.8 * longest_common(a, b)


def found(text):
    return [m[0] for m in licenses.scan(text.encode(), TEMPLATES, counts=COUNTS)]


def test_every_notice_is_found_once_in_long_texts():
    rng = random.Random(2)
    filler = lambda n: " ".join(rng.choice(["the", "license", "under", "a", "public", "rights", "word"]) for _ in range(n))
    for name, notice in licenses.NOTICES:
        assert found(notice) == [name]
        assert found(f"{filler(300)} x. {notice.upper()}\n{filler(200)}") == [name]
        assert found(f"{notice}. {notice}. {notice}") == [name] * 3
    assert found(filler(5000)) == []


def test_edited_and_partial_notices():
    assert found("Licensed under the  Apache\n * License (Version 2.0)") == ["Apache-2.0"]
    assert found("This work has been licensed under the GNU General Public License, version 3.") == ["GPL-3.0"]
    assert found("Licensed under the Apache way of life") == []


def test_other_names_versions_and_clauses():
    for text, licenses_meant in [
        ("Licensed under the BSD License", []), ("Released under the Apache License", []), ("Licensed under CC BY 3.0", []),
        ("Licensed under the Apache License, Version 1.1", []), ("Licensed under CC BY-ND 4.0", []), ("Licensed under CC BY-NC-ND 4.0", []),
        ("This work is licensed under the GNU General Public License, version 1", []),
        ("This work is licensed under the GNU Free Documentation License, version 3", []),
        ("Released under the MIT License or the BSD License", ["MIT"]), ("Licensed under CC BY-SA 4.0", ["CC-BY-SA-4.0"]),
    ]:
        assert found(text) == licenses_meant, text


def test_no_line_stands_for_a_license_named_in_its_place():
    """Every license's name and version put into every line that names one."""
    named = {
        "Apache-2.0": "Apache License, Version 2.0", "MIT": "MIT License", "GPL-3.0": "GNU General Public License, version 3",
        "GPL-2.0": "GNU General Public License, version 2", "LGPL-3.0": "GNU Lesser General Public License, version 3",
        "LGPL-2.1": "GNU Lesser General Public License, version 2.1", "AGPL-3.0": "GNU Affero General Public License, version 3",
        "CC-BY-4.0": "CC BY 4.0", "CC-BY-SA-4.0": "CC BY-SA 4.0", "CC-BY-NC-4.0": "CC BY-NC 4.0", "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
        "none": "BSD License", "none 2": "CC BY-ND 4.0", "none 3": "ISC License", "none 4": "Apache License, Version 1.0",
        "none 5": "GNU Library General Public License, version 2", "none 6": "GNU Affero General Public License, version 1",
        "none 7": "CC BY-SA 2.5", "none 8": "Mozilla Public License, version 1.1", "none 9": "Eclipse Public License, version 2.0",
    }
    for name, words in named.items():
        for opening in ("Licensed under", "Licensed under the", "Released under the", "This work is licensed under the"):
            assert set(found(f"Words before. {opening} {words}. Words after.")) <= {name}, (opening, words)


GNU = """
 * {0} is free software; you can redistribute it and/or modify it under the
 * terms of the {1} as published by
 * the Free Software Foundation; either version {2} of the License, or (at your
 * option) any later version.
 *
 * {0} is distributed in the hope that it will be useful, but WITHOUT ANY
 * WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS
 * FOR A PARTICULAR PURPOSE.  See the {1} for more details."""


def test_standard_headers_by_license_and_version():
    for name, license, version in [
        ("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
        ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3"),
        ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ]:
        header = GNU.format("This program", license, version)
        received = f" You should have received a copy of the {license} along with this program"
        for text in (
            header, header.replace("This program", "Sorter"), f"{header}{received}. If not, see <http://www.gnu.org/licenses/>.",
            f"{header}{received}; if not, write to the Free Software Foundation, Inc., 59 Temple Place, Boston, MA 02111 USA",
        ):
            assert found(text) == [name]


def test_whole_licenses_that_begin_alike():
    whole = {name: text for name, text in licenses.NOTICES if len(text) > 500}
    assert {"GPL-2.0", "GPL-3.0", "LGPL-2.1", "AGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "MIT", "ISC", "Unlicense"} <= whole.keys()
    for name in "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "MIT", "MIT-0", "ISC", "0BSD", "BSL-1.0", "Unlicense":
        edited = whole[name].replace("COPYRIGHT HOLDER", "REGENTS OF THE COLLEGE").replace("\n", "\n# ")
        assert found(f"Copyright (c) 2020 A. Writer\n\n{edited}\n\nimport os") == [name]
    terms = whole["GPL-3.0"].split("END OF TERMS AND CONDITIONS")[0]
    assert found(f"words before {terms} words after") == ["GPL-3.0"]


def test_rows_without_text(spark):
    rows = [(1, None, 0), (2, "", 0), (None, "All rights reserved.", 0), (3, "x " * 50000 + "All rights reserved", 0)]
    frame = spark.createDataFrame(rows + rows[3:], "doc_id long, text string, notices int")
    got = licenses.license_notices(frame).collect()
    assert sorted((r.doc_id or 0, len(r.notices)) for r in got) == [(0, 1), (1, 0), (2, 0), (3, 1), (3, 1)]
    assert licenses.license_notices(frame.limit(0)).count() == 0
