import random

import pytest

from tarmac.llm import license_scan
from tarmac.llm.license_notices import APACHE, BSD, BSD_ENDORSEMENT, GPL, MIT, NOTICES


def longest_common(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b):
            row[j + 1] = before[j] + 1 if x == y else max(row[j], before[j + 1])
    return row[-1]


def test_alignment_is_a_common_subsequence():
    rng = random.Random(8)
    for _ in range(500):
        a, b = ([rng.choice("abcdefghijklmnop") for _ in range(rng.randint(0, 25))] for _ in range(2))
        pairs = license_scan.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
        assert len(pairs) <= longest_common(a, b)
    distinct = rng.sample(range(100), 40)
    part = distinct[5:30]
    assert license_scan.align(distinct, part) == [(i + 5, i) for i in range(25)]
    shuffled = rng.sample(distinct, 40)  # with unique words alone, the alignment is the longest possible
    assert len(license_scan.align(distinct, shuffled)) == longest_common(distinct, shuffled)


@pytest.mark.parametrize(("name", "notice"), NOTICES)
def test_every_notice_is_found_in_a_long_text(name, notice):
    rng = random.Random(name)
    filler = [rng.choice(["the", "of", "work", "License", "under", "é", "is", "to", "a", "and", "word"]) for _ in range(3000)]
    text = " ".join(filler[:1500]) + "\n" + notice.upper() + " " + " ".join(filler[1500:])
    finds = license_scan.scan(text)
    assert [find.license for find in finds] == [name]
    assert notice.upper()[10:-10] in text[finds[0].start - 10:finds[0].end + 10]


def test_changed_repeated_and_absent_notices():
    words = MIT.split()
    words[30:32] = ["other"]
    assert [f.license for f in license_scan.scan(" ".join(words))] == ["MIT"]
    assert len(license_scan.scan("Released under the MIT License. " * 6)) == 6
    both = license_scan.scan(f"{APACHE}\n{GPL.format(3)}\n{BSD}")
    assert [f.license for f in both] == ["Apache-2.0", "GPL-3.0", "BSD-2-Clause"]
    for text in ("", "the license", "Released under the Other License.", " ".join(sorted(MIT.split()))):
        assert license_scan.scan(text) == []


DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES HOWEVER CAUSED, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


@pytest.mark.parametrize(("name", "text"), [
    ("BSD-2-Clause", f"{BSD}\n{DISCLAIMER}"),
    ("BSD-3-Clause", f"{BSD}\n3. {BSD_ENDORSEMENT}\n{DISCLAIMER}"),
    ("BSD-3-Clause", f"{BSD}\n* {BSD_ENDORSEMENT.replace('copyright holder', 'Example Project')}\n{DISCLAIMER}"),
    ("LGPL-2.1", GPL.format("2.1").replace("program", "library").replace("GNU", "GNU Lesser")),
    ("AGPL-3.0", GPL.format(3).replace("GNU", "GNU Affero")),
    ("GPL-3.0", GPL.format(3).replace("program", "file")),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("EPL-2.0", """Eclipse Public License - v 2.0\n\nTHE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE
PUBLIC LICENSE ("AGREEMENT"). ANY USE, REPRODUCTION OR DISTRIBUTION OF THE PROGRAM CONSTITUTES RECIPIENT'S ACCEPTANCE OF
THIS AGREEMENT."""),
])
def test_licences_that_share_wording(name, text):
    assert [find.license for find in license_scan.scan(text)] == [name]


@pytest.mark.parametrize("text", [
    "Licensed under the Apache License, Version 1.1.", APACHE.replace("2.0", "1.1"), "Licensed under the BSD 4-Clause License.",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 2.5 International License.",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 2.0 Unported License.",
    "SPDX-License-Identifier: MIT-0", GPL.format(4)])
def test_other_versions_are_not_taken_for_known_ones(text):
    assert license_scan.scan(text) == []


@pytest.mark.parametrize(("name", "text"), [
    ("MIT", "# SPDX-License-Identifier: MIT"), ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-or-later */"),
    ("MIT", "MIT License\n\nCopyright (c) 2020 Example"), ("GPL-3.0", GPL.format("3.0")), ("Apache-2.0", "Licensed under the Apache License, version 2.")])
def test_headings_lines_and_short_versions(name, text):
    assert [find.license for find in license_scan.scan(text)] == [name]


def test_table(corpus):
    found = license_scan.notices_in(corpus([None, "", "é Licensed under CC BY-NC 4.0.", "x"])).collect()
    assert [tuple(r) for r in found] == [(2, "CC-BY-NC-4.0", 1.0, 2, 29)]
    assert license_scan.notices_in(corpus(["x"]).limit(0)).count() == 0
