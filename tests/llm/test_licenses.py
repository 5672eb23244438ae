"""License scans: alignment, edits, place and odd texts."""

from difflib import SequenceMatcher

from tidemark.llm.licenses import TEMPLATES, align, find_licenses


def test_alignment_is_in_order_and_equal():
    a, b = "a b c d x e f a".split(), "q a b d c x x e a f a".split()
    pairs = align(a, b)
    assert all(a[i] == b[j] for i, j in pairs) and all(p < r and q < s for (p, q), (r, s) in zip(pairs, pairs[1:], strict=False))
    assert len(pairs) >= sum(m.size for m in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks()) - 1


def test_notices_and_texts(spark, docs):
    mit = " ".join(TEMPLATES["MIT"].split())
    rows = [
        (1, "Some words. " * 500 + mit.replace("free of charge", "gratis").replace("merge", "join") + " more words" * 300),
        (2, "This page is released under the MIT License."),
        (3, "Under the bridge a license of the city was released to no MIT student for the long walk that morning."),
        (4, None), (5, ""), (2, "LICENSED UNDER CC BY-NC 4.0!"),
    ]
    got = sorted((r["doc_id"], [x["license"] for x in r["licenses"]][:1]) for r in find_licenses(docs(*rows)).collect())
    assert got == [(1, ["MIT"]), (2, ["CC-BY-NC-4.0"]), (2, ["MIT notice"]), (3, []), (4, []), (5, [])]
    span = find_licenses(docs(*rows[:1])).first()["licenses"][0]
    assert span["first"] == 1000 and 0.9 < span["coverage"] < 1


def listed(docs, texts):
    rows = find_licenses(docs(*enumerate(texts))).orderBy("doc_id").collect()
    return [[x["license"] for x in r["licenses"]] for r in rows]


def test_short_notices_name_one_license(docs):
    # Notices made up for the test.
    cases = {
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "It is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "Use it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License": ["GPL-3.0"],
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Licensed under the Apache License, Version 2.0, or the MIT License.": ["Apache-2.0", "MIT notice"],
        "We compared the MIT License with others.": [],
    }
    assert listed(docs, cases) == list(cases.values())
    others = listed(docs, ["Licensed under CC BY 3.0", "Licensed under CC BY-ND 4.0", "Licensed under the GNU Lesser General Public License, version 3"])
    assert not {"CC-BY-4.0", "GPL-3.0"} & {name for names in others for name in names}


def test_texts_and_their_relatives(docs):
    rest = " THE SOFTWARE IS PROVIDED AS IS, and the copyright holders and contributors disclaim all warranties with regard to this software."
    assert listed(docs, [text + rest for text in TEMPLATES.values()]) == [[name] for name in TEMPLATES]


def test_common_notices_and_their_relatives(docs):
    # Notices made up for the test.
    cases = {
        "licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
        "licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
        "licensed under the GPLv3": "GPL-3.0",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991": "GPL-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0": "MPL-2.0",
        "subject to the Mozilla Public License Version 1.1": "MPL-1.1",
        "released under CC0 1.0": "CC0-1.0",
        "released under the Unlicense": "Unlicense",
        "released under the 3-clause BSD license": "BSD-3-Clause",
        "released under the BSD 2-Clause License": "BSD-2-Clause",
        "Licensed under CC BY 3.0": "CC-BY-3.0",
        "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
        "see https://creativecommons.org/licenses/by-nc-nd/2.5/": "CC-BY-NC-ND-2.5",
    }
    assert listed(docs, cases) == [[name] for name in cases.values()]


def test_filling_may_stand_within_a_name_but_other_words_may_not(docs):
    # Notices made up for the test.
    cases = {
        "licensed under the Apache Software License, the version v 2.0": ["Apache-2.0"],
        "released under version 3 of the GNU GPL": ["GPL-3.0"],
        "under the GNU General Public License version 3. Section 3 names version 3": ["GPL-3.0"],
        "licensed under the GNU General and not so Public License version 3": [],
        "licensed under Apache 2.0": [],
        "licensed under " + "the " * 5000 + "GPL": [],
        "": [],
    }
    assert listed(docs, cases) == list(cases.values())
    assert find_licenses(docs().where("false")).count() == 0
