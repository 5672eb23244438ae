"""Find license texts and license notices by patience alignment.

Words that occur once in both a template and a stretch of a document anchor
them to each other. The longest run of anchors in rising order is kept and the
gaps between are aligned in the same way. The share of template words aligned
is the template's coverage, which small edits hardly change.

In a notice of a few words a single one tells licenses apart. There the first
word of a license's name marks a place, the stretch from it runs on as long as
its words belong to the name or are mere filling, such as "version" or "of the",
and the alignment must cover the whole name. A word of granting such as
"licensed" or "under" has to come soon before.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.decontamination import contained
from tidemark.llm.text import ALPHANUMERIC, Slice, Words, annotate

COVERAGE = 0.8
LONG = 5
"""Bytes of a word that is rare enough to look for a template by."""
GRANTS = "licensed released under subject"
LONGEST_NAME = 30
"""Words from the first to the last of a license's name, filling included, at most."""
REACH = 12
"""Words between a word of granting and the name of the license, at most."""
FILLING = "the a of license version v gnu software either as published by free foundation international unported generic"
"""Words that may stand within the name of a license without making it another one."""

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
    persons to whom the Software is furnished to do so"""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted"""
BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
TEMPLATES = {
    "MIT": f"{MIT_GRANT}, subject to the following conditions",
    "MIT-0": MIT_GRANT,
    "ISC": f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.",
    "0BSD": ISC_GRANT,
    "BSD-2-Clause": BSD_TERMS,
    "BSD-3-Clause": f"{BSD_TERMS} 3. {BSD_NAMES}",
    "BSD-4-Clause": f"""{BSD_TERMS} 3. All advertising materials mentioning features or use of this software must display the
        following acknowledgement: This product includes software developed by the organization. 4. {BSD_NAMES}""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means.""",
    "CC0-1.0": """The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related
        Rights (defined below) upon the creator and subsequent owner(s) (each and all, an "owner") of an original work of
        authorship and/or a database (each, a "Work").""",
    "MPL-2.0": """"Contributor" means each individual or legal entity that creates, contributes to the creation of, or owns
        Covered Software. 1.2. "Contributor Version" means the combination of the Contributions of others (if any) used by a
        Contributor and that particular Contributor's Contribution.""",
}
"""Names of licenses and the text that grants them."""

TELLING = {
    "MIT": "following conditions",
    "ISC": "provided that",
    "BSD-3-Clause": "endorse or promote",
    "BSD-4-Clause": "advertising materials",
}
"""Words of a text that its nearest relative lacks; without them it is not that license."""


def gnu_names(kind: str, short: str, version: str) -> list[str]:
    """How notices call a version of a GNU license."""
    called = [f"GNU {kind} Public License", short]
    return [*(f"{x} {n}" for x in called for n in (version, f"v{version}")), f"{short}v{version}", *(f"version {version} {x}" for x in called)]


def commons_names(kind: str, version: str) -> list[str]:
    """How notices call a version of a Creative Commons license, such as ``BY-SA``."""
    long = [""]
    for part in kind.split("-"):
        long = [f"{x} {y}" for x in long for y in COMMONS_PARTS[part]]
    called = [f"CC {kind}", f"Creative Commons {kind}", *(f"{c}{x}" for c in ("Creative Commons", "CC") for x in long)]
    return [f"{x} {n}{version}" for x in called for n in ("", "v")]


COMMONS_PARTS = {
    "BY": ["Attribution"],
    "SA": ["ShareAlike", "Share Alike"],
    "NC": ["NonCommercial", "Non Commercial"],
    "ND": ["NoDerivatives", "No Derivatives", "NoDerivs", "No Derivs"],
}
COMMONS = [(kind, v) for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for v in ("1.0", "2.0", "2.5", "3.0", "4.0")]
NUMBERS = ("", "v")
NOTICES = {
    **{f"Apache-{v}": [f"Apache License {n}{v}" for n in NUMBERS] + [f"Apache {v} License"] for v in ("1.0", "1.1", "2.0")},
    **{f"GPL-{v}.0": gnu_names("General", "GPL", v) for v in "123"},
    "LGPL-2.0": gnu_names("Library General", "LGPL", "2") + gnu_names("Lesser General", "LGPL", "2"),
    "LGPL-2.1": gnu_names("Lesser General", "LGPL", "2.1"),
    "LGPL-3.0": gnu_names("Lesser General", "LGPL", "3"),
    "AGPL-3.0": gnu_names("Affero General", "AGPL", "3"),
    **{f"MPL-{v}": [f"{x} {n}{v}" for x in ("Mozilla Public License", "MPL") for n in NUMBERS] for v in ("1.0", "1.1", "2.0")},
    **{f"CC-{kind}-{v}": commons_names(kind, v) for kind, v in COMMONS},
    "CC0-1.0": ["CC0", "CC0 1.0", "Creative Commons CC0", "Creative Commons CC0 1.0", "Creative Commons Zero"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "two-clause BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License", "three-clause BSD"],
    "BSD-4-Clause": ["BSD 4-Clause", "4-Clause BSD", "Original BSD License", "four-clause BSD"],
    "0BSD": ["0BSD", "Zero-Clause BSD", "BSD Zero-Clause"],
    "BSD notice": ["BSD License"],
    "ISC": ["ISC License"],
    "Unlicense": ["Unlicense"],
    "MIT-0": ["MIT-0", "MIT No Attribution"],
    "MIT notice": ["MIT License"],
}
"""Names of licenses and how notices call them."""

TITLES = {
    "Apache-2.0": ["Apache License Version 2.0, January 2004"],
    "GPL-1.0": ["GNU General Public License Version 1, February 1989"],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "LGPL-2.0": ["GNU Library General Public License Version 2, June 1991"],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007"],
    **{f"CC-{kind}-{v}": [f"creativecommons.org/licenses/{kind}/{v}"] for kind, v in COMMONS},
    "CC0-1.0": ["creativecommons.org/publicdomain/zero/1.0"],
}
"""Headings of license texts and addresses, which need no word of granting."""


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, ordered by the first, whose second also rises."""
    tops: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for i, (_, b) in enumerate(pairs):
        k = bisect_left(tops, b)
        before.append(last[k - 1] if k else -1)
        tops[k:], last[k:] = [b, *tops[k + 1 :]], [i, *last[k + 1 :]]
    run, i = [], last[-1] if last else -1
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Positions of the words that a template and a stretch of text share in order."""
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {word: i for i, word in enumerate(b[b0:b1], b0) if in_b[word] == 1}
        anchors = rising([(i, place[word]) for i, word in enumerate(a[a0:a1], a0) if in_a[word] == 1 and word in place])
        if anchors:
            found += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            todo += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:], strict=False) if r > p + 1 and s > q + 1]
    return sorted(found)


class Template(NamedTuple):
    license: str
    words: np.ndarray
    sought: np.ndarray
    """Sorted hashes of the words that a stretch is first judged by."""
    least: float
    """How many of those a stretch has that covers enough of the template."""
    telling: np.ndarray
    """Words that the stretch must have in a row."""


class Name(NamedTuple):
    license: str
    words: list[int]
    granted: bool
    """Whether a word of granting has to come before."""


class Match(NamedTuple):
    license: str
    size: int
    """Words of the template or name that were found."""
    coverage: float
    first: int
    stop: int


def word_hashes(text: str) -> np.ndarray:
    return Slice(pa.array([text])).words(ALPHANUMERIC, lower=True).hashes()


def read_template(name: str, text: str) -> Template:
    words = Slice(pa.array([text])).words(ALPHANUMERIC, lower=True)
    hashes, long = words.hashes(), words.ends - words.starts >= LONG
    least, telling = COVERAGE * len(hashes) - np.count_nonzero(~long), word_hashes(TELLING.get(name, ""))
    if least < 1:
        return Template(name, hashes, np.unique(hashes), COVERAGE * len(hashes), telling)
    return Template(name, hashes, np.unique(hashes[long]), least, telling)


def has_run(words: list[int], run: list[int]) -> bool:
    """Whether the words of ``run`` stand in a row."""
    return any(words[i : i + len(run)] == run for i in range(len(words) - len(run) + 1))


def read_names(notices: dict[str, list[str]], titles: dict[str, list[str]]) -> dict[int, list[Name]]:
    """Names of licenses by the hash of their first word."""
    named = [(name, wording, table is notices) for table in (notices, titles) for name, wordings in table.items() for wording in wordings]
    words = Slice(pa.array([wording for _, wording, _ in named], pa.string())).words(ALPHANUMERIC, lower=True)
    hashes, names = words.hashes().tolist(), {}
    for i, (name, _, granted) in enumerate(named):
        own = hashes[words.bounds[i] : words.bounds[i + 1]]
        names.setdefault(own[0], []).append(Name(name, own, granted))
    return names


def template_matches(words: Words, hashes: np.ndarray, template: Template) -> list[tuple[int, Match]]:
    """Stretches that cover enough of a template, with the text they are in."""
    n = len(template.words)
    width = 2 * n
    known = np.append(0, np.cumsum(contained(hashes, template.sought)))
    starts = np.arange(len(hashes))
    dense = np.flatnonzero(known[np.minimum(starts + width, len(hashes))] - known[starts] >= template.least)
    found = []
    for owner, cell in np.unique(np.stack([words.owner[dense], dense // n], 1), axis=0).tolist():
        low = max(cell * n, int(words.bounds[owner]))
        high = min(cell * n + width + n, int(words.bounds[owner + 1]))
        stretch = hashes[low:high].tolist()
        pairs = align(template.words.tolist(), stretch)
        if len(pairs) >= COVERAGE * n and has_run(stretch[pairs[0][1] : pairs[-1][1] + 1], template.telling.tolist()):
            found.append((owner, Match(template.license, len(pairs), len(pairs) / n, low + pairs[0][1], low + pairs[-1][1] + 1)))
    return found


def name_matches(words: Words, hashes: np.ndarray, names: dict[int, list[Name]]) -> list[tuple[int, Match]]:
    """Titles, and names that follow a word of granting, with the text they are in."""
    grants, filling, found = set(word_hashes(GRANTS).tolist()), set(word_hashes(FILLING).tolist()), []
    for first in np.flatnonzero(contained(hashes, np.array(sorted(names), np.uint64))).tolist():
        owner = int(words.owner[first])
        low, high = int(words.bounds[owner]), int(words.bounds[owner + 1])
        granted = not grants.isdisjoint(hashes[max(first - REACH - 1, low) : first].tolist())
        near = hashes[first : min(first + LONGEST_NAME, high)].tolist()
        there = set(near)
        for name in names[near[0]]:
            if (name.granted and not granted) or not there.issuperset(name.words):
                continue
            allowed = filling.union(name.words)
            stretch = list(takewhile(allowed.__contains__, near))
            pairs = align(name.words, stretch)
            if len(pairs) == len(name.words):
                found.append((owner, Match(name.license, len(pairs), 1.0, first + pairs[0][1], first + pairs[-1][1] + 1)))
    return found


def best_apart(matches: list[Match], low: int, high: int) -> list[Match]:
    """Of matches that share words the largest, then each license at its best place."""
    taken, best = bytearray(high - low), {}
    for match in sorted(matches, key=lambda m: (-m.size, -m.coverage, m.license, m.first)):
        span = slice(match.first - low, match.stop - low)
        if not any(taken[span]):
            taken[span] = b"\1" * (match.stop - match.first)
            if match.license not in best or match.coverage > best[match.license].coverage:
                best[match.license] = match
    return sorted(best.values(), key=lambda m: (-m.coverage, -m.size, m.license))


def scan_slice(part: Slice, templates: list[Template], names: dict[int, list[Name]]) -> tuple[np.ndarray, list[list[dict]]]:
    words = part.words(ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    matches: dict[int, list[Match]] = {}
    for owner, match in [*(m for t in templates for m in template_matches(words, hashes, t)), *name_matches(words, hashes, names)]:
        matches.setdefault(owner, []).append(match)
    found: list[list[dict]] = [[] for _ in range(len(part))]
    for owner, some in matches.items():
        low, high = int(words.bounds[owner]), int(words.bounds[owner + 1])
        found[owner] = [
            {"license": m.license, "coverage": m.coverage, "first": m.first - low, "stop": m.stop - low} for m in best_apart(some, low, high)
        ]
    return words.counts, found


def find_licenses(
    docs: DataFrame, templates: dict[str, str] = TEMPLATES, keep: list[str] | None = None, notices: dict[str, list[str]] = NOTICES
) -> DataFrame:
    """Add ``n_words`` and ``licenses``: templates covered by 80% or more, and names in notices.

    Each has its ``license``, ``coverage`` (1 for a name) and the words of the
    text or name (``first`` to ``stop``), at its best place. A stretch of text
    counts for one license only, the one that explains most of its words. The
    best covered comes first, of equals the longest. Null and empty texts have
    none. Repeated rows each get their result.
    """
    fields = "n_words long, licenses array<struct<license: string, coverage: double, first: int, stop: int>>"
    known = [read_template(*item) for item in templates.items()]
    names = read_names(notices, TITLES if notices is NOTICES else {})
    return annotate(docs, fields, lambda part: scan_slice(part, known, names), keep)
