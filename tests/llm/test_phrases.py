"""Collocations against counts of every word sequence."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import phrases
from tidemark.llm.counting import Counts, merge, pack, permute, restore, unpack


def brute_force(rows, least, top):
    langs = {}
    for text, lang in rows:
        n, seen = langs.setdefault(lang or "und", ([0], Counter()))
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[0] += len(words)
            seen.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, (n, seen) in langs.items():
        found = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in found.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a)
        rows = []
        for p, a in found.items():
            if 100 * inside[p] >= 80 * a:
                continue
            score, k = min((2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[0], -score))
    return sorted(out)


def made_up(seed):
    rng = random.Random(seed)
    words = ["New", "york", "é", "city", "of", "the", "and", "ü x", "café", "a\x1fb"]
    rows = []
    for _ in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "?"]) for _ in range(rng.randrange(40)))
        rows.append((text, rng.choice(["en", "en", "de", None])))
    return rows + [("New york city of " * 500, "en"), (None, "en"), ("", None), (" .", "fr"), ("x", "fr")]


@pytest.mark.parametrize("pending", [1 << 21, 60])
def test_equals_brute_force(spark, monkeypatch, pending):
    monkeypatch.setattr(phrases, "PENDING", pending)
    rows = made_up(pending)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, n string").repartition(3)
    got = phrases.collocations(docs, least=4, top=40).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 4, 40)
    assert len(got) > 80


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


@pytest.mark.parametrize("shared", [0, 3])
def test_filters_lose_nothing(shared):
    rng = np.random.default_rng(shared)
    first, second = rng.integers(0, 40, (2, 5000), np.uint64)
    keys = permute(first, second)
    assert (restore(keys, second) == first).all()
    counts = merge([Counts(keys, second, np.ones(len(keys), np.int64))] * 90)
    for prefix in range(1 << shared):
        own = keys >> np.uint64(64 - shared) == prefix if shared else np.ones(len(keys), bool)
        part = counts if not shared else Counts(*(a[counts.keys >> np.uint64(64 - shared) == prefix] for a in counts))
        again = unpack(pack(part, shared), shared, prefix)
        assert all((a == b).all() for a, b in zip(again, part, strict=True))
        expected = Counter(zip(first[own].tolist(), second[own].tolist()))
        assert dict(zip(zip(restore(again.keys, again.second).tolist(), again.second.tolist()), again.n.tolist())) == {p: 90 * n for p, n in expected.items()}
