"""Runs against a comparison of every word with those after it."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import runs


def brute_force(text):
    w = (text or "").split()
    found = {}
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j > i and j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    listed = sorted((i, q, j) for (i, j), q in found.items())
    dropped = {k for i, q, j in listed for k in range(i + q, j)}
    return [(i, j - i, q) for i, q, j in listed], " ".join(x for k, x in enumerate(w) if k not in dropped)


def made_up(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(120):
        w = rng.choices("abcdefghijk"[: rng.randrange(1, 11)], k=rng.randrange(60))
        for _ in range(rng.randrange(4)):
            part = rng.choices(["x", "y", "zé", "Z"], k=rng.randrange(1, 30))
            n = rng.randrange(5 * len(part) + 14)
            at = rng.randrange(len(w) + 1)
            w[at:at] = (part * 20)[:n]
        texts.append(rng.choice([" ", "\n", " \t "]).join(w))
    return texts + [None, "", " \n", "a " * 12, "a " * 11, "ab " * 3000, " ".join(map(str, range(400))) * 3]


@pytest.mark.parametrize("largest", [1 << 12, 4])
def test_equals_brute_force(monkeypatch, largest):
    monkeypatch.setattr(runs, "LARGEST_BLOCK", largest)
    texts = made_up(largest)
    part = runs.Slice(pa.array(texts))
    found, collapsed = runs.describe(part)
    got = [([tuple(r.values()) for r in row], text) for row, text in zip(found.to_pylist(), collapsed.to_pylist(), strict=True)]
    assert got == [brute_force(t) for t in texts]


def test_on_a_table(spark, docs):
    rows = list(enumerate(["p q r s t u " * 4, None, "", "once only"] * 2))
    got = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"], r["n_words"]) for r in runs.find_runs(docs(*rows)).collect()}
    assert got == {i: (*brute_force(t), "x") for i, t in rows}
    assert runs.find_runs(docs()).count() == 0


@pytest.mark.parametrize("size", [8, 64, 256, 1 << 14])
def test_transform_is_exact(size):
    x = np.random.default_rng(size).integers(0, runs.PRIME, (2, size)).astype(float)
    again = runs.reduced(runs.transform(runs.transform(x), inverse=True) * pow(size, -1, runs.PRIME))
    assert (again % runs.PRIME == x).all()
