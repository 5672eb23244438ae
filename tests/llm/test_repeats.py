"""Removal of repeated strings against a comparison of all of them, and suffix order against sorting."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tidemark.llm import repeats
from tidemark.llm.suffixes import previous_factors, suffix_order


def brute_force(rows, length, keep_first):
    places = defaultdict(list)
    data = {i: (t or "").encode() for i, t in rows}
    for i in sorted(data):
        for k in range(len(data[i]) - length + 1):
            places[data[i][k : k + length]].append((i, k))
    gone = {i: set() for i in data}
    for found in places.values():
        for i, k in found[1 if keep_first else 0 :] if len(found) > 1 else []:
            gone[i].update(range(k, k + length))
    return {i: bytes(b for k, b in enumerate(t) if k not in gone[i]) for i, t in data.items()}


def made_up(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abé", k=rng.randrange(1, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(rng.randrange(8, 40)) for _ in range(6)]
    texts = [text(rng.randrange(20)) + rng.choice(passages)[rng.randrange(9) :] + text(rng.randrange(20)) for _ in range(90)]
    for _ in range(30):
        copy = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            copy[rng.randrange(len(copy))] = "X"
        texts.append("".join(copy))
    texts += [passages[0] * 3, "a" * 200, "ab" * 90, None, "", "short", None, texts[5], "é" * 60]
    return list(enumerate(texts))


@pytest.mark.parametrize("most", [4096, 3])
@pytest.mark.parametrize("keep_first", [False, True])
def test_equals_brute_force(spark, docs, monkeypatch, most, keep_first):
    monkeypatch.setattr(repeats, "MOST", most)
    monkeypatch.setattr(repeats, "BLOCK", 2000)
    rows = made_up(most)
    got = repeats.remove_repeats(docs(*rows).repartition(3), 32, keep_first).collect()
    expected = brute_force(rows, 32, keep_first)
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == expected
    for r in got:
        text, kept = (rows[r["doc_id"]][1] or "").encode(), b""
        at = 0
        for start, end in r["removed"]:
            assert at <= start < end and (at < start or not at)
            kept, at = kept + text[at:start], end
        assert kept + text[at:] == expected[r["doc_id"]]


def test_repeated_rows_and_no_rows(spark, docs):
    text = "one two three four five six seven"
    rows = docs((1, text), (1, text), (None, "other"), (None, None))
    left = lambda keep_first: sorted(bytes(r["kept"]) for r in repeats.remove_repeats(rows, 20, keep_first).collect())
    assert left(False) == [b"", b"", b"", b"other"]
    assert left(True) == sorted([b"", b"other", text.encode(), text.encode()])
    assert repeats.remove_repeats(docs()).count() == 0


@pytest.mark.parametrize("length", [8, 13, 32, 50])
def test_longest_previous_factors(length):
    rng = np.random.default_rng(length)
    for _ in range(30):
        data = rng.integers(97, 97 + rng.integers(1, 4), rng.integers(length, 200)).astype(np.uint8)
        text, starts = data.tobytes(), np.arange(len(data) - length + 1)
        order, common = suffix_order(data, starts, length)
        assert order.tolist() == sorted(starts.tolist(), key=lambda i: (text[i : i + length], i))
        factors, source = previous_factors(order, common)
        for i, n, at in zip(order, factors, source, strict=True):
            agree = lambda j, i=i: next((k for k in range(length) if text[i + k] != text[j + k]), length)
            assert n == max(map(agree, range(i)), default=0)
            assert n == 0 or (order[at] < i and agree(order[at]) == n)
