"""Similar documents against a comparison of all pairs."""

import random
import re

import pytest

from tidemark.llm import similarity
from union_find import union_find


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def all_pairs(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    links = [(i, i) for i, _ in rows]
    links += [(i, j) for i, a in sets for j, b in sets if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    groups = union_find(links)
    return sorted((i, len(s), groups[i]) for i, s in sets)


def made_up(seed, families):
    """Families of texts with a few words changed, a shared passage, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage = [word() for _ in range(30)]
    texts = []
    for size in families:
        first = [word() for _ in range(rng.choice([3, 8, 40, 90]))]
        for _ in range(size):
            text = list(rng.choice(texts[-3:]).split()) if texts and size > 60 and rng.random() < 0.5 else list(first)
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = word()
            texts.append(" ".join(text + (passage if rng.random() < 0.3 else [])))
    texts += [None, "", " \n", texts[0], texts[0].upper(), "a b c", "A b  c", "a b c d"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [128, 4])
def test_equals_all_pairs(spark, docs, monkeypatch, block):
    monkeypatch.setattr(similarity, "BLOCK", block)
    monkeypatch.setattr(similarity, "PART", 3 * block)
    rows = made_up(block, [1] * 40 + [2, 3, 5] * 12 + [90])
    got = similarity.similar_documents(docs(*rows).repartition(3)).collect()
    assert sorted(map(tuple, got)) == all_pairs(rows)


def test_no_documents(spark, docs):
    assert similarity.similar_documents(docs()).count() == 0
