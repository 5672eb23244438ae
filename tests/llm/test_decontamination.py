"""Benchmark overlap against a direct search for every window."""

import random
import re

from tidemark.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(text, items):
    w = words(text)
    hit, found = set(), set()
    for item, body in items:
        v = words(body)
        size = min(len(v), d.SPAN)
        windows = {tuple(v[i : i + size]) for i in range(len(v) - size + 1)} if v else set()
        for i in range(len(w) - size + 1 if v else 0):
            if tuple(w[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found |= {str(item)} if item is not None else set()
    return len(w), len(hit), sorted(found)


def made_up(seed):
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choice(["ab", "Cd", "éf", "g-h", "x", "1", "the"]) for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 11, 30]))) for i in range(12)] + [(None, text(12)), (3, text(14)), (90, None), (91, ""), (92, "--")]
    docs = []
    for i in range(60):
        parts = [text(rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            body = words(rng.choice(items)[1])
            cut = rng.randrange(len(body) + 1)
            parts += [" ".join(body[cut : cut + rng.randrange(20)]), text(rng.randrange(8))]
        docs.append((i, rng.choice([" ", "\n", ". "]).join(parts)))
    return [*docs, (5, docs[5][1]), (None, "ab"), (70, None), (71, ""), (72, " ".join(["long"] * 200_000))], items


def check(spark, docs):
    rows, items = made_up(4)
    found = d.find_benchmark(docs(*rows), spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["doc_id", "text", "n_words", "hit_spans", "hit_items"]
    got = found.select("doc_id", "text", "n_words", d.hit_words(), "hit_items").collect()
    assert sorted(map(repr, [(r[0], *r[2:]) for r in got])) == sorted(repr((i, *search(t, items))) for i, t in rows)
    return got


def test_equals_direct_search(spark, docs):
    assert any(r[3] for r in check(spark, docs))


def test_benchmark_in_several_blocks(spark, docs, monkeypatch):
    monkeypatch.setattr(d, "BLOCK_BYTES", 300)
    check(spark, docs)


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert d.find_benchmark(docs((1, "a b")), none).first()["hit_items"] == []
    assert d.find_benchmark(docs(), none).count() == 0
