"""Mixing: shares, cheapest routes and words taken per source."""

import random

import pytest

from tidemark.llm.mixing import mix, route, share_out


def test_excess_is_shared_anew():
    assert share_out({"a": 10, "b": 100, "c": 100}, {"a": 3, "b": 1, "c": 2}, 210, 2) == {"a": 20.0, "b": pytest.approx(190 / 3), "c": pytest.approx(380 / 3)}
    assert share_out({}, {}, 0, 2) == {}


def test_words_are_not_repeated_while_others_are_free():
    # "b" alone can fill b, so the shared words must go to a.
    flow = route({("a", "b"): 10, ("b",): 10, ("a",): 5}, {"a": 15, "b": 10}, copies=2)
    assert {p: sum(f.values()) for p, f in flow.items()} == {("a", "b"): 10, ("b",): 10, ("a",): 5}
    flow = route({("a", "b"): 10, ("b",): 10}, {"a": 14, "b": 10}, copies=2)
    assert sum(flow["a", "b"].values()) == pytest.approx(14) and flow["b",]["b"] == pytest.approx(10)


def test_sources_come_near_targets(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([["a"], ["b"], ["c"], [None], ["a", "c"]]), rng.randrange(60)) for i in range(4000)]
    rows += [rows[0], (None, ["a"], 5), (4001, ["b"], None), (4002, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    got = mix(docs, [3, 1, 2], 1.5, 2).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, mix(docs.repartition(7), [3, 1, 2], 1.5, 2).collect()))
    assert len(got) == len(rows) - 1
    targets = {r["sources"][0]: r["target"] for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in got))
    for source, target in targets.items():
        assert abs(sum(r["size"] * r["uses"].count(source) for r in got) - target) <= 120
    assert all(len(r["uses"]) <= 2 and set(r["uses"]) <= set(r["sources"]) for r in got)


def test_no_documents(spark):
    assert mix(spark.createDataFrame([], "doc_id long, sources array<string>, size long"), [1], 1.5, 2).count() == 0
