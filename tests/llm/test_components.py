"""Components against a union-find, on chains, stars and random graphs."""

import random

import pytest

from tidemark.llm import components as module
from tidemark.llm.components import components
from union_find import union_find


@pytest.mark.parametrize("rest", [3, 50_000])
@pytest.mark.parametrize("shape", ["chain", "star", "random", "none"])
def test_equals_union_find(spark, monkeypatch, shape, rest):
    monkeypatch.setattr(module, "REST", rest)
    rng = random.Random(5)
    links = {
        "chain": [(i + 1, i) for i in range(60)],
        "star": [(30, i) for i in range(60)],
        "random": [(rng.randrange(90), rng.randrange(90)) for _ in range(60)],
        "none": [],
    }[shape]
    got = components(spark.createDataFrame([*links, *links[:3], (None, 4)], "x long, y long")).collect()
    assert {r["node"]: r["component"] for r in got} == union_find(links)
    assert len(got) == len(union_find(links))
