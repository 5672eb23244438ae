"""Ordered work split by log position gives the same results at any width."""

import json

import pytest

from tidemark.functions import coords
from tidemark.operators.history import versions
from tidemark.operators.replay import TableShape
from tidemark.plans import logs

SHAPE = TableShape(key=("id",), columns=(("id", "bigint"), ("v", "string")))


def busy_key(spark):
    """A made-up log: one file in which one key is removed, added, changed and moved away and back."""
    steps = ["update", "delete", "insert", "insert", "away", "update", "back", "delete", "update", "insert"]
    rows = []
    for i in range(60):
        step = steps[i % len(steps)]
        op = "update" if step in ("away", "back") else step
        before = {"id": 2 if step == "back" else 1, "v": "old"}
        after = {"id": 2 if step == "away" else 1, "v": f"v{i}"}
        rows.append(("s", 7, 10 * (i // 2), i % 2, op, json.dumps(before) if op != "insert" else None, json.dumps(after) if op != "delete" else None))
    schema = "source string, log_seq bigint, log_pos bigint, row_idx int, op string, before string, after string"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("width", [1 << 40, 1 << 20])
def test_ddl_segments_do_not_depend_on_the_width(spark, sf0001, monkeypatch, width):
    expected = sorted(map(tuple, logs.segment_log(spark, sf0001).collect()))
    monkeypatch.setattr(coords, "SEGMENT_BYTES", width)
    assert sorted(map(tuple, logs.segment_log(spark, sf0001).collect())) == expected
