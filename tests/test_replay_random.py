"""Replay against a serial model on random histories.

Histories are made up for the test: small key spaces so that inserts onto
present keys, updates and deletes of absent keys, key moves, swaps through a
spare key and move chains all occur, spread over several log files and two
sources, with a few images that are not JSON objects.
"""

import json
import random

import pytest

from serial_model import serial_replay
from tidemark.operators.replay import TableShape, replay

SHAPE = TableShape(key=("id",), columns=(("id", "bigint"), ("v", "string")))
COMPOSITE = TableShape(key=("a", "b"), columns=(("a", "int"), ("b", "bigint"), ("v", "string")))


def _history(rng, keys, n_events, composite=False):
    def key():
        k = rng.choice(keys)
        return {"a": k % 3, "b": k // 3} if composite else {"id": k}

    events = []
    pos = 0
    seq = 7
    for i in range(n_events):
        if rng.random() < 0.1:
            seq += 1
            pos = 0
        pos += rng.choice([4, 10, 50])
        op = rng.choice(["insert", "update", "update", "delete"])
        b = {**key(), "v": f"b{i}"}
        a = {**key(), "v": f"a{i}"} if rng.random() < 0.5 else {**b, "v": f"a{i}"}
        before = json.dumps(b) if op in ("update", "delete") else None
        after = json.dumps(a) if op in ("update", "insert") else None
        if rng.random() < 0.03:
            after = '{"id": 1, "v": ' if after else after  # cut short on purpose
        events.append((seq, pos, 0, op, before, after))
        if rng.random() < 0.1:
            # A second row of the same multi-row event.
            k2 = {**key(), "v": f"m{i}"}
            events.append((seq, pos, 1, "insert", None, json.dumps(k2)))
    return events


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
@pytest.mark.parametrize("upsert", [False, True])
def test_random_histories(spark, seed, upsert):
    rng = random.Random(seed)
    rows, base_rows, expected = [], [], []
    for source in ("s1", "s2"):
        keys = list(range(8))
        base = {(str(k),): {"id": k, "v": f"base{k}"} for k in keys if rng.random() < 0.5}
        hist = _history(rng, keys, 120)
        for k, r in base.items():
            base_rows.append((source, r["id"], r["v"]))
        for seq, pos, idx, op, b, a in hist:
            rows.append((source, seq, pos, idx, op, b, a))
        evs = [{"op": op, "before": b, "after": a} for (_, _, _, op, b, a) in sorted(hist)]
        final, _ = serial_replay(base, evs, ["id"], upsert=upsert)
        expected += [(source, int(r["id"]), r["v"]) for r in final.values()]
    ev = spark.createDataFrame(rows, "source string, log_seq bigint, log_pos bigint, row_idx int, op string, before string, after string")
    base_df = spark.createDataFrame(base_rows, "source string, id bigint, v string")
    res = replay(base_df, ev, SHAPE, upsert=upsert)
    got = sorted(tuple(r) for r in res.rows.collect())
    assert got == sorted(expected)


def test_outcomes_match_serial_model(spark):
    rng = random.Random(11)
    keys = list(range(6))
    base = {(str(k),): {"id": k, "v": "x"} for k in keys[:3]}
    hist = _history(rng, keys, 200)
    ev = spark.createDataFrame(
        [("s", *h) for h in hist],
        "source string, log_seq bigint, log_pos bigint, row_idx int, op string, before string, after string",
    )
    base_df = spark.createDataFrame([("s", r["id"], r["v"]) for r in base.values()], "source string, id bigint, v string")
    res = replay(base_df, ev, SHAPE)
    got = {(r["log_seq"], r["log_pos"], r["row_idx"]): r["kind"] for r in res.outcomes.collect()}
    ordered = sorted(hist)
    _, outcomes = serial_replay(base, [{"op": h[3], "before": h[4], "after": h[5], "c": h[:3]} for h in ordered], ["id"])
    want = {o[0]["c"]: o[1] for o in outcomes}
    assert got == want


def test_swap_through_spare_key_and_chain(spark):
    # Made-up log: swap keys 1 and 2 through spare key 9, then move 2 -> 3 -> 4.
    def img(i, v):
        return json.dumps({"id": i, "v": v})

    log = [
        (1, 10, 0, "update", img(1, "one"), img(9, "one")),
        (1, 20, 0, "update", img(2, "two"), img(1, "two")),
        (1, 30, 0, "update", img(9, "one"), img(2, "one")),
        (2, 10, 0, "update", img(2, "one"), img(3, "one")),
        (2, 20, 0, "update", img(3, "one"), img(4, "one")),
        (2, 30, 0, "update", img(1, "two"), img(4, "clash")),  # 4 is present: conflict
        (2, 40, 0, "update", img(7, "none"), img(8, "none")),  # 7 absent: no match
    ]
    ev = spark.createDataFrame([("s", *r) for r in log], "source string, log_seq bigint, log_pos bigint, row_idx int, op string, before string, after string")
    base_df = spark.createDataFrame([("s", 1, "one"), ("s", 2, "two")], "source string, id bigint, v string")
    res = replay(base_df, ev, SHAPE)
    assert sorted(tuple(r) for r in res.rows.collect()) == [("s", 1, "two"), ("s", 4, "one")]
    kinds = {(r["log_seq"], r["log_pos"]): r["kind"] for r in res.outcomes.collect()}
    assert kinds[(2, 30)] == "conflict"
    assert kinds[(2, 40)] == "no_match"


def test_move_decisions_need_rounds(spark):
    # Made-up log where a failed move frees a later one: moving 5 -> 6 fails
    # (5 absent), so 6 stays absent and the move 1 -> 6 succeeds.
    def img(i, v):
        return json.dumps({"id": i, "v": v})

    log = [
        (1, 10, 0, "update", img(5, "x"), img(6, "x")),
        (1, 20, 0, "update", img(1, "a"), img(6, "a")),
        (1, 30, 0, "update", img(6, "a"), img(2, "a")),
    ]
    ev = spark.createDataFrame([("s", *r) for r in log], "source string, log_seq bigint, log_pos bigint, row_idx int, op string, before string, after string")
    base_df = spark.createDataFrame([("s", 1, "a"), ("s", 2, "b")], "source string, id bigint, v string")
    res = replay(base_df, ev, SHAPE)
    # 6 -> 2 conflicts (2 present), so the row stays at 6.
    assert sorted(tuple(r) for r in res.rows.collect()) == [("s", 2, "b"), ("s", 6, "a")]
    assert res.rounds >= 2


def test_composite_key_matches_on_both_columns(spark):
    rng = random.Random(5)
    keys = list(range(9))
    base = {}
    for k in keys[:4]:
        base[(str(k % 3), str(k // 3))] = {"a": k % 3, "b": k // 3, "v": "base"}
    hist = _history(rng, keys, 150, composite=True)
    ev = spark.createDataFrame([("s", *h) for h in hist], "source string, log_seq bigint, log_pos bigint, row_idx int, op string, before string, after string")
    # Drop the cut-short images' effect in both models alike.
    base_df = spark.createDataFrame([("s", r["a"], r["b"], r["v"]) for r in base.values()], "source string, a int, b bigint, v string")
    res = replay(base_df, ev, COMPOSITE)
    final, _ = serial_replay(base, [{"op": h[3], "before": h[4], "after": h[5]} for h in sorted(hist)], ["a", "b"])
    want = sorted(("s", int(r["a"]), int(r["b"]), r["v"]) for r in final.values())
    assert sorted(tuple(r) for r in res.rows.collect()) == want


def test_cascade_of_dependent_moves(spark):
    # Made-up log: the first move fails (key 100 absent), which leaves key 0
    # free for the second move, which frees key 1 for the third, and so on;
    # each decision depends on the one before it.
    def img(i):
        return json.dumps({"id": i, "v": f"v{i}"})

    depth = 6
    log = [(1, 10, 0, "update", img(100), img(0))]
    for k in range(1, depth + 1):
        log.append((1, 10 + 10 * k, 0, "update", img(k), img(k - 1)))
    base = {(str(k),): {"id": k, "v": f"v{k}"} for k in range(1, depth + 1)}
    ev = spark.createDataFrame([("s", *r) for r in log], "source string, log_seq bigint, log_pos bigint, row_idx int, op string, before string, after string")
    base_df = spark.createDataFrame([("s", r["id"], r["v"]) for r in base.values()], "source string, id bigint, v string")
    res = replay(base_df, ev, SHAPE)
    final, _ = serial_replay(base, [{"op": r[3], "before": r[4], "after": r[5]} for r in log], ["id"])
    assert sorted(tuple(r) for r in res.rows.collect()) == sorted(("s", int(r["id"]), r["v"]) for r in final.values())
    assert res.rounds >= depth
