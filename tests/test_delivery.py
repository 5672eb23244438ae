"""Net changes applied one by one to tables that check their keys."""

import random
from collections import Counter

import pytest
from test_temporal import Watcher, images, pq

from tidemark.operators.deliver import ordered_changes
from tidemark.plans import delivery


class Target:
    """Members and rentals of one source, as maps from key to row, that raise when a key breaks."""

    def __init__(self, tables, final):
        self.tables = {tbl: dict(rows) for tbl, rows in tables.items()}
        self.free_emails = {e for state in (tables, final) for e, n in Counter(r["email"] for r in state["members"].values()).items() if n > 1}
        self.free_members = {r["member_id"] for state in (tables, final) for r in state["rentals"].values() if r["member_id"] not in state["members"]}

    def check(self):
        emails = Counter(r["email"] for r in self.tables["members"].values() if r["email"] is not None)
        assert {e for e, n in emails.items() if n > 1} <= self.free_emails
        assert {r["member_id"] for r in self.tables["rentals"].values()} - set(self.tables["members"]) <= self.free_members | {None}

    def apply(self, changes, check_each=True):
        turns = [(c["step"], False, c) for c in changes] + [(c["park_step"], True, c) for c in changes if c["park_step"] is not None]
        random.Random(7).shuffle(turns)
        for _, parks, c in sorted(turns, key=lambda x: x[0]):
            rows = self.tables[c["tbl"]]
            assert (c["row_key"] in rows) == (parks or c["change"] != "insert")
            if parks:
                assert c["park_step"] < c["step"]
                rows[c["row_key"]] = {**rows[c["row_key"]], "email": None}
            elif c["change"] == "delete":
                del rows[c["row_key"]]
            else:
                rows[c["row_key"]] = c["row"]
            if check_each:
                self.check()
        self.check()


def random_state(rng):
    members = {k: {"email": rng.choice(["a", "b", "c", "d", "e", None, ""]), "name": rng.choice("xy")} for k in "12345" if rng.random() < 0.8}
    rentals = {k: {"member_id": rng.choice([*members, None, "9"])} for k in "6789" if rng.random() < 0.7}
    return {"members": members, "rentals": rentals}


def test_no_key_breaks_while_values_pass_between_rows(spark):
    rng, states, rows = random.Random(3), {}, []
    swap = lambda a, b: {"members": {"1": {"email": a, "name": "x"}, "2": {"email": b, "name": "x"}}, "rentals": {}}
    states["swap"] = swap("a", "b"), swap("b", "a")
    for i in range(150):
        states[str(i)] = random_state(rng), random_state(rng)
    for source, (old, new) in states.items():
        for tbl in old:
            for key in old[tbl].keys() | new[tbl].keys():
                if old[tbl].get(key) != new[tbl].get(key):
                    rows.append((source, tbl, key, old[tbl].get(key), new[tbl].get(key)))
    changes = spark.createDataFrame(rows, "source string, tbl string, row_key string, old map<string,string>, new map<string,string>")
    got = [{**r.asDict(), "row": r["new"]} for r in ordered_changes(changes, ["members", "rentals"], {"members": "email"}).collect()]
    assert len(got) == len(rows)
    for source, (old, new) in states.items():
        own = [c for c in got if c["source"] == source]
        for c in own:
            if c["park_step"] is not None:
                assert c["old"]["email"] in {r["email"] for k, r in new["members"].items() if k != c["row_key"]}
        target = Target(old, new)
        target.apply(own)
        assert target.tables == new
    assert [c["park_step"] for c in got if c["source"] == "swap"] == [1, 1]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_delivery_turns_the_dump_into_the_replica(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    keys = {"members": ("member_id",), "rentals": ("store_id", "rental_no")}
    order = {}
    for r in sorted(pq.read_table(f"{folder}/column_catalog.parquet").to_pylist(), key=lambda r: r["ordinal"]):
        order.setdefault((r["source"], r["tbl"]), {})[r["column_name"]] = None
    whole = lambda source, tbl, row: {c: row.get(c) for c in order[source, tbl]}
    first, last = {}, {}
    for tbl, key in keys.items():
        for source, row in images(folder, tbl):
            first.setdefault(source, {t: {} for t in keys})[tbl]["|".join(row[k] for k in key)] = whole(source, tbl, row)
    for (source, tbl), rows in Watcher(folder).rows.items():
        last.setdefault(source, {t: {} for t in keys})[tbl] = {"|".join(map(str, k)): whole(source, tbl, r) for k, r in rows.items()}
    got = [r.asDict() for r in delivery.deliver_changes(spark, folder).collect()]
    assert got and max(c["step"] for c in got) <= 10
    for source in first:
        own = [{**c, "row": c["new_values"] and dict(zip(order[source, c["tbl"]], c["new_values"], strict=True))} for c in got if c["source"] == source]
        target = Target(first[source], last[source])
        target.apply(own, check_each=len(first[source]["members"]) < 500)
        assert target.tables == last[source]
        assert all(c["change"] != "update" or first[source][c["tbl"]][c["row_key"]] != c["row"] for c in own)


def test_changes_are_found_once(spark, sf0001, monkeypatch):
    """The order reads the changes several times, so they are written before."""
    plans = []

    def seen(changes, *rest):
        plans.append(changes._jdf.queryExecution().executedPlan().toString())
        return ordered_changes(changes, *rest)

    monkeypatch.setattr(delivery, "ordered_changes", seen)
    delivery.deliver_changes(spark, sf0001)
    assert len(plans) == 1 and "Join" not in plans[0]
