"""What replicas held during the replay, against a plain replay event by event."""

import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tidemark.plans import temporal

KEYS = {"members": ("member_id",), "rentals": ("store_id", "rental_no")}


def text(v):
    return v if v is None or isinstance(v, str) else ("true" if v else "false") if isinstance(v, bool) else format(Decimal(str(v)), "f")


def images(folder, tbl):
    """Dump rows as the log shows them."""
    for r in pq.read_table(f"{folder}/{tbl}.parquet").to_pylist():
        source = r.pop("source")
        show = lambda n, v: str(int.from_bytes(v, "big")) if n == "flags" else v.hex() if isinstance(v, bytes) else text(v)
        yield source, {n: show(n, v) for n, v in r.items()}


def parsed(image):
    try:
        v = json.loads(image or "", parse_float=Decimal)
    except ValueError:
        return None
    return {n: text(x) if not isinstance(x, (dict, list)) else json.dumps(x) for n, x in v.items()} if isinstance(v, dict) else None


class Watcher:
    """Replays both tables and notes what the jobs report."""

    def __init__(self, folder):
        names = {}
        for r in pq.read_table(f"{folder}/column_catalog.parquet").to_pylist():
            names.setdefault((r["source"], r["tbl"]), set()).add(r["column_name"])
        self.rows = {}
        for tbl, key in KEYS.items():
            for source, row in images(folder, tbl):
                place = self.rows.setdefault((source, tbl), {})
                at = tuple(row[k] for k in key)
                place[at] = min(place.get(at, row), row, key=json.dumps)
        gates = {(r["source"], r["tbl"]): (r["snapshot_seq"], r["snapshot_pos"]) for r in pq.read_table(f"{folder}/table_catalog.parquet").to_pylist()}
        events = {}
        for r in pq.read_table(f"{folder}/row_changes.parquet").to_pylist():
            if r["tbl"] in KEYS and (r["source"], r["tbl"]) in gates and (r["log_seq"], r["log_pos"]) >= gates[r["source"], r["tbl"]]:
                c = r["source"], r["log_seq"], r["log_pos"], r["row_idx"]
                events[c] = min(events.get(c, r), r, key=lambda x: x["batch_id"])
        self.diverged, self.opened, self.orphans, self.shared = set(), set(), {}, {}
        self.open_orphans, self.open_shared = {}, {}
        for source in {s for s, _ in self.rows}:
            self.look(source, (None,) * 3, None)
        for (source, *c), r in sorted(events.items()):
            self.apply(source, tuple(c), r, names.get((source, r["tbl"]), ()))

    def apply(self, source, c, r, names):
        tbl, op = r["tbl"], r["op"]
        rows, key = self.rows.setdefault((source, tbl), {}), KEYS[tbl]
        old, new = parsed(r["before"]), parsed(r["after"])
        if (op != "insert" and old is None) or (op != "delete" and new is None):
            return
        b, a = (tuple(x.get(k) for k in key) if x is not None else None for x in (old, new))
        if (op != "insert" and None in b) or (op != "delete" and None in a):
            return
        if op != "insert" and b in rows:
            self.diverged |= {(source, tbl, *c, n, old.get(n), rows[b].get(n)) for n in names if old.get(n) != rows[b].get(n)}
        if op == "insert":
            if a in rows:
                return
        elif b not in rows or (op == "update" and a != b and a in rows):
            return
        if op == "insert" and tbl == "rentals":
            m = self.rows.get((source, "members"), {}).get((new.get("member_id"),))
            number = lambda v: None if v is None else int(v)
            self.opened.add((source, *c, *map(int, a), number(new.get("member_id")), m is not None, *((m["status"], m["credit"], number(m["login_count"])) if m else (None,) * 3)))
        if op != "insert":
            del rows[b]
        if op != "delete":
            rows[a] = new
        self.look(source, c, tbl)

    def look(self, source, c, tbl):
        members = self.rows.get((source, "members"), {})
        now = {(source, *k, r["member_id"]) for k, r in self.rows.get((source, "rentals"), {}).items() if r.get("member_id") is not None and (r["member_id"],) not in members}
        mine = {k for k in self.open_orphans if k[0] == source}
        self.open_orphans |= {k: c for k in now - mine}
        for k in mine - now:
            self.orphans[k, self.open_orphans.pop(k)] = (*c, tbl)
        if tbl == "rentals":
            return
        held = {}
        for r in members.values():
            held[r.get("email")] = held.get(r.get("email"), 0) + 1
        now = {(source, e): n for e, n in held.items() if n > 1 and e is not None}
        for k in [k for k in self.open_shared if k[0] == source and k not in now]:
            start, most = self.open_shared.pop(k)
            self.shared[k, start] = (c, most)
        for k, n in now.items():
            start, most = self.open_shared.get(k, (c, 0))
            self.open_shared[k] = start, max(most, n)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def watched(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, Watcher(folder)


def test_replica_divergence(spark, watched):
    got = [tuple(r) for r in temporal.replica_divergence(spark, watched[0]).collect()]
    assert len(got) == len(set(got)) and set(got) == watched[1].diverged


def test_rental_member_as_of(spark, watched):
    got = [tuple(r) for r in temporal.rental_member_as_of(spark, watched[0]).collect()]
    assert len(got) == len(set(got)) and set(got) == watched[1].opened and got


def test_orphan_periods(spark, watched):
    folder, w = watched
    got = sorted(map(str, map(tuple, temporal.orphan_periods(spark, folder).collect())))
    ended = [(s, int(a), int(b), int(m), *start, *end) for ((s, a, b, m), start), end in w.orphans.items()]
    lasting = [(s, int(a), int(b), int(m), *start, None, None, None, None) for (s, a, b, m), start in w.open_orphans.items()]
    assert got == sorted(map(str, ended + lasting)) and got


def test_duplicate_value_periods(spark, watched):
    folder, w = watched
    got = sorted(map(str, map(tuple, temporal.duplicate_value_periods(spark, folder).collect())))
    ended = [(s, "members", "email", e, *start, *end, most) for ((s, e), start), (end, most) in w.shared.items()]
    lasting = [(s, "members", "email", e, *start, None, None, None, most) for (s, e), (start, most) in w.open_shared.items()]
    assert got == sorted(map(str, ended + lasting))
