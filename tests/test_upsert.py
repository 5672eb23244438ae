"""Fast replay of a two-column key against a plain last-change-wins replay."""

import pyarrow.parquet as pq
import pytest

from test_temporal import images, parsed
from tidemark.plans import replication

KEY = ("store_id", "rental_no")


def last_change_wins(folder):
    rows = {}
    for source, row in images(folder, "rentals"):
        rows[source, *(row[k] for k in KEY)] = row
    gates = {r["source"]: (r["snapshot_seq"], r["snapshot_pos"]) for r in pq.read_table(f"{folder}/table_catalog.parquet").to_pylist() if r["tbl"] == "rentals"}
    events = {}
    for r in pq.read_table(f"{folder}/row_changes.parquet").to_pylist():
        if r["tbl"] == "rentals" and r["source"] in gates and (r["log_seq"], r["log_pos"]) >= gates[r["source"]]:
            events[r["source"], r["log_seq"], r["log_pos"], r["row_idx"]] = r
    for (source, *_), r in sorted(events.items()):
        old, new = parsed(r["before"]), parsed(r["after"])
        if (r["op"] != "insert" and old is None) or (r["op"] != "delete" and new is None):
            continue
        if r["op"] != "insert":
            rows.pop((source, *(old.get(k) for k in KEY)), None)
        if r["op"] != "delete" and None not in (key := tuple(new.get(k) for k in KEY)):
            rows[source, *key] = new
    return {(s, int(a), int(b), r.get("amount"), r.get("state"), r.get("returned_at"), r.get("notes")) for (s, a, b), r in rows.items()}


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_rentals(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    got = replication.replay_rentals_upsert(spark, folder).select("source", *KEY, "amount", "state", "returned_at", "notes").collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == last_change_wins(folder)
