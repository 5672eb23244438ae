"""Replica jobs on the test tables, against the serial model."""

import pandas as pd
import pytest

from serial_model import serial_replay, text
from tidemark.plans import replication as R
from tidemark.plans.shapes import SHAPES


def _text(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return text(v)


def serial(folder, tbl, *, cut=None, upsert=False, closed_only=False, sources=None):
    key = list(SHAPES[tbl].key)
    cols = SHAPES[tbl].names()
    rc = pd.read_parquet(f"{folder}/row_changes.parquet")
    if closed_only:
        led = pd.read_parquet(f"{folder}/batch_ledger.parquet")
        rc = rc[rc.batch_id.isin(led[led.processed].batch_id)]
    cat = pd.read_parquet(f"{folder}/table_catalog.parquet")
    base = pd.read_parquet(f"{folder}/{tbl}.parquet")
    rc = rc[rc.tbl == tbl].sort_values("batch_id", kind="stable").drop_duplicates(["source", "log_seq", "log_pos", "row_idx"])
    out = []
    for src in sorted(set(base.source) | set(rc.source)):
        if sources and src not in sources:
            continue
        g = rc[rc.source == src]
        c = cat[(cat.source == src) & (cat.tbl == tbl)]
        if len(c):
            c = c.iloc[0]
            g = g[(g.log_seq > c.snapshot_seq) | ((g.log_seq == c.snapshot_seq) & (g.log_pos >= c.snapshot_pos))]
            if cut is not None:
                cs = c.snapshot_seq + cut
                g = g[(g.log_seq < cs) | ((g.log_seq == cs) & (g.log_pos < 4))]
        g = g.sort_values(["log_seq", "log_pos", "row_idx"])
        b = base[base.source == src].drop_duplicates()
        bd = {tuple(_text(r[k]) for k in key): {c2: r[c2] for c2 in cols} for r in b.to_dict("records")}
        rows, _ = serial_replay(bd, g.to_dict("records"), key, upsert=upsert)
        out += [tuple([src] + [_text(r.get(c2)) for c2 in cols]) for r in rows.values()]
    return sorted(out, key=repr)


def got(df):
    return sorted((tuple(_text(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_replay_members(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    assert got(R.replay_members(spark, folder)) == serial(folder, "members")


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_replay_rentals(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    assert got(R.replay_rentals(spark, folder)) == serial(folder, "rentals")


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_replay_upsert_members(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    assert got(R.replay_upsert_members(spark, folder)) == serial(folder, "members", upsert=True)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_replica_as_of(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    assert got(R.replica_as_of(spark, folder)) == serial(folder, "members", cut=14)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_sync_tables_equals_replay_of_the_source(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    assert got(R.sync_tables(spark, folder)) == serial(folder, "rentals", sources={"shop_us"})


def test_consolidate_restricted_to_one_source_equals_its_replay(spark, sf001):
    rows = R.consolidate_members(spark, sf001)
    one = got(rows.where("source = 'kiosk'").select("source", "member_id", "email", "status", "credit", "login_count"))
    alone = [(r[0], r[1], r[2], r[4], r[5], r[8]) for r in serial(sf001, "members", sources={"kiosk"})]
    assert one == sorted(alone, key=repr)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_replay_staged_log_counts_closed_batches_only(spark, data_dir, size):
    sf001 = f"{data_dir}/{size}"
    report = {(r["source"], r["tbl"]): r["live_rows"] for r in R.replay_staged_log(spark, sf001).collect()}
    exp = serial(sf001, "members", closed_only=True)
    for src in {r[0] for r in exp}:
        assert report[(src, "members")] == sum(1 for r in exp if r[0] == src)


def test_member_history_ends_where_next_version_starts(spark, sf001):
    h = R.member_history(spark, sf001).toPandas()
    current = h[h.to_seq.isna()]
    live = R.replay_members(spark, sf001).toPandas()
    assert len(current) == len(live)
    assert set(zip(current.source, current.member_id)) == set(zip(live.source, live.member_id))


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_net_changes_is_the_difference_of_two_cuts(spark, data_dir, size):
    sf001 = f"{data_dir}/{size}"
    lo = {(r[0], r[1]): r for r in serial(sf001, "members", cut=8)}
    hi = {(r[0], r[1]): r for r in serial(sf001, "members", cut=16)}
    want = {}
    for k in set(lo) | set(hi):
        if k not in lo:
            want[k] = "insert"
        elif k not in hi:
            want[k] = "delete"
        elif lo[k] != hi[k]:
            want[k] = "update"
    res = {(r["source"], str(r["member_id"])): r["change"] for r in R.net_changes(spark, sf001).collect()}
    assert res == want


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_one_pass_multi_table_replay_equals_per_table_replays(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    many = R.replay_many(spark, folder, ["members", "rentals"])
    for tbl in ("members", "rentals"):
        one = R.replay_table(spark, folder, tbl)
        assert got(many[tbl].rows) == got(one.rows)
        assert got(many[tbl].outcomes) == got(one.outcomes)
