"""Jobs without result SQL, checked against plain pandas versions."""

import json
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pytest

from serial_model import parse, serial_replay, text
from test_replicas import _text, serial
from tidemark.plans import replication as R


def _events(folder, tbl, ops):
    rc = pd.read_parquet(f"{folder}/row_changes.parquet")
    rc = rc[(rc.tbl == tbl) & rc.op.isin(ops)]
    return rc.sort_values("batch_id", kind="stable").drop_duplicates(["source", "log_seq", "log_pos", "row_idx"])


def _dec(v, p, s):
    p, s = int(p), int(s)
    try:
        d = Decimal(v).quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
    except (InvalidOperation, TypeError, ValueError):
        return None
    return d if len(d.as_tuple().digits) - max(-d.as_tuple().exponent, 0) <= p - s else None


def _conform_pandas(folder, tbl):
    dump = pd.read_parquet(f"{folder}/{tbl}.parquet").drop_duplicates()
    cat = pd.read_parquet(f"{folder}/column_catalog.parquet")
    keys = pd.read_parquet(f"{folder}/table_catalog.parquet")
    fails = set()
    for r in dump.to_dict("records"):
        spec = cat[(cat.source == r["source"]) & (cat.tbl == tbl)]
        key = keys[(keys.source == r["source"]) & (keys.tbl == tbl)].key_cols.iloc[0]
        row_key = "|".join(_text(r[k]) or "" for k in key)
        for c in spec.itertuples():
            v = r[c.column_name]
            v = None if v is None or (isinstance(v, float) and v != v) else v
            conv, bad = v, False
            if v is not None and c.data_type in ("int", "smallint", "bigint", "tinyint"):
                t = _text(v)
                lo, hi = (0, {"int": 4294967295, "smallint": 65535, "bigint": 2**64 - 1, "tinyint": 255}[c.data_type]) if "unsigned" in c.column_type else (
                    {"int": -2**31, "smallint": -2**15, "bigint": -2**63, "tinyint": -128}[c.data_type],
                    {"int": 2**31 - 1, "smallint": 2**15 - 1, "bigint": 2**63 - 1, "tinyint": 127}[c.data_type])
                bad = not (t.strip().lstrip("+-").isdigit() and lo <= int(t) <= hi)
            elif v is not None and c.data_type == "decimal":
                ps = c.column_type[c.column_type.index("(") + 1 : -1].split(",")
                conv = _dec(v, ps[0], ps[1])
                bad = conv is None
            elif v is not None and c.data_type in ("date", "datetime", "timestamp"):
                if v.startswith("0000-00-00"):
                    conv = None
                else:
                    fmt = "%Y-%m-%d" if c.data_type == "date" else "%Y-%m-%d %H:%M:%S"
                    try:
                        datetime.strptime(v, fmt)
                    except ValueError:
                        bad, conv = True, None
            if bad:
                fails.add((r["source"], tbl, row_key, c.column_name, "type"))
                conv = None
            length = c.char_max_length if c.char_max_length == c.char_max_length else None
            if length is None and c.data_type in ("varchar", "char"):
                length = int(c.column_type[c.column_type.index("(") + 1 : -1])
            if v is not None and c.data_type in ("varchar", "char") and len(v) > length:
                fails.add((r["source"], tbl, row_key, c.column_name, "length"))
            labels = c.enum_labels
            if c.data_type == "enum" and labels is None:
                labels = [x.strip("'") for x in c.column_type[c.column_type.index("(") + 1 : -1].split(",")]
            if v is not None and c.data_type == "enum" and v not in list(labels):
                fails.add((r["source"], tbl, row_key, c.column_name, "enum"))
            if conv is None and not c.is_nullable:
                fails.add((r["source"], tbl, row_key, c.column_name, "not_null"))
    return dump, fails


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_replay_conflicts_match_serial_outcomes(spark, data_dir, size):
    sf001 = f"{data_dir}/{size}"
    want = set()
    for tbl, key in (("members", ["member_id"]), ("rentals", ["store_id", "rental_no"])):
        rc = _events(sf001, tbl, ["insert", "update", "delete"])
        cat = pd.read_parquet(f"{sf001}/table_catalog.parquet")
        base = pd.read_parquet(f"{sf001}/{tbl}.parquet")
        for src, g in rc.groupby("source"):
            c = cat[(cat.source == src) & (cat.tbl == tbl)].iloc[0]
            g = g[(g.log_seq > c.snapshot_seq) | ((g.log_seq == c.snapshot_seq) & (g.log_pos >= c.snapshot_pos))]
            g = g.sort_values(["log_seq", "log_pos", "row_idx"])
            b = base[base.source == src].drop_duplicates()
            bd = {tuple(_text(r[k]) for k in key): r for r in b.to_dict("records")}
            _, outcomes = serial_replay(bd, g.to_dict("records"), key)
            for ev, kind in outcomes:
                if kind == "applied":
                    continue
                img = parse(ev["after"] if ev["op"] == "insert" else ev["before"])
                kt = "|".join(text(img.get(k)) for k in key)
                want.add((src, tbl, ev["log_seq"], ev["log_pos"], ev["row_idx"], ev["op"], kind, kt))
    got = {tuple(r) for r in R.replay_conflicts(spark, sf001).collect()}
    assert got == want


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_high_water_and_orphans(spark, data_dir, size):
    sf001 = f"{data_dir}/{size}"
    members = serial(sf001, "members")
    rentals = serial(sf001, "rentals")
    hw = {(r["source"], r["column_name"]): r["high_water"] for r in R.sequence_high_water(spark, sf001).collect()}
    for src in {m[0] for m in members}:
        assert hw[(src, "member_id")] == max(int(m[1]) for m in members if m[0] == src)
    live = {(m[0], m[1]) for m in members}
    want = {(r[0], int(r[1]), int(r[2]), int(r[3])) for r in rentals if r[3] is not None and (r[0], r[3]) not in live}
    got = {tuple(r) for r in R.orphans_after_replay(spark, sf001).collect()}
    assert got == want
