"""Replay of rows and schema changes against a serial model on random histories.

All rows, statements and values are made up for the test, some of them wrong on purpose.
"""

import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tidemark.operators.typed_replay import replay_typed, write_typed
from tidemark.sources.tables import SCHEMAS

INT = {"smallint": (-32768, 32767), "int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)")


def fit(value, kind, cast):
    """(value in the type, whether it fits); a cast rounds and cuts."""
    if value is None:
        return None, True
    name, *args = kind
    value = str(value)
    if name in INT:
        if not re.fullmatch(r"[+-]?\d+" if not cast else NUMBER, value):
            return None, False
        n = int(Decimal(value).quantize(Decimal(1), ROUND_HALF_UP))
        return str(n), INT[name][0] <= n <= INT[name][1]
    if name == "decimal":
        if not NUMBER.fullmatch(value):
            return None, False
        n = Decimal(value).quantize(Decimal(1).scaleb(-args[1]), ROUND_HALF_UP)
        return (str(abs(n)) if not n else str(n)), abs(n) < 10 ** (args[0] - args[1])
    if name == "varchar":
        return value[: args[0]], cast or len(value) <= args[0]
    if name == "enum":
        return value, value in args[0]
    return value, bool(re.fullmatch(r"\d{4}-\d\d-\d\d", value[:10] if cast else value)) if name == "date" else True


def sql(kind):
    name, *args = kind
    if name == "enum":
        return "enum(" + ",".join(f"'{x}'" for x in args[0]) + ")"
    return f"{name}({','.join(map(str, args))})" if args else name


class Model:
    """One table, changed event by event."""

    def __init__(self, columns, key):
        self.columns, self.key, self.rows, self.frozen = [list(c) for c in columns], list(key), {}, False

    def row(self, image):
        out = {}
        for name, kind, nullable in self.columns:
            value, ok = fit(image.get(name), kind, False)
            if not ok or (value is None and not nullable):
                return None
            out[name] = value
        return out

    def of(self, row):
        return tuple(row[k] for k in self.key)

    def change(self, op, old, new):
        if self.frozen:
            return
        before = tuple(str(old[k]) for k in self.key) if old else None
        after = self.row(new) if new else None
        if new and after is None:
            return
        if op == "insert":
            self.rows.setdefault(self.of(after), after)
        elif before in self.rows and (op == "delete" or self.of(after) == before or self.of(after) not in self.rows):
            del self.rows[before]
            if after:
                self.rows[self.of(after)] = after

    def alter(self, action, name, new=None, kind=None, default=None):
        if self.frozen:
            return
        place = next((i for i, c in enumerate(self.columns) if c[0] == name), None)
        rows = list(self.rows.values())
        if action == "add":
            self.columns.append([name, kind, True])
            for r in rows:
                r[name] = fit(default, kind, False)[0]
        elif action == "drop":
            self.columns.pop(place)
            for r in rows:
                r.pop(name)
        else:
            self.columns[place][:2] = new, kind
            for r in rows:
                value, ok = fit(r.pop(name), kind, True)
                r[new] = value if ok else None
            self.key = [new if k == name else k for k in self.key]
        self.rows = {self.of(r): r for r in rows}


START = [("id", ("int",), False), ("shop", ("varchar", 4), False), ("qty", ("decimal", 5, 2), True), ("kind", ("enum", ["a", "b"]), True), ("day", ("date",), True)]
CHANGES = [
    ("change", "qty", "amount", ("decimal", 4, 1), None),
    ("change", "id", "number", ("bigint",), None),
    ("add", "note", None, ("varchar", 6), "n;a"),
    ("change", "amount", "amount", ("smallint",), None),
    ("change", "note", "note", ("varchar", 2), None),
    ("change", "number", "code", ("varchar", 12), None),
    ("drop", "day", None, None, None),
    ("add", "rate", None, ("decimal", 5, 2), "1.5"),
    ("change", "kind", "kind", ("enum", ["a", "b", "c"]), None),
]


def statement(tbl, change):
    action, name, new, kind, default = change
    value = f" DEFAULT '{default}'" if default else ""
    body = {"add": f"ADD COLUMN {name} {kind and sql(kind)}{value}", "drop": f"DROP COLUMN {name}"}.get(action)
    return f"ALTER TABLE {tbl} " + (body or (f"MODIFY {name} {sql(kind)}" if name == new else f"CHANGE {name} {new} {sql(kind)}"))


def image(rng, model):
    values = {
        "int": lambda: rng.randrange(9), "bigint": lambda: rng.randrange(9), "smallint": lambda: rng.choice([5, -7, 40000, None]), "date": lambda: rng.choice(["2024-02-29", "soon", None]),
        "decimal": lambda: rng.choice(["1.25", "-0.05", "12.345", "99999", "7", None]), "enum": lambda: rng.choice(["a", "b", "c", None]), "varchar": lambda: rng.choice(["x", "yé", "long text"]),
    }
    out = {name: values[kind[0]]() for name, kind, _ in model.columns}
    for k in model.key:
        out[k] = rng.choice(["s", "t"]) if k == "shop" else rng.randrange(9) if model.columns[0][1][0] != "varchar" else str(rng.randrange(9))
    return out | {"unknown": 1}


def history(seed):
    """Statements and row events of two tables, and what they leave."""
    rng = random.Random(seed)
    models = {"items": Model(START, ["id", "shop"])}
    dump = {}
    for i in range(6):
        dump[i, "s"] = (i, "s", rng.choice(["1.005", "2.5", "bad", None]), rng.choice("ab"), "2024-01-31")
        row = models["items"].row(dict(zip([c[0] for c in START], dump[i, "s"])))
        if row:
            models["items"].rows[models["items"].of(row)] = row
    log, changes = [], {"items": list(CHANGES), "extra": list(CHANGES)}

    def ddl(text):
        log.append((None, "ddl", None, None, text))

    for step in range(200):
        tbl = rng.choice(list(changes))
        model = models.get(tbl)
        if model is None:
            models[tbl] = Model(START, ["shop", "id"])
            ddl(f"CREATE TABLE {tbl} ({', '.join(f'{n} {sql(k)}' + ('' if null else ' NOT NULL') for n, k, null in START)}, PRIMARY KEY (shop, id))")
            changes[tbl] = list(CHANGES)
        elif rng.random() < 0.06 and changes[tbl]:
            change = changes[tbl].pop(0)
            ddl(statement(tbl, change))
            model.alter(*change)
        elif rng.random() < 0.01:
            ddl(f"TRUNCATE TABLE {tbl}")
            if not model.frozen:
                model.rows = {}
        elif rng.random() < 0.008:
            ddl(f"DROP TABLE {tbl}")
            del models[tbl]
        elif step > 150 and rng.random() < 0.01:
            ddl(f"ALTER TABLE {tbl} DROP PRIMARY KEY")
            model.frozen = True
        else:
            op = rng.choice(["insert", "insert", "update", "update", "delete"])
            old, new = image(rng, model) if op != "insert" else None, image(rng, model) if op != "delete" else None
            if op == "update" and rng.random() < 0.6:
                new.update({k: old[k] for k in model.key})
            log.append((tbl, op, old and json.dumps(old), new and json.dumps(new), None))
            model.change(op, old, new)
    return dump, log, models


@pytest.mark.parametrize("seed", range(4))
def test_equals_serial_model(spark, tmp_path, seed):
    dump, log, models = history(seed)
    rows = [("s1", "db", tbl, op, f"log.{5 + i // 90}", 5 + i // 90, 10 * i + 4, 0, i, old, new, text, 1) for i, (tbl, op, old, new, text) in enumerate(log)]
    fields = "source string, db string, tbl string, op string, log_file string, log_seq long, log_pos long, row_idx int, event_time long, before string, after string, statement string, batch_id long"
    names = [c.split()[0] for c in fields.split(", ")]
    frame = spark.createDataFrame(rows + rows[20:60], fields).select(*[c.split()[0] for c in SCHEMAS["row_changes"].split(", ") if c.split()[0] in names])
    tables = spark.createDataFrame([("s1", "items", ["id", "shop"], 5, 0)], "source string, tbl string, key_cols array<string>, snapshot_seq long, snapshot_pos long")
    columns = spark.createDataFrame([("s1", "items", i, n, k[0], sql(k), null) for i, (n, k, null) in enumerate(START, 1)],
                                    "source string, tbl string, ordinal int, column_name string, data_type string, column_type string, is_nullable boolean")
    given = spark.createDataFrame([("s1", *r) for r in dump.values()] * 2, "source string, id long, shop string, qty string, kind string, day string")
    replica = replay_typed(frame, tables, columns, {"items": given}, str(tmp_path / "work"))
    got = {(r["tbl"], r["row_key"], f["column_name"], f["data_type"], f["value"]) for r in replica.rows.collect() for f in r["fields"]}
    expected = {(tbl, "|".join(key), n, k[0], row[n]) for tbl, m in models.items() for key, row in m.rows.items() for n, k, _ in m.columns}
    assert got == expected
    paths = write_typed(replica, str(tmp_path / "typed"))
    assert {t for _, t in paths} == set(models)
    for (_, tbl), path in paths.items():
        written = spark.read.parquet(path)
        assert written.columns == [c[0] for c in models[tbl].columns] and written.count() == len(models[tbl].rows)
    assert replica.rejected_events.count() > 0
