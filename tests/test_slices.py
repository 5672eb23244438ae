"""Slices of snapshots: disjoint conditions, even sizes and every row once."""

from math import ceil

import duckdb
import pytest

from tidemark.plans import slices

ODD_TEXTS = [None, "", "it's", "a\\b", "a\\", "\\'", "''", "line\nbreak", "é", "é", "z", "\U0001f600", "￿", "%_"]


def test_every_row_meets_one_condition(spark):
    values = [(a, b, n) for a in ODD_TEXTS for b in ODD_TEXTS[:5] for n in (None, -1, 3)]
    rows = spark.createDataFrame([("s", *v) for v in values] * 2 + [("t", "x", None, 1)], "source string, a string, b string, n int")
    aims = spark.createDataFrame([("s", 4), ("t", 1)], "source string, aim bigint")
    found = slices.cut_rows(rows.repartition(7), ["a", "b", "n"], aims).orderBy("place").collect()
    assert {r["source"] for r in found} == {"s"}
    tests = slices.conditions(["a", "b", "n"], [list(r["cut"]) for r in found])
    assert len(tests) == ceil(len(values) / 4)
    db = duckdb.connect()
    db.execute("CREATE TABLE r (a VARCHAR, b VARCHAR, n INT)")
    db.executemany("INSERT INTO r VALUES (?, ?, ?)", values)
    sizes = [db.execute(f"SELECT count(*) FROM r WHERE {c}").fetchone()[0] for c in tests]
    assert sizes[:-1] == [4] * (len(tests) - 1) and sum(sizes) == len(values)
    # Rows that come later meet one condition as well.
    later = [(None, None, None), ("it", "'", 0), ("\\", None, 9), ("~", "", None)]
    for row in later:
        db.execute("DELETE FROM r")
        db.execute("INSERT INTO r VALUES (?, ?, ?)", row)
        assert sum(db.execute(f"SELECT count(*) FROM r WHERE {c}").fetchone()[0] for c in tests) == 1
    read = slices.read_slices(rows, [("s", "r", i, c) for i, c in enumerate(tests)])
    assert sorted(r["count"] for r in read.groupBy("slice").count().collect()) == sorted(sizes)
