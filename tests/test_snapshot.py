"""Snapshot conversion, checks, CSV dialect and encodings."""

import base64
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.functions.convert import ColumnSpec, conform
from tidemark.sources.csv_dialect import read_lines, to_line, write_lines


def spec(name, data_type, column_type, *, length=None, p=None, s=None, nullable=True, labels=None, ordinal=1):
    return ColumnSpec(name, ordinal, data_type, column_type, length, p, s, nullable, labels, None, False, None)


def test_conversions_and_checks(spark):
    specs = {
        "s": [
            spec("n", "int", "int(10) unsigned", p=10, s=0, nullable=False, ordinal=1),
            spec("d", "decimal", "decimal(5,2)", p=5, s=2, ordinal=2),
            spec("t", "datetime", "datetime", nullable=False, ordinal=3),
            spec("e", "enum", "enum('a','b')", labels=("a", "b"), ordinal=4),
            spec("v", "varchar", "varchar(3)", length=3, ordinal=5),
        ]
    }
    # Made-up dump rows with one defect each.
    rows = [
        ("s", "1", "1.005", "2026-01-01 00:00:00", "a", "abc"),
        ("s", "4294967296", "1.00", "2026-01-01 00:00:00", "a", "x"),
        ("s", "2", "1234.5", "2026-01-01 00:00:00", "a", "x"),
        ("s", "3", "1.00", "0000-00-00 00:00:00", "a", "x"),
        ("s", "4", "1.00", "2026-01-01 00:00:00", "A", "x"),
        ("s", "5", "1.00", "2026-01-01 00:00:00", "b", "éé"),
    ]
    df = spark.createDataFrame(rows, "source string, n string, d string, t string, e string, v string")
    out = conform(df, specs).collect()
    fails = [sorted((f["column_name"], f["failed_check"]) for f in r["_failures"]) for r in out]
    by_n = {r["n"]: (r, f) for r, f in zip(out, fails)}
    assert by_n[1][1] == [] and str(by_n[1][0]["d"]) == "1.01"
    assert by_n[None][1] == [("n", "not_null"), ("n", "type")]
    assert by_n[2][1] == [("d", "type")]  # d is nullable
    assert by_n[3][1] == [("t", "not_null")]
    assert by_n[4][1] == [("e", "enum")]
    assert by_n[5][1] == [("v", "length")]


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    # Made-up awkward values: quotes, commas, newlines, padding, empty, the text NULL.
    vals = ['plain', 'with "quotes"', "a,b", "line1\nline2", "  padded  ", "", "NULL", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v string")
    lines = df.select(F.lit("s").alias("source"), to_line([F.col("id").cast("string"), F.col("v")]).alias("line"))
    path = str(tmp_path / "csv")
    write_lines(lines, "line", path, partition_by=["source"])
    back = read_lines(spark, path, ["id", "v"]).collect()
    assert sorted((int(r["id"]), r["v"]) for r in back) == [(i, v) for i, v in enumerate(vals)]
    text = {r["line"] for r in lines.collect()}
    assert '"6","NULL"' in text and '"7",NULL' in text and '"1","with ""quotes"""' in text


def test_quarantine_payload_is_flat_base64(spark):
    from tidemark.plans.logs import quarantine_rows

    long_bad = '{"member_id": 1, "note": "' + "x" * 200  # cut short, made up for the test
    log = spark.createDataFrame(
        [
            ("s", 1, 10, 0, 1, "insert", None, long_bad),
            ("s", 1, 20, 0, 1, "update", None, '{"a": 1}'),
            ("s", 1, 30, 0, 1, "delete", '{"a": 1}', None),
            ("s", 1, 30, 0, 1, "delete", '{"a": 1}', None),
            ("s", 1, 40, 0, 1, "ddl", None, None),
        ],
        "source string, log_seq bigint, log_pos bigint, row_idx int, batch_id bigint, op string, before string, after string",
    )
    q = {r["log_pos"]: r for r in quarantine_rows(log).collect()}
    assert set(q) == {10, 20}
    assert q[10]["reason"] == "bad_after"
    assert base64.b64decode(q[10]["payload"]).decode() == long_bad and "\n" not in q[10]["payload"]
    assert q[20]["reason"] == "missing_before" and q[20]["payload"] is None
