"""Schema-change operators on typed replicas."""

from decimal import Decimal

from tidemark.functions.convert import ColumnSpec, text_columns


def test_text_columns_in_a_charset(spark):
    spec = [ColumnSpec("t", 1, "varchar", "varchar(10)", 10, None, None, True, None, None, False, None)]
    df = spark.createDataFrame([("café",)], "t string")
    assert text_columns(df, spec, "utf8").first()["t"] == "café".encode()
    assert text_columns(df, spec, "ascii").first()["t"] == b"caf?"
