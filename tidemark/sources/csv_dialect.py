"""The snapshot copy's CSV dialect.

Every non-null value is written in double quotes with inner quotes doubled;
null is written as a bare ``NULL``, so the text ``NULL`` survives as a
quoted value. Lines have no header and no trailing comma; values keep
newlines and surrounding spaces.

Spark's CSV reader cannot tell a quoted ``"NULL"`` from a bare ``NULL`` (the
null marker is compared after unquoting), so reading back splits records and
fields with regular expressions over whole files instead. Export bounds each
file with ``maxRecordsPerFile`` so a file is always a bounded unit of work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_MARK = "NULL"
RECORDS_PER_FILE = 50_000

# One field: a quoted value (inner quotes doubled) or an unquoted run.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"\n]*+)'
_RECORD = _FIELD + r"(?:," + _FIELD + r")*+"


def quote_value(text: Column) -> Column:
    """One value in the dialect: quoted, or NULL when null."""
    return F.when(text.isNull(), F.lit(NULL_MARK)).otherwise(
        F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    )


def to_line(values: Sequence[Column]) -> Column:
    """A CSV line of the given text values, in order."""
    return F.concat_ws(",", *[quote_value(v) for v in values])


def write_lines(df: DataFrame, line: str, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write one line per row as text files (one folder per partition value)."""
    w = df.select(*partition_by, line).write.mode("overwrite").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    )
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)


def unquote_field(f: Column) -> Column:
    """Field text to value: quoted -> inner text, bare NULL -> null."""
    inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.when(f.startswith('"'), inner).when(f == NULL_MARK, F.lit(None).cast("string")).otherwise(f)


def read_lines(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read dialect files back: one row per record, one string column per
    name (values unquoted, bare NULL as null). Partition columns of the
    folder layout are kept."""
    files = spark.read.text(path, wholetext=True)
    part_cols = [c for c in files.columns if c != "value"]
    recs = files.select(
        *part_cols, F.explode(F.regexp_extract_all("value", F.lit("(" + _RECORD + ")\n"), 1)).alias("_rec")
    )
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("_rec")), F.lit(",(" + _FIELD + ")"), 1)
    recs = recs.select(*part_cols, fields.alias("_f"))
    return recs.select(
        *part_cols,
        *[unquote_field(F.col("_f")[i]).alias(n) for i, n in enumerate(names)],
    )
