"""Read snapshots in even slices that any database can select by a plain condition.

Rows are put in order by their key, or by all columns where there is none, and
cut at every n-th row. A slice is what lies between two cuts, compared column by
column, and nulls come first. The conditions of a table leave no gap and never
overlap, so rows that are added later meet exactly one of them too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.events import bounded_broadcast
from tidemark.plans.audit import slice_plan
from tidemark.session import cut_lineage
from tidemark.sources.sinks import work_folder
from tidemark.sources.tables import Tables

READERS = 16
SCANS = 64
"""Slices read by one Spark job."""
SLICES = "source string, tbl string, slice int, condition string"


def literal(value: int | str) -> str:
    return str(value) if isinstance(value, int) else "'" + value.replace("'", "''") + "'"


def from_cut(columns: list[str], cut: list) -> str:
    """SQL test for rows at or after ``cut``."""
    (name, *others), (value, *rest) = columns, cut
    if not others:
        return f"({name} IS NULL OR {name} IS NOT NULL)" if value is None else f"{name} >= {literal(value)}"
    above, same = (f"{name} IS NOT NULL", f"{name} IS NULL") if value is None else (f"{name} > {literal(value)}", f"{name} = {literal(value)}")
    return f"({above} OR ({same} AND {from_cut(others, rest)}))"


def before_cut(columns: list[str], cut: list) -> str:
    """SQL test for rows before ``cut``."""
    (name, *others), (value, *rest) = columns, cut
    below = f"{name} IS NULL OR {name} < {literal(value)}" if value is not None else ""
    if not others:
        return f"({below})" if below else f"({name} IS NULL AND {name} IS NOT NULL)"
    same = f"{name} IS NULL" if value is None else f"{name} = {literal(value)}"
    deeper = f"({same} AND {before_cut(others, rest)})"
    return f"({below} OR {deeper})" if below else deeper


def conditions(columns: list[str], cuts: list[list]) -> list[str]:
    """One SQL test for each slice between ascending ``cuts``."""
    if not cuts:
        return ["1 = 1"]
    between = [f"{from_cut(columns, a)} AND {before_cut(columns, b)}" for a, b in zip(cuts, cuts[1:], strict=False)]
    return [before_cut(columns, cuts[0]), *between, from_cut(columns, cuts[-1])]


def cut_rows(rows: DataFrame, columns: list[str], aims: DataFrame) -> DataFrame:
    """Every ``aim``-th of the distinct ``rows`` of a source in order, without the first.

    Rows are sorted over many tasks. Their places follow from the sizes of the parts before, so no source is
    sorted or counted in one task.
    """
    rows = rows.select("source", *columns).distinct().repartitionByRange("source", *columns).sortWithinPartitions("source", *columns)
    # Written once, as a second run could cut the ranges elsewhere.
    placed = cut_lineage(rows.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")))
    parts = placed.groupBy("source", "_part").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source", "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    ranked = placed.join(bounded_broadcast(starts), ["source", "_part"]).join(bounded_broadcast(aims), "source")
    place = F.col("_id") + F.col("_shift")
    return ranked.where((place > 0) & (place % F.col("aim") == 0)).select("source", place.alias("place"), F.struct(*columns).alias("cut"))


def planned_slices(t: Tables) -> list[tuple[str, str, int, str]]:
    """Source, table, number and condition of every slice: one for each reader or copy budget's worth of rows."""
    least = F.least("rows_per_slice", F.ceil(F.col("table_rows") / READERS))
    plan = slice_plan(t.spark, t.folder).select("source", "tbl", F.greatest(least, F.lit(1)).cast("bigint").alias("aim"))
    keyed = t.table_catalog.select("source", "tbl", "key_cols").join(plan, ["source", "tbl"]).collect()
    out = []
    for tbl, key in sorted({(r["tbl"], tuple(r["key_cols"])) for r in keyed}):
        aims = {r["source"]: r["aim"] for r in keyed if (r["tbl"], tuple(r["key_cols"])) == (tbl, key)}
        dump = getattr(t, tbl)
        columns = list(key) or [c for c in dump.columns if c != "source"]
        cuts: dict[str, list] = {source: [] for source in aims}
        for r in cut_rows(dump, columns, t.spark.createDataFrame(list(aims.items()), "source string, aim bigint")).orderBy("source", "place").collect():
            cuts[r["source"]].append(list(r["cut"]))
        out += [(source, tbl, i, test) for source, own in sorted(cuts.items()) for i, test in enumerate(conditions(columns, own))]
    return out


def spark_test(condition: str) -> str:
    """A standard SQL condition as Spark reads it, where a backslash escapes."""
    return condition.replace("\\", "\\\\")


def read_slices(dump: DataFrame, slices: list[tuple[str, str, int, str]]) -> DataFrame:
    """The distinct rows of some slices of one table, each read through its condition."""
    parts = [dump.where(F.col("source") == source).where(spark_test(test)).withColumn("slice", F.lit(i)) for source, _, i, test in slices]
    return reduce(DataFrame.unionByName, parts).distinct()


def sliced_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The slices of every registered table with their conditions and sizes; the tables are written from them."""
    t, root = Tables(spark, folder), work_folder(spark, "slices")
    planned, sizes = planned_slices(t), None
    for tbl in sorted({s[1] for s in planned}):
        own, path = [s for s in planned if s[1] == tbl], f"{root}/{tbl}"
        for i in range(0, len(own), SCANS):
            read_slices(getattr(t, tbl), own[i : i + SCANS]).write.partitionBy("source", "slice").mode("append").parquet(path)
        written = spark.read.schema(f"source string, slice int, {own_columns(getattr(t, tbl))}").parquet(path)
        counted = written.groupBy("source", "slice").agg(F.count("*").alias("slice_rows")).withColumn("tbl", F.lit(tbl))
        sizes = counted if sizes is None else sizes.unionByName(counted)
    listed = spark.createDataFrame(planned, SLICES)
    if sizes is None:
        return listed.withColumn("slice_rows", F.lit(0).cast("bigint"))
    return listed.join(sizes, ["source", "tbl", "slice"], "left").select("source", "tbl", "slice", "condition", F.coalesce("slice_rows", F.lit(0)).cast("bigint").alias("slice_rows"))


def own_columns(dump: DataFrame) -> str:
    return ", ".join(f"`{n}` {kind}" for n, kind in dump.dtypes if n != "source")
