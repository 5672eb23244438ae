"""Order net changes so that a target with primary, unique and foreign keys accepts each one.

Rows are written parents first and removed children first, with all writes
before all removals. A unique value may pass from one row to another, even
around a circle. The rows that give such values up are parked first: their
value becomes null until their own change comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARK = 1


def ordered_changes(changes: DataFrame, parents_first: list[str], unique: dict[str, str]) -> DataFrame:
    """Add ``change``, ``park_step`` and ``step`` to changed rows.

    ``changes`` has ``source``, ``tbl`` and the maps ``old`` and ``new`` from column to text, null where
    there is no row. Every table stands in ``parents_first`` after the tables it refers to. ``unique`` gives
    a table's nullable unique column. Steps apply in ascending order, the changes of one in any order.
    Rows whose two sides are equal have to be left out before.
    """
    n = len(parents_first)
    place = F.array_position(F.lit(parents_first), F.col("tbl")).cast("int")
    change = F.when(F.isnull("old"), "insert").when(F.isnull("new"), "delete").otherwise("update")
    step = F.when(F.isnull("new"), PARK + 2 * n + 1 - place).otherwise(PARK + place)

    value = F.lit(None).cast("string")
    for tbl, column in unique.items():
        value = F.when(F.col("tbl") == tbl, F.lit(column)).otherwise(value)
    held = lambda side: F.try_element_at(side, F.col("_column"))
    known = changes.withColumn("_column", value).withColumns({"_old": held("old"), "_new": held("new")})
    moved = ~F.col("_old").eqNullSafe(F.col("_new"))
    taken = known.where(moved & F.col("_new").isNotNull()).select("source", "tbl", F.col("_new").alias("_old"), F.lit(True).alias("_taken")).distinct()
    # Only rows that give up a value are looked up, so no null and no kept value meets the join.
    gives = moved & F.col("_old").isNotNull()
    parked = known.where(gives).join(taken, ["source", "tbl", "_old"], "left")
    both = parked.unionByName(known.where(~gives), allowMissingColumns=True)
    return both.select(*changes.columns, change.alias("change"), F.when(F.col("_taken"), F.lit(PARK)).alias("park_step"), step.alias("step"))
