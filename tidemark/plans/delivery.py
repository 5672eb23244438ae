"""Deliver what the log changed to a database that already holds the snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dynamic import let
from tidemark.functions.images import image_map
from tidemark.operators.as_of import ABSENT
from tidemark.operators.deliver import ordered_changes
from tidemark.operators.events import bounded_broadcast
from tidemark.plans.replication import replay_table
from tidemark.plans.shapes import SHAPES
from tidemark.plans.temporal import snapshot_images
from tidemark.sources.sinks import work_folder, write_table
from tidemark.sources.tables import Tables

PARENTS_FIRST = ["members", "rentals"]
UNIQUE = {"members": "email"}


def changed_rows(t: Tables, tbl: str) -> DataFrame:
    """Rows of a table that differ between its dump and the end of the log, each side as a map of its declared columns."""
    part = ["source", *SHAPES[tbl].kcols()]
    last = replay_table(t.spark, t.folder, tbl).extra["winners"]
    last = last.select(*part, F.when(~F.col("role").isin(*ABSENT), F.col("image")).alias("_new"))
    # Only rows that some event reached can differ.
    first = snapshot_images(t, tbl).select(*part, F.col("image").alias("_old"))
    columns = t.column_catalog.where(F.col("tbl") == tbl).groupBy("source").agg(F.sort_array(F.collect_set(F.struct("ordinal", "column_name")))["column_name"].alias("names"))
    both = last.join(first, part, "left").join(bounded_broadcast(columns), "source")
    # An image is parsed once, not for each of its columns.
    values = lambda side: let(image_map(side), lambda m: F.when(m.isNotNull(), F.transform("names", lambda n: F.try_element_at(m, n))))
    both = both.withColumns({"_new": values("_new"), "_old": values("_old")}).where(~F.col("_new").eqNullSafe(F.col("_old")))
    named = lambda side: F.when(F.col(side).isNotNull(), F.map_from_arrays("names", side))
    return both.select("source", F.lit(tbl).alias("tbl"), F.concat_ws("|", *part[1:]).alias("row_key"), named("_old").alias("old"), named("_new").alias("new"), F.col("_new").alias("new_values"))


def deliver_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Net changes of members and rentals in steps that never break a key of the target.

    A loader finds the changes of each source and step in a folder of their own. A change with ``parks``
    set only empties the member's email.
    """
    t, root = Tables(spark, folder), work_folder(spark, "delivery")
    # Written once, as the order needs them several times.
    changes = write_table(reduce(DataFrame.unionByName, [changed_rows(t, tbl) for tbl in PARENTS_FIRST]), f"{root}/changes")
    ordered = ordered_changes(changes, PARENTS_FIRST, UNIQUE).drop("old", "new")
    turns = F.array_compact(F.array(
        F.when(F.col("park_step").isNotNull(), F.struct(F.lit(True).alias("parks"), F.col("park_step").alias("at"))),
        F.struct(F.lit(False).alias("parks"), F.col("step").alias("at")),
    ))
    written = write_table(ordered.select("*", F.inline(turns)), f"{root}/steps", partition_by=["source", "at"])
    return written.where(~F.col("parks")).select("source", "tbl", "row_key", "change", "new_values", "park_step", "step")
