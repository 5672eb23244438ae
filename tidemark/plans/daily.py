"""Daily figures of a replica, taken from how its rows changed and not from copies of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.convert import convert, per_source, specs_by_table
from tidemark.functions.coords import COORD
from tidemark.operators.events import bounded_broadcast
from tidemark.plans.replication import member_history
from tidemark.sources.tables import Tables

DAY_SECONDS = 86400


def day_ends(log: DataFrame) -> DataFrame:
    """``days`` of each source in order: ``day``, counted from 1970, and ``end``, the coordinate of the
    first event of any later day, null where none follows."""
    day = F.floor(F.col("event_time") / DAY_SECONDS).cast("int").alias("day")
    first = log.groupBy("source", day).agg(F.min(F.struct(*COORD)).alias("first"))
    later = Window.partitionBy("source").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    ends = first.select("source", F.struct("day", F.min("first").over(later).alias("end")).alias("one"))
    return ends.groupBy("source").agg(F.sort_array(F.collect_list("one")).alias("days"))


def version_coordinate(side: str) -> Column:
    return F.struct(*[F.col(f"{side}_{part}").alias(c) for part, c in zip(("seq", "pos", "idx"), COORD, strict=True)])


def daily_member_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Live members and the credit they held at the end of each day, per source and status.

    Each version of a row adds to the first day that ends after it began and takes the same away on the first
    that ends after it was replaced. Summed up by day, these steps give every day's figures.
    """
    t = Tables(spark, folder)
    declared = {source: [c for c in columns if c.name == "credit"] for source, columns in specs_by_table(t.column_catalog, "members").items()}

    def amount(spec) -> Column:
        value, failed = convert(F.col("credit"), spec)
        return F.when(~failed, value).cast("decimal(12,2)")

    credit = per_source(declared, amount).get("credit", F.lit(None).cast("decimal(12,2)"))
    known = member_history(spark, folder).withColumn("credit", F.coalesce(credit, F.lit(0).cast("decimal(12,2)")))
    known = known.join(bounded_broadcast(day_ends(t.row_changes)), "source")
    ended = lambda at: F.size(F.filter("days", lambda d: d["end"] <= at))
    comes = F.struct(F.when(F.isnull("from_seq"), 0).otherwise(ended(version_coordinate("from"))).alias("place"), F.lit(1).alias("n"), F.col("credit").alias("sum"))
    goes = F.struct(ended(version_coordinate("to")).alias("place"), F.lit(-1).alias("n"), (-F.col("credit")).alias("sum"))
    steps = known.select("source", "status", F.inline(F.array_compact(F.array(comes, F.when(F.col("to_seq").isNotNull(), goes)))))
    steps = steps.groupBy("source", "status", "place").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))

    # One row per source, status and day is left, so these windows stay small.
    order = Window.partitionBy("source", "status").orderBy("place")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    totals = steps.select("source", "status", "place", F.lead("place").over(order).alias("next"), F.sum("n").over(upto).alias("members"), F.sum("sum").over(upto).alias("credit"))
    totals = totals.where("members > 0").join(bounded_broadcast(day_ends(t.row_changes)), "source")
    lasting = F.slice("days", F.col("place") + 1, F.coalesce("next", F.size("days")) - F.col("place"))
    days = totals.select("source", F.explode(lasting).alias("d"), "status", "members", "credit")
    return days.select("source", F.date_from_unix_date("d.day").alias("day"), "status", F.col("members").cast("bigint").alias("members"), F.col("credit").cast("decimal(22,2)").alias("credit"))
