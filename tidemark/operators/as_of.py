"""What a replica held at a moment: backward lookups between change streams.

``latest_before`` finds for each query the last step of the same key at a
smaller coordinate. Like the replay it scans within log segments and joins a
small per-key carry back, so a key with a large share of the log is spread over
many tasks; nothing is joined on a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.coords import COORD, segment

ABSENT = ("del", "out")
"""Roles of touches that leave their key without a row."""


def latest_before(queries: DataFrame, steps: DataFrame, part: list[str]) -> DataFrame:
    """``queries`` with ``_last``: the last of ``steps`` with the same ``part`` and a smaller coordinate.

    Both need ``part`` and the coordinate; ``_last`` is a struct of the other
    columns of the step after its coordinate, null where there is none.
    """
    asked = [c for c in queries.columns if c not in (*part, *COORD)]
    known = [c for c in steps.columns if c not in (*part, *COORD)]
    step, ask = F.struct(*COORD, *known), F.struct(F.lit(True).alias("_asked"), *asked)
    rows = queries.select(*part, *COORD, ask.alias("_q")).unionByName(steps.select(*part, *COORD, step.alias("_s")), allowMissingColumns=True)
    rows = rows.withColumn("_seg", segment())
    piece = [*part, "log_seq", "_seg"]
    # A query comes before a step at its own coordinate, so it does not see it.
    order = Window.partitionBy(*piece).orderBy("log_pos", "row_idx", F.col("_s").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.last("_s", ignorenulls=True).over(order))
    coord = F.when(F.col("_s").isNotNull(), F.struct(*[F.col(f"_s.{c}") for c in COORD]))
    pieces = rows.groupBy(*piece).agg(F.max_by("_s", coord).alias("_end"))
    earlier = Window.partitionBy(*part).orderBy("log_seq", "_seg").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_carry", F.last("_end", ignorenulls=True).over(earlier)).drop("_end")
    found = rows.where(F.col("_q").isNotNull()).join(pieces, piece)
    return found.select(*part, *COORD, *[f"_q.{c}" for c in asked], F.coalesce("_within", "_carry").alias("_last"))


def rows_before(queries: DataFrame, touches: DataFrame, base: DataFrame, part: list[str]) -> DataFrame:
    """``queries`` with ``held``: the image of the row their key had just before, null if it had none.

    ``touches`` are those of a replay, ``base`` has ``part`` and ``image`` of the
    snapshot rows. Only coordinates go through the ordered scan; images are
    joined back to them.
    """
    steps = touches.where("_eff").select(*part, *COORD, "role")
    found = latest_before(queries, steps, part)
    kept = [c for c in found.columns if c not in (*part, "_last")]
    at = [F.col(f"_last.{c}").alias(f"_at_{c}") for c in COORD]
    logged = found.where(F.col("_last").isNotNull()).select(*part, *kept, *at, "_last.role")
    images = touches.where("_eff").where(~F.col("role").isin(*ABSENT)).select(*part, *[F.col(c).alias(f"_at_{c}") for c in COORD], F.col("image").alias("held"))
    logged = logged.join(images, [*part, *[f"_at_{c}" for c in COORD]], "left").select(*part, *kept, "held")
    first = found.where(F.col("_last").isNull()).join(base.select(*part, F.col("image").alias("held")), part, "left")
    return logged.unionByName(first.select(*part, *kept, "held"))


def spans(states: DataFrame, part: list[str], value: str) -> DataFrame:
    """Longest stretches in which a key keeps one ``value``, as ``start`` and ``stop`` coordinates.

    ``states`` gives the value after each step, null for none; steps with a null
    coordinate are the state at the start. Stretches without a value are left
    out; ``start`` is null from the beginning, ``stop`` to the end.
    """
    coord = F.struct(*COORD)
    first = states.where(F.isnull("log_seq")).select(*part, F.col(value).alias("_first"))
    steps = states.where(F.col("log_seq").isNotNull())
    known = latest_before(steps, steps.select(*part, *COORD, F.col(value).alias("_v")), part)
    known = known.join(first, part, "left").withColumn("_old", F.when(F.col("_last").isNotNull(), F.col("_last._v")).otherwise(F.col("_first")))
    turns = known.where(~F.col(value).eqNullSafe(F.col("_old"))).select(*part, coord.alias("start"), value)
    turns = turns.unionByName(first.select(*part, F.lit(None).cast(turns.schema["start"].dataType).alias("start"), F.col("_first").alias(value)))
    later = Window.partitionBy(*part).orderBy(F.asc_nulls_first("start"))
    return turns.withColumn("stop", F.lead("start").over(later)).where(F.col(value).isNotNull())


def coordinate(column: str, prefix: str) -> list[Column]:
    """``prefix_seq``, ``prefix_pos`` and ``prefix_idx`` of a coordinate struct."""
    return [F.col(f"{column}.{c}").alias(f"{prefix}_{c[4:] if c != 'row_idx' else 'idx'}") for c in COORD]
