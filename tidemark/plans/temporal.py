"""Jobs on what the replicas held while the log was replayed, not only at its end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.coords import COORD, segment
from tidemark.functions.images import image_map, parse_image, vfield
from tidemark.operators.as_of import ABSENT, coordinate, rows_before, spans
from tidemark.operators.events import EVENT_ID, bounded_broadcast, distinct_events
from tidemark.operators.replay import IN, INS, ReplayResult
from tidemark.operators.typed_replay import dump_image
from tidemark.plans.replication import replay_table
from tidemark.plans.shapes import SHAPES
from tidemark.session import cut_lineage
from tidemark.sources.tables import Tables


def snapshot_images(t: Tables, tbl: str) -> DataFrame:
    """``source``, key parts and ``image`` of each dump row of a table, as the log would show it."""
    shape = SHAPES[tbl]
    bits = {r["column_name"] for r in t.column_catalog.where((F.col("tbl") == tbl) & (F.col("data_type") == "bit")).select("column_name").distinct().collect()}
    keys = [F.col(k).cast("string").alias(n) for k, n in zip(shape.key, shape.kcols(), strict=True)]
    dump = getattr(t, tbl)
    return dump.select("source", *keys, dump_image(dump, bits).alias("image")).groupBy("source", *shape.kcols()).agg(F.min("image").alias("image"))


def replica_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Values in which an event's before image differs from the row the replica held just then."""
    t, found = Tables(spark, folder), None
    for tbl in ("members", "rentals"):
        result, kc = replay_table(spark, folder, tbl), SHAPES[tbl].kcols()
        part = ["source", *kc]
        asked = result.touches.where(F.col("_pres") & ~F.col("role").isin(INS, IN)).select(*part, *COORD)
        held = rows_before(asked, result.touches, snapshot_images(t, tbl), part)
        log = t.row_changes.where((F.col("tbl") == tbl) & F.col("op").isin("update", "delete")).select(*EVENT_ID, "before", "batch_id")
        names = t.column_catalog.where(F.col("tbl") == tbl).groupBy("source").agg(F.collect_set("column_name").alias("names"))
        both = held.join(distinct_events(log), list(EVENT_ID)).join(bounded_broadcast(names), "source")
        both = both.select(*EVENT_ID, "names", image_map("before").alias("_b"), image_map("held").alias("_h"))
        pairs = F.transform("names", lambda n: F.struct(n.alias("column_name"), F.try_element_at("_b", n).alias("expected"), F.try_element_at("_h", n).alias("found")))
        unlike = both.select("source", F.lit(tbl).alias("tbl"), *COORD, F.inline(F.filter(pairs, lambda p: ~p["expected"].eqNullSafe(p["found"]))))
        found = unlike if found is None else found.unionByName(unlike)
    return found


def rental_member_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each rental opened in the log with its member's details as they stood then."""
    members, rentals = replay_table(spark, folder, "members"), replay_table(spark, folder, "rentals")
    opened = rentals.touches.where(F.col("_eff") & (F.col("role") == INS)).withColumn("_v", parse_image("image"))
    member = vfield(F.col("_v"), "member_id")
    opened = opened.select("source", *COORD, F.col("_k0").try_cast("int").alias("store_id"), F.col("_k1").try_cast("bigint").alias("rental_no"), member.alias("_k0"))
    known = rows_before(opened.where("_k0 is not null"), members.touches, snapshot_images(Tables(spark, folder), "members"), ["source", "_k0"])
    rows = known.unionByName(opened.where("_k0 is null"), allowMissingColumns=True).withColumn("_m", parse_image("held"))
    details = [vfield(F.col("_m"), "status").alias("status"), vfield(F.col("_m"), "credit").alias("credit"), vfield(F.col("_m"), "login_count").try_cast("int").alias("login_count")]
    return rows.select("source", *COORD, "store_id", "rental_no", F.col("_k0").try_cast("bigint").alias("member_id"), F.col("held").isNotNull().alias("member_found"), *details)


def states(t: Tables, tbl: str, result: ReplayResult, column: str) -> DataFrame:
    """The text of ``column`` in each key's row after each effective touch, and at the start (no coordinate).

    Null where there is no row or no value.
    """
    part = ["source", *SHAPES[tbl].kcols()]
    value = F.when(~F.col("role").isin(*ABSENT), vfield(F.col("_v"), column)).alias(column)
    logged = result.touches.where("_eff").withColumn("_v", parse_image("image")).select(*part, *COORD, value)
    first = snapshot_images(t, tbl).select(*part, vfield(parse_image("image"), column).alias(column))
    return first.unionByName(logged, allowMissingColumns=True)


def orphan_periods(spark: SparkSession, folder: str) -> DataFrame:
    """When live rentals pointed at a missing member, and which table's event ended it."""
    t = Tables(spark, folder)
    members, rentals = replay_table(spark, folder, "members"), replay_table(spark, folder, "rentals")
    pointing = spans(states(t, "rentals", rentals, "member_id"), ["source", "_k0", "_k1"], "member_id")

    # Only touches that make a member appear or go matter, so a busy one has few.
    known = states(t, "members", members, "member_id").withColumn("here", F.col("member_id").isNotNull())
    alive = spans(known.select("source", "_k0", *COORD, F.when(F.col("here"), F.lit(True)).alias("here")), ["source", "_k0"], "here")
    order = Window.partitionBy("source", "_k0").orderBy(F.asc_nulls_first("start"))
    ends = alive.select("source", F.col("_k0").alias("member_id"), "start", "stop", F.lag("stop").over(order).alias("gone"), F.row_number().over(order).alias("_n"))
    before = ends.where(F.col("start").isNotNull()).select("source", "member_id", F.when(F.col("_n") > 1, F.col("gone")).alias("gone"), F.col("start").alias("back"))
    last = alive.groupBy("source", F.col("_k0").alias("member_id")).agg(F.max_by("stop", F.coalesce("start", F.struct(*[F.lit(-1).cast(k).alias(c) for c, k in zip(COORD, ("bigint", "bigint", "int"))]))).alias("gone"))
    missing = before.unionByName(last.where(F.col("gone").isNotNull()), allowMissingColumns=True).withColumn("_gap", F.lit(True))

    never = pointing.join(alive.select("source", F.col("_k0").alias("member_id")).distinct(), ["source", "member_id"], "left_anti")
    met = pointing.join(missing, ["source", "member_id"]).where(
        (F.isnull("stop") | F.isnull("gone") | (F.col("gone") < F.col("stop"))) & (F.isnull("back") | F.isnull("start") | (F.col("start") < F.col("back")))
    )
    both = met.drop("_gap").unionByName(never, allowMissingColumns=True)
    both = both.withColumns({"first": F.greatest("start", "gone"), "end": F.least("stop", "back")})
    ended = F.when(F.isnull("end"), None).when(F.col("end").eqNullSafe(F.col("stop")), "rentals").otherwise("members")
    return both.select(
        "source", F.col("_k0").try_cast("int").alias("store_id"), F.col("_k1").try_cast("bigint").alias("rental_no"), F.col("member_id").try_cast("bigint").alias("member_id"),
        *coordinate("first", "from"), *coordinate("end", "to"), ended.alias("ended_by"),
    )


def duplicate_value_periods(spark: SparkSession, folder: str) -> DataFrame:
    """When several live rows held one value of a unique column."""
    t = Tables(spark, folder)
    unique = t.column_catalog.where(F.col("tbl").isin(*SHAPES) & (F.col("key_kind") == "UNI")).select("tbl", "column_name", "source").distinct().collect()
    held = None
    for tbl in sorted({r["tbl"] for r in unique}):
        result = cut_touches(replay_table(spark, folder, tbl))
        for name in sorted({r["column_name"] for r in unique if r["tbl"] == tbl}):
            sources = [r["source"] for r in unique if (r["tbl"], r["column_name"]) == (tbl, name)]
            part = ["source", *SHAPES[tbl].kcols()]
            own = spans(states(t, tbl, result, name).where(F.col("source").isin(*sources)), part, name)
            own = own.select("source", F.lit(tbl).alias("tbl"), F.lit(name).alias("column_name"), F.col(name).alias("value"), "start", "stop")
            held = own if held is None else held.unionByName(own)
    if held is None:
        return spark.createDataFrame([], DUPLICATE_PERIODS)
    return shared_periods(held, ["source", "tbl", "column_name", "value"])


DUPLICATE_PERIODS = (
    "source string, tbl string, column_name string, value string, from_seq bigint, from_pos bigint, from_idx int, to_seq bigint, to_pos bigint, to_idx int, holders bigint"
)


def cut_touches(result: ReplayResult) -> ReplayResult:
    result.touches = cut_lineage(result.touches)
    return result


def shared_periods(held: DataFrame, part: list[str]) -> DataFrame:
    """Longest periods in which several of the stretches ``start`` to ``stop`` of a value overlap.

    The number of holders is summed up within log segments first, then over a
    value's segments, so a value that many rows hold is spread over many tasks.
    """
    lone = held.groupBy(*part).agg(F.count("*").alias("n")).where("n > 1").select(*part)
    held = held.join(lone, part)
    beginning = F.struct(*[F.lit(-1).cast(k).alias(c) for c, k in zip(COORD, ("bigint", "bigint", "int"))])
    comes = held.select(*part, F.coalesce("start", beginning).alias("at"), F.lit(1).alias("step"))
    goes = held.where(F.col("stop").isNotNull()).select(*part, F.col("stop").alias("at"), F.lit(-1).alias("step"))
    steps = comes.unionByName(goes).groupBy(*part, "at").agg(F.sum("step").alias("step")).select(*part, "at.*", "step").withColumn("_seg", segment())
    piece = [*part, "log_seq", "_seg"]
    upto = lambda w: w.rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*part).orderBy("log_seq", "_seg").rowsBetween(Window.unboundedPreceding, -1)
    sums = steps.groupBy(*piece).agg(F.sum("step").alias("_all")).withColumn("_carry", F.coalesce(F.sum("_all").over(before), F.lit(0))).drop("_all")
    counted = steps.join(sums, piece).withColumn("n", F.col("_carry") + F.sum("step").over(upto(Window.partitionBy(*piece).orderBy("log_pos", "row_idx"))))

    # From here on only steps next to a shared stretch are left, few for any value.
    order = Window.partitionBy(*part).orderBy(*COORD)
    turns = counted.select(*part, *COORD, "n", F.lag("n").over(order).alias("_old")).where((F.col("n") > 1) | (F.col("_old") > 1))
    opened = (F.col("n") > 1) & (F.coalesce("_old", F.lit(0)) < 2)
    turns = turns.withColumn("_period", F.sum(opened.cast("int")).over(upto(order)))
    coord = F.struct(*COORD)
    periods = turns.groupBy(*part, "_period").agg(F.min(coord).alias("start"), F.max(F.when(F.col("n") < 2, coord)).alias("stop"), F.max("n").alias("holders"))
    periods = periods.withColumn("start", F.when(F.col("start.log_seq") >= 0, F.col("start")))
    return periods.select(*part, *coordinate("start", "from"), *coordinate("stop", "to"), "holders")
