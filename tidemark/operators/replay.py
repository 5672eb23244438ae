"""Replay of a change log onto a snapshot, with serial semantics, on Spark.

Serial meaning (what one database applying the log event by event does):

* an insert adds its after row, unless the key is present (conflict);
* an update finds its row by the **before** key and replaces it with the
  after row, whose key may differ; an absent before key does nothing
  (no match); moving onto another present key does nothing (conflict);
* a delete removes the row found by its before key, if present.

Parallel plan. Every event becomes per-key *touches*: an insert asserts its
after key, a delete retracts its before key, an update of the same key
rewrites it, and a key move retracts the before key and asserts the after
key. Whether a key is present just before a touch is the last
insert/delete/move-in/move-out seen on that key earlier (or the snapshot), a
``last(ignorenulls)`` scan. The scan is split by log segment, a stretch of a
log file with a fixed width in bytes: each (key, segment) slice is scanned on
its own, the slice summaries are scanned per key, and the carry-in is joined
back. A key that receives a third of the log is therefore spread over more
tasks as the log grows, and a slice is never larger than one segment.

Only key moves couple two keys. Their outcome depends on presence of both
keys, which depends on earlier moves. The moves' decisions are computed by
fixpoint iteration restricted to the touches of keys that take part in a
move: every round re-scans only those touches with the previous round's
decisions. A move's decision depends only on strictly earlier events, so the
fixpoint is unique, equals the serial result, and is reached after as many
rounds as the longest chain of dependent moves. Each round's state is
checkpointed to the shared checkpoint folder.

The final row of a key is the image of its last *effective* touch, found
with ``max_by`` (map-side partial aggregation, so hot keys collapse before
the shuffle). Keys never touched keep their snapshot row.

Touches are hash partitioned once by (source, key, log segment); copies of an
event meet in that partitioning and are removed there, and the presence
scan and segment summaries need no further exchange. ``replay_tables`` runs
several tables through one such pass by folding the table into the key's
namespace.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.coords import segment
from tidemark.functions.images import is_object, key_text, parse_image, vfield
from tidemark.session import cut_lineage

EVENT = ("source", "log_seq", "log_pos", "row_idx")

# Touch roles.
INS, DEL, UPD, OUT, IN = "ins", "del", "upd", "out", "in"


@dataclass(frozen=True)
class TableShape:
    """Key and output columns of a replicated table.

    ``columns`` lists ``(name, spark_type)`` in output order, key columns
    included; ``source`` always comes first in replay output.
    """

    key: tuple[str, ...]
    columns: tuple[tuple[str, str], ...]

    def kcols(self) -> list[str]:
        return [f"_k{i}" for i in range(len(self.key))]

    def names(self) -> list[str]:
        return [c for c, _ in self.columns]


@dataclass
class ReplayResult:
    """Outputs of one replay.

    rows      one row per live key: ``source`` plus the shape's columns.
    touches   per-key touches with ``_pres`` (present just before) and
              ``_eff`` (the touch took effect); ``image`` is the after image.
    outcomes  one row per event: ``kind`` applied / conflict / no_match and
              ``key_text`` (before key, after key for inserts).
    rounds    fixpoint rounds the key moves needed.
    extra     ``winners``: per touched key, the last effective touch (role,
              image and coordinate).
    """

    rows: DataFrame
    touches: DataFrame
    outcomes: DataFrame
    rounds: int = 0
    extra: dict = dc_field(default_factory=dict)


def needed_images_valid(op: Column, before_ok: Column, after_ok: Column) -> Column:
    """The images an operation needs are JSON objects."""
    return (
        F.when(op == "insert", after_ok)
        .when(op == "delete", before_ok)
        .when(op == "update", before_ok & after_ok)
        .otherwise(F.lit(False))
    )


def to_touches(events: DataFrame, shape: TableShape, key_parts=None, kc: list[str] | None = None) -> DataFrame:
    """Explode events into per-key touches.

    ``events`` holds ``source, log_seq, log_pos, row_idx, op, before, after``;
    events whose needed image is not a JSON object, or lacks a key part, are
    left out. ``key_parts(parsed_image)`` returns the key columns (by default
    the shape's key fields); ``kc`` names them.
    """
    kc = shape.kcols() if kc is None else kc
    if key_parts is None:
        def key_parts(v: Column) -> list[Column]:
            return [vfield(v, k) for k in shape.key]
    copy = ["batch_id"] if "batch_id" in events.columns else []
    extra = ["tbl"] if "tbl" in events.columns else []
    # Each image is parsed once; key fields are read from the parsed value.
    ev = events.select(
        *EVENT, *copy, *extra, "op", "after",
        parse_image("before").alias("_bv"), parse_image("after").alias("_av"),
    )
    bk = key_parts(F.col("_bv"))
    ak = key_parts(F.col("_av"))
    ok = needed_images_valid(F.col("op"), is_object(F.col("_bv")), is_object(F.col("_av")))
    bk_ok = F.lit(True)
    ak_ok = F.lit(True)
    same = F.lit(True)
    for x, y in zip(bk, ak):
        bk_ok = bk_ok & x.isNotNull()
        ak_ok = ak_ok & y.isNotNull()
        same = same & x.eqNullSafe(y)
    ok = ok & F.when(F.col("op") == "insert", ak_ok).when(
        F.col("op") == "delete", bk_ok
    ).otherwise(bk_ok & ak_ok)

    def touch(keys: list[Column], role: str, image: Column) -> Column:
        return F.struct(
            *[k.alias(n) for k, n in zip(keys, kc)],
            F.lit(role).alias("role"),
            image.alias("image"),
        )

    null_img = F.lit(None).cast("string")
    arr = (
        F.when(F.col("op") == "insert", F.array(touch(ak, INS, F.col("after"))))
        .when(F.col("op") == "delete", F.array(touch(bk, DEL, null_img)))
        .when(same, F.array(touch(bk, UPD, F.col("after"))))
        .otherwise(F.array(touch(bk, OUT, null_img), touch(ak, IN, F.col("after"))))
    )
    # Not a filter: Spark would move that below the parsing and parse an image again for each check.
    touches = F.explode(F.when(ok, arr)).alias("_t")
    return ev.select(*EVENT, *copy, "op", touches).select(*EVENT, *copy, "op", "_t.*")


def partition_touches(touches: DataFrame, kc: list[str]) -> DataFrame:
    """Hash-partition touches by (source, key, log segment), once.

    Every later per-key step (copy removal, the scan within
    segments, their summaries) needs exactly this clustering, so Spark plans no further
    exchange of the touches. Copies of an event (same source and coordinate,
    as staged by repeated deliveries) carry the same key and meet in the same
    partition, where the smallest batch id's copy is kept.
    """
    part = ["source", *kc]
    t = touches.withColumn("_seg", segment()).repartition(*part, "log_seq", "_seg")
    if "batch_id" not in t.columns:
        return t
    return t.groupBy(*part, "log_seq", "_seg", "log_pos", "row_idx", "role").agg(
        F.min_by(F.struct("op", "image"), F.col("batch_id")).alias("_c")
    ).select("source", "log_seq", "_seg", "log_pos", "row_idx", "_c.op", *kc, "role", "_c.image")


def _setter(role: Column, eff: Column) -> Column:
    """Presence a touch leaves behind; null when it leaves presence unchanged."""
    return (
        F.when(role == INS, F.lit(True))
        .when(role == DEL, F.lit(False))
        .when((role == IN) & eff, F.lit(True))
        .when((role == OUT) & eff, F.lit(False))
    )


def _scan(t: DataFrame, kc: list[str], base_keys: DataFrame | None) -> DataFrame:
    """Add ``_pres`` (present just before the touch) and ``_mvkey``.

    ``t`` needs ``_set``; it also needs ``_base`` unless ``base_keys``
    (``source, _k*`` of snapshot rows) is given. Two-level scan by log segment,
    see the module docstring.
    """
    part = ["source", *kc]
    wb = Window.partitionBy(*part, "log_seq", "_seg").orderBy("log_pos", "row_idx")
    t = t.withColumn(
        "_prev",
        F.last("_set", ignorenulls=True).over(
            wb.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    aggs = [
        F.max(
            F.when(F.col("_set").isNotNull(), F.struct("log_pos", "row_idx", "_set"))
        )["_set"].alias("_last"),
        F.max(F.col("role").isin(OUT, IN)).alias("_mv"),
    ]
    if base_keys is None:
        aggs.append(F.max("_base").alias("_base"))
    buckets = t.groupBy(*part, "log_seq", "_seg").agg(*aggs)
    if base_keys is not None:
        buckets = buckets.join(
            base_keys.select(*part, F.lit(True).alias("_base")), part, "left"
        ).withColumn("_base", F.coalesce("_base", F.lit(False)))
    wk = Window.partitionBy(*part).orderBy("log_seq", "_seg")
    buckets = buckets.select(
        *part,
        "log_seq",
        "_seg",
        "_base",
        F.coalesce(
            F.last("_last", ignorenulls=True).over(
                wk.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.col("_base"),
        ).alias("_carry"),
        F.max("_mv").over(Window.partitionBy(*part)).alias("_mvkey"),
    )
    drop = [c for c in ("_base", "_carry", "_mvkey") if c in t.columns]
    t = t.drop(*drop).join(buckets, [*part, "log_seq", "_seg"])
    return t.withColumn("_pres", F.coalesce("_prev", "_carry")).drop("_prev", "_carry")


def _decisions(mk: DataFrame) -> DataFrame:
    """Per key move: ``_eff`` = before key present and after key absent."""
    return (
        mk.where(F.col("role").isin(OUT, IN))
        .groupBy(*EVENT)
        .agg(
            F.max(F.when(F.col("role") == OUT, F.col("_pres"))).alias("_pout"),
            F.max(F.when(F.col("role") == IN, F.col("_pres"))).alias("_pin"),
        )
        .withColumn("_eff", F.col("_pout") & ~F.col("_pin"))
    )


def _with_decisions(mk: DataFrame, dec: DataFrame) -> DataFrame:
    d = dec.select(*EVENT, F.col("_eff").alias("_d"))
    return (
        mk.drop("_d")
        .join(d, list(EVENT), "left")
        .withColumn("_set", _setter(F.col("role"), F.coalesce("_d", F.lit(False))))
    )


def _parse_rows(df: DataFrame, shape: TableShape, keep: tuple[str, ...] = ()) -> DataFrame:
    v = df.select("source", *keep, parse_image("image").alias("_v"))
    return v.select(
        "source",
        *keep,
        *[vfield(F.col("_v"), c).try_cast(t).alias(c) for c, t in shape.columns],
    )


def base_rows(base: DataFrame, shape: TableShape) -> DataFrame:
    """Snapshot rows: exact repeats once, one row per key, cast to the shape.

    Rows equal in key are copies in a snapshot, so one row per key is kept
    (the smallest, for determinism). The result is hash partitioned by
    ``source`` and the key, which the replay joins reuse.
    """
    kc = shape.kcols()
    cols = [F.col(c).try_cast(t).alias(c) for c, t in shape.columns]
    keyed = base.select(
        "source", *[F.col(k).cast("string").alias(n) for k, n in zip(shape.key, kc)], *cols
    )
    return keyed.groupBy("source", *kc).agg(
        F.min(F.struct(*shape.names())).alias("_r")
    ).select("source", *kc, "_r.*")


def resolve(
    touches: DataFrame,
    kc: list[str],
    base_keys: DataFrame,
    *,
    upsert: bool = False,
) -> tuple[DataFrame, int]:
    """Decide which touches take effect.

    ``touches`` are partitioned (``partition_touches``); ``base_keys`` holds
    ``source, _k*`` of snapshot rows. Returns the touches with ``_pres``,
    ``_d`` (key-move decision) and ``_eff``, and the number of rounds.
    """
    if upsert:
        t = touches.withColumn("_pres", F.lit(None).cast("boolean")).withColumn(
            "_d", F.lit(None).cast("boolean")
        ).withColumn("_eff", F.lit(True))
        return t, 0
    # Pass 1 takes every key move as effective. Its result feeds the
    # decisions, the final rows and the outcomes, so it is checkpointed. The
    # scan reads the touches twice; they are held only until it is done.
    touches = touches.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        t = touches.withColumn("_set", _setter(F.col("role"), F.lit(True)))
        t = cut_lineage(_scan(t, kc, base_keys))
    finally:
        touches.unpersist()
    # Usually every move takes effect and one count settles it; the
    # decisions are only materialised when some did not.
    rounds = 1
    changed = _decisions(t.where("_mvkey")).where(~F.col("_eff")).count()
    eff_of = (
        F.when(F.col("role") == INS, ~F.col("_pres"))
        .when(F.col("role").isin(DEL, UPD), F.col("_pres"))
        .otherwise(F.coalesce(F.col("_d"), F.lit(False)))
    )
    cols = [*EVENT, "op", *kc, "role", "image", "_pres", "_d"]
    if not changed:
        # Every move took effect: pass 1 is the serial result.
        t = t.withColumn("_d", F.when(F.col("role").isin(OUT, IN), F.lit(True))).select(*cols)
    else:
        # Re-scan only the keys that take part in a move until the
        # decisions settle. Every round starts from the materialised touches
        # of pass 1 and the latest materialised decisions, so the plan stays
        # the same size however many rounds the moves need.
        mk0 = cut_lineage(t.where("_mvkey"))
        dec = cut_lineage(_decisions(mk0))
        stable = t.where(~F.col("_mvkey"))
        mk = mk0
        while changed:
            mk = _scan(_with_decisions(mk0, dec), kc, None)
            new = cut_lineage(_decisions(mk))
            changed = (
                new.alias("n")
                .join(dec.alias("o"), list(EVENT))
                .where(F.col("n._eff") != F.col("o._eff"))
                .count()
            )
            dec = new
            rounds += 1
        mk = _with_decisions(mk, dec)
        t = (
            stable.withColumn("_d", F.lit(None).cast("boolean"))
            .select(*cols)
            .unionByName(mk.select(*cols))
        )
    return t.withColumn("_eff", eff_of), rounds


def winners(t: DataFrame, kc: list[str]) -> DataFrame:
    """Per touched key, the last effective touch: role, image, coordinate.
    ``max_by`` aggregates partially before the shuffle, so a hot key
    collapses on the map side."""
    part = ["source", *kc]
    return (
        t.where("_eff")
        .groupBy(*part)
        .agg(
            F.max_by(
                F.struct("role", "image", "log_seq", "log_pos", "row_idx"),
                F.struct("log_seq", "log_pos", "row_idx"),
            ).alias("_w")
        )
        .select(*part, "_w.role", "_w.image", "_w.log_seq", "_w.log_pos", "_w.row_idx")
    )


def outcomes_of(t: DataFrame, kc: list[str]) -> DataFrame:
    """One row per event: applied, conflict or no_match, with its key text."""
    kind = (
        F.when(F.col("_eff"), F.lit("applied"))
        .when(F.col("role") == INS, F.lit("conflict"))
        .when(F.col("role").isin(DEL, UPD), F.lit("no_match"))
        .when(F.col("role") == OUT, F.when(F.col("_pres"), "conflict").otherwise("no_match"))
    )
    return t.where(F.col("role") != IN).select(
        *EVENT, "op", kind.alias("kind"), key_text([F.col(k) for k in kc]).alias("key_text")
    )


def live_rows(brows: DataFrame, last: DataFrame, shape: TableShape, kc: list[str]) -> DataFrame:
    """Snapshot rows of keys never effectively touched, plus the asserted
    rows of the last effective touches."""
    part = ["source", *kc]
    kept = brows.join(last.select(*part), part, "left_anti").select("source", *shape.names())
    asserted = _parse_rows(last.where(F.col("role").isin(INS, UPD, IN)), shape)
    return kept.unionByName(asserted)


def replay(
    base: DataFrame,
    events: DataFrame,
    shape: TableShape,
    *,
    upsert: bool = False,
) -> ReplayResult:
    """Apply ``events`` to ``base`` per source, in coordinate order.

    ``base``: ``source`` plus the shape's columns (snapshot rows).
    ``events``: ``source, log_seq, log_pos, row_idx, op, before, after``,
    snapshot gate applied; with a ``batch_id`` column, copies of an event
    may be present and the smallest batch id's copy counts.

    ``upsert=True`` is the fast mode for logs consistent with their snapshot:
    the last touch of a key wins, without presence checks.
    """
    kc = shape.kcols()
    part = ["source", *kc]
    touches = partition_touches(to_touches(events.drop("tbl") if "tbl" in events.columns else events, shape), kc)
    brows = base_rows(base, shape)
    t, rounds = resolve(touches, kc, brows.select(*part), upsert=upsert)
    last = winners(t, kc)
    return ReplayResult(
        rows=live_rows(brows, last, shape, kc),
        touches=t,
        outcomes=outcomes_of(t, kc),
        rounds=rounds,
        extra={"winners": last},
    )


def changed_keys(keys: DataFrame, events: DataFrame, shape: TableShape) -> DataFrame:
    """What ``events`` change in a table that holds rows for ``keys`` (``source, _k*``).

    One row per key on which an event took effect: its key as text, whether it
    has a row afterwards (``_live``) and that row. Other rows of the table are
    not needed to tell.
    """
    kc = shape.kcols()
    t, _ = resolve(partition_touches(to_touches(events, shape), kc), kc, keys)
    last = winners(t, kc).withColumn("_live", F.col("role").isin(INS, UPD, IN))
    return _parse_rows(last, shape, (*kc, "_live"))


NS_SEP = "\u0001"


def replay_tables(
    bases: dict[str, DataFrame],
    events: DataFrame,
    shapes: dict[str, TableShape],
) -> dict[str, ReplayResult]:
    """Replay one interleaved log into several tables in a single pass.

    ``events`` carries ``tbl``. The table joins the source in the key's
    namespace and every table's key parts fill the same key columns (padded
    with an empty part for shorter keys; parts are never concatenated), so
    the log is read, parsed and shuffled once for all tables and key moves
    are settled together. Each table's rows come from its own snapshot.
    """
    if not shapes:
        return {}
    width = max(len(s.key) for s in shapes.values())
    kc = [f"_k{i}" for i in range(width)]
    part = ["source", *kc]
    names = sorted(shapes)

    def key_parts(v: Column) -> list[Column]:
        out = []
        for i in range(width):
            expr = None
            for tbl in names:
                key = shapes[tbl].key
                value = vfield(v, key[i]) if i < len(key) else F.lit("")
                cond = F.col("tbl") == tbl
                expr = F.when(cond, value) if expr is None else expr.when(cond, value)
            out.append(expr)
        return out

    ev = events.where(F.col("tbl").isin(*names)).withColumn(
        "source", F.concat_ws(NS_SEP, "source", "tbl")
    )
    touches = partition_touches(to_touches(ev, shapes[names[0]], key_parts, kc).drop("tbl"), kc)

    def namespaced(tbl: str) -> DataFrame:
        shape = shapes[tbl]
        b = base_rows(bases[tbl], shape).withColumn("_ns", F.concat_ws(NS_SEP, "source", F.lit(tbl)))
        pads = [F.lit("").alias(k) for k in kc[len(shape.key):]]
        return b.select(F.col("_ns").alias("source"), *[F.col(k) for k in shape.kcols()], *pads, "source", *shape.names()).toDF(
            "source", *kc, "_source", *shape.names()
        )

    ns_bases = {tbl: namespaced(tbl) for tbl in names}
    base_keys = None
    for tbl in names:
        k = ns_bases[tbl].select(*part)
        base_keys = k if base_keys is None else base_keys.unionByName(k)
    t, rounds = resolve(touches, kc, base_keys)
    last = winners(t, kc)
    out = {}
    for tbl in names:
        shape = shapes[tbl]
        prefix = F.lit(tbl)
        mine_t = t.where(F.split(F.col("source"), NS_SEP)[1] == prefix)
        mine_last = last.where(F.split(F.col("source"), NS_SEP)[1] == prefix)
        kept = ns_bases[tbl].join(mine_last.select(*part), part, "left_anti").select(
            F.col("_source").alias("source"), *shape.names()
        )
        asserted = _parse_rows(
            mine_last.where(F.col("role").isin(INS, UPD, IN)).withColumn(
                "source", F.split(F.col("source"), NS_SEP)[0]
            ),
            shape,
        )
        outcomes = outcomes_of(mine_t, kc[: len(shape.key)]).withColumn(
            "source", F.split(F.col("source"), NS_SEP)[0]
        )
        out[tbl] = ReplayResult(
            rows=kept.unionByName(asserted),
            touches=mine_t,
            outcomes=outcomes,
            rounds=rounds,
            extra={"winners": mine_last},
        )
    return out
