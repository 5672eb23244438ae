"""Row history derived from a replay: versions and key-move chains.

Both work on the replay's per-key touches. Ordered steps per key are split
by log segment like the replay scan, so a hot key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.coords import segment
from tidemark.functions.images import parse_image, vfield
from tidemark.operators.replay import IN, INS, OUT, UPD, ReplayResult, TableShape, base_rows
from tidemark.session import cut_lineage

COORD_COLS = ("log_seq", "log_pos", "row_idx")


def _next_coord(t: DataFrame, part: list[str]) -> DataFrame:
    """Add ``_nseq, _npos, _nidx``: coordinate of the next row of the same
    key (null for the last), computed per log segment plus a per-key scan
    of segments."""
    ws = Window.partitionBy(*part, "log_seq", "_seg").orderBy("log_pos", "row_idx")
    t = t.withColumn("_seg", segment()).withColumn("_nxt", F.lead(F.struct(*COORD_COLS)).over(ws))
    segments = t.groupBy(*part, "log_seq", "_seg").agg(F.min(F.struct(*COORD_COLS)).alias("_first"))
    wk = Window.partitionBy(*part).orderBy("log_seq", "_seg").rowsBetween(1, Window.unboundedFollowing)
    segments = segments.select(*part, "log_seq", "_seg", F.first("_first", ignorenulls=True).over(wk).alias("_later"))
    t = t.join(segments, [*part, "log_seq", "_seg"]).withColumn("_n", F.coalesce("_nxt", "_later"))
    return t.select(
        *[c for c in t.columns if c not in ("_seg", "_nxt", "_later", "_n")],
        F.col("_n.log_seq").alias("_nseq"),
        F.col("_n.log_pos").alias("_npos"),
        F.col("_n.row_idx").alias("_nidx"),
    )


def versions(result: ReplayResult, base: DataFrame, shape: TableShape) -> DataFrame:
    """Every version of every row: ``from_*`` the coordinate that made it
    (null for a snapshot row), ``to_*`` the coordinate that replaced or
    removed it (null while current), and the row's values."""
    kc = shape.kcols()
    part = ["source", *kc]
    eff = result.touches.where("_eff").select(*part, *COORD_COLS, "role", "image")
    steps = _next_coord(eff, part)
    steps = steps.withColumn("_v", parse_image("image"))
    vals = [vfield(F.col("_v"), c).try_cast(t).alias(c) for c, t in shape.columns]
    logged = steps.where(F.col("role").isin(INS, UPD, IN)).select(
        "source",
        *[F.col(c).alias(f"from_{c[4:] if c != 'row_idx' else 'idx'}") for c in COORD_COLS],
        F.col("_nseq").alias("to_seq"),
        F.col("_npos").alias("to_pos"),
        F.col("_nidx").alias("to_idx"),
        *vals,
    )
    first = eff.groupBy(*part).agg(F.min(F.struct(*COORD_COLS)).alias("_f"))
    snap = base_rows(base, shape).join(first, part, "left").select(
        "source",
        F.lit(None).cast("bigint").alias("from_seq"),
        F.lit(None).cast("bigint").alias("from_pos"),
        F.lit(None).cast("int").alias("from_idx"),
        F.col("_f.log_seq").alias("to_seq"),
        F.col("_f.log_pos").alias("to_pos"),
        F.col("_f.row_idx").alias("to_idx"),
        *shape.names(),
    )
    return snap.unionByName(logged)


def move_chains(result: ReplayResult, shape: TableShape, live: DataFrame) -> DataFrame:
    """Chains of effective key moves: a move from key k continues the chain
    whose latest move ended at k. One row per chain with its first key, final
    key, number of moves and whether the final key is live at the end.

    Links come from a window over each key's move touches; chain heads are
    found by pointer doubling (log2 of the longest chain rounds, each
    checkpointed).
    """
    kc = shape.kcols()
    part = ["source", *kc]
    mv = result.touches.where(F.col("_eff") & F.col("role").isin(OUT, IN)).select(
        *part, *COORD_COLS, "role"
    )
    w = Window.partitionBy(*part).orderBy(*COORD_COLS)
    prev = mv.withColumn("_prev", F.lag(F.struct("role", *COORD_COLS)).over(w))
    # An out-touch preceded on its key by an in-touch continues that move.
    links = prev.where((F.col("role") == OUT) & (F.col("_prev.role") == IN)).select(
        "source",
        *[F.col(c) for c in COORD_COLS],
        *[F.col(f"_prev.{c}").alias(f"p_{c}") for c in COORD_COLS],
    )
    moves = mv.where(F.col("role") == OUT).select(
        "source", *COORD_COLS, *[F.col(k).alias(f"b{k}") for k in kc]
    ).join(
        mv.where(F.col("role") == IN).select("source", *COORD_COLS, *[F.col(k).alias(f"a{k}") for k in kc]),
        ["source", *COORD_COLS],
    )
    ptr = moves.select("source", *COORD_COLS).join(links, ["source", *COORD_COLS], "left")
    # root pointer: start with the predecessor; double until no pointer moves.
    ptr = ptr.select(
        "source", *COORD_COLS,
        *[F.coalesce(F.col(f"p_{c}"), F.col(c)).alias(f"r_{c}") for c in COORD_COLS],
    )
    ptr = cut_lineage(ptr)
    changed = True
    while changed:
        nxt = ptr.alias("a").join(
            ptr.alias("b"),
            [F.col("a.source") == F.col("b.source")] + [F.col(f"a.r_{c}") == F.col(f"b.{c}") for c in COORD_COLS],
            "left",
        ).select(
            F.col("a.source").alias("source"),
            *[F.col(f"a.{c}").alias(c) for c in COORD_COLS],
            *[F.coalesce(F.col(f"b.r_{c}"), F.col(f"a.r_{c}")).alias(f"r_{c}") for c in COORD_COLS],
        )
        nxt = cut_lineage(nxt)
        changed = nxt.alias("n").join(ptr.alias("o"), ["source", *COORD_COLS]).where(
            F.struct(*[F.col(f"n.r_{c}") for c in COORD_COLS]) != F.struct(*[F.col(f"o.r_{c}") for c in COORD_COLS])
        ).count()
        ptr = nxt
    chains = ptr.join(moves, ["source", *COORD_COLS])
    agg = chains.groupBy("source", *[f"r_{c}" for c in COORD_COLS]).agg(
        F.min(F.struct(*COORD_COLS, *[f"b{k}" for k in kc])).alias("_first"),
        F.max(F.struct(*COORD_COLS, *[f"a{k}" for k in kc])).alias("_last"),
        F.count(F.lit(1)).cast("int").alias("moves"),
    )
    out = agg.select(
        "source",
        *[F.col(f"_first.b{k}").alias(f"first{k}") for k in kc],
        *[F.col(f"_last.a{k}").alias(f"final{k}") for k in kc],
        "moves",
    )
    alive = live.select("source", *[F.col(c).cast("string").alias(f"final{k}") for c, k in zip(shape.key, kc)]).withColumn("alive", F.lit(True))
    return out.join(alive, ["source", *[f"final{k}" for k in kc]], "left").withColumn(
        "alive", F.coalesce("alive", F.lit(False))
    )
