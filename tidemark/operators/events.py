"""Log hygiene: copies, the snapshot gate, registry joins and scoping.

The staged log holds one row per changed row. The same event may be stored
more than once (repeated delivery, or a batch staged again after a crash
under a new batch id); an event is identified by its source and coordinate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.coords import at_or_after, before
from tidemark.functions.images import is_object, parse_image

EVENT_ID = ("source", "log_seq", "log_pos", "row_idx")
ROW_OPS = ("insert", "update", "delete")

# Largest registry (tables, sources) broadcast to every task.
REGISTRY_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = REGISTRY_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``max_rows`` rows, else leave it
    to a shuffle join. Used for registries, whose size tracks the number of
    tables or sources, and for the keys of a micro-batch; the count proves the bound.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def distinct_events(log: DataFrame, *, copies: bool = False) -> DataFrame:
    """One row per event, the copy with the smallest batch id.

    An aggregate on the event id, partially aggregated before the shuffle;
    ``copies`` adds the number of stored rows of the event.
    """
    other = [c for c in log.columns if c not in EVENT_ID]
    aggs = [F.min_by(F.struct(*other), F.col("batch_id")).alias("_e")]
    if copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = log.groupBy(*EVENT_ID).agg(*aggs)
    return out.select(*EVENT_ID, "_e.*", *(["copies"] if copies else []))


def snapshot_coords(catalog: DataFrame) -> DataFrame:
    """``source, tbl, snapshot_seq, snapshot_pos, key_cols`` of registered tables."""
    return catalog.select("source", "tbl", "snapshot_seq", "snapshot_pos", "key_cols")


def gate_condition(seq: str = "snapshot_seq", pos: str = "snapshot_pos") -> F.Column:
    """Pass when the table has no snapshot coordinate or the event is at or
    after it (inclusive); DDL rows (no table) always pass."""
    return (
        F.col("tbl").isNull()
        | F.col(seq).isNull()
        | F.col(pos).isNull()
        | at_or_after(F.col("log_seq"), F.col("log_pos"), F.col(seq), F.col(pos))
    )


def with_registry(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach ``snapshot_seq, snapshot_pos, key_cols, _registered`` by (source, tbl).

    The registry holds one row per replicated table and is broadcast behind
    a row-count check.
    """
    reg = bounded_broadcast(
        snapshot_coords(catalog).withColumn("_registered", F.lit(True))
    )
    return events.join(reg, ["source", "tbl"], "left").withColumn(
        "_registered", F.coalesce("_registered", F.lit(False))
    )


def gate(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Drop events already contained in their table's snapshot."""
    cols = events.columns
    return with_registry(events, catalog).where(gate_condition()).select(*cols)


def table_events(log: DataFrame, catalog: DataFrame, tbl: str) -> DataFrame:
    """Replay input for one table, gated by the snapshot coordinate of the
    table in each source. Copies are kept (with ``batch_id``); the replay
    removes them after its own partitioning, saving a shuffle."""
    ev = log.where(F.col("tbl") == tbl).select(
        *EVENT_ID, "tbl", "op", "before", "after", "batch_id"
    )
    return gate(ev, catalog.where(F.col("tbl") == tbl)).drop("tbl")


def tables_events(log: DataFrame, catalog: DataFrame, tables: list[str]) -> DataFrame:
    """Replay input for several tables at once (``tbl`` kept), gated by each
    table's snapshot coordinate in each source."""
    ev = log.where(F.col("tbl").isin(*tables)).select(
        *EVENT_ID, "tbl", "op", "before", "after", "batch_id"
    )
    return gate(ev, catalog.where(F.col("tbl").isin(*tables)))


def cut_before(events: DataFrame, seq: F.Column, pos: F.Column) -> DataFrame:
    """Events strictly before the coordinate (seq, pos)."""
    return events.where(before(F.col("log_seq"), F.col("log_pos"), seq, pos))


def needed_image_problem(op: F.Column, b: F.Column, a: F.Column, b_ok: F.Column | None = None, a_ok: F.Column | None = None) -> F.Column:
    """Reason an event cannot be stored, checking before then after; null if fine.

    ``b_ok`` and ``a_ok`` tell whether the images are JSON objects, where that is known already.
    """
    b_ok = is_object(parse_image(b)) if b_ok is None else b_ok
    a_ok = is_object(parse_image(a)) if a_ok is None else a_ok
    need_b = op.isin("update", "delete")
    need_a = op.isin("update", "insert")
    return (
        F.when(need_b & b.isNull(), F.lit("missing_before"))
        .when(need_b & ~b_ok, F.lit("bad_before"))
        .when(need_a & a.isNull(), F.lit("missing_after"))
        .when(need_a & ~a_ok, F.lit("bad_after"))
    )
