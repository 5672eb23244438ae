"""Replication jobs: replay the staged log onto the snapshots.

Each job takes the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.coords import before
from tidemark.functions.images import parse_image, vfield
from tidemark.operators.events import bounded_broadcast, table_events, tables_events
from tidemark.operators.history import move_chains, versions
from tidemark.operators.replay import IN, INS, UPD, ReplayResult, base_rows, replay, replay_tables
from tidemark.operators.typed_replay import replay_typed, write_typed
from tidemark.plans.audit import batch_counters
from tidemark.plans.shapes import MEMBERS, SHAPES, table_shape
from tidemark.sources.sinks import publish_version, work_folder, write_table
from tidemark.sources.tables import Tables


def replay_table(
    spark: SparkSession,
    folder: str,
    tbl: str,
    *,
    upsert: bool = False,
    log: DataFrame | None = None,
    catalog: DataFrame | None = None,
) -> ReplayResult:
    """Replay the staged log (or ``log``) onto table ``tbl`` of every source."""
    t = Tables(spark, folder)
    shape = table_shape(t, tbl)
    log = t.row_changes if log is None else log
    catalog = t.table_catalog if catalog is None else catalog
    events = table_events(log, catalog, tbl)
    return replay(getattr(t, tbl), events, shape, upsert=upsert)


def replay_many(
    spark: SparkSession, folder: str, tables: list[str], *, log: DataFrame | None = None
) -> dict[str, ReplayResult]:
    """Replay the staged log (or ``log``) onto several tables in one pass."""
    t = Tables(spark, folder)
    log = t.row_changes if log is None else log
    events = tables_events(log, t.table_catalog, tables)
    return replay_tables({x: getattr(t, x) for x in tables}, events, {x: table_shape(t, x) for x in tables})


def replay_members(spark: SparkSession, folder: str) -> DataFrame:
    """The members replica of every source after the whole staged log."""
    return replay_table(spark, folder, "members").rows


def replay_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """The rentals replica (two-column key) after the whole staged log."""
    return replay_table(spark, folder, "rentals").rows


def replay_rentals_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Fast replay of rentals: last change per two-column key wins, no presence checks."""
    return replay_table(spark, folder, "rentals", upsert=True).rows


def start_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyed table after the whole log, rows and schema changes, one row per live row and column.

    Typed tables, rejected dump rows and rejected events are written as well.
    """
    t = Tables(spark, folder)
    root = work_folder(spark, "replica")
    keyed = {r["tbl"] for r in t.table_catalog.where(F.size("key_cols") > 0).select("tbl").distinct().collect()}
    replica = replay_typed(t.row_changes, t.table_catalog, t.column_catalog, {x: getattr(t, x) for x in keyed}, root)
    write_typed(replica, f"{root}/tables")
    return replica.rows.select("source", "tbl", "row_key", F.inline("fields"))


def replay_upsert_members(spark: SparkSession, folder: str) -> DataFrame:
    """Fast replay: last change per key wins, no presence checks."""
    return replay_table(spark, folder, "members", upsert=True).rows


def replay_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Events without effect: conflicts (key present) and no-matches (key absent)."""
    out = []
    for tbl, res in sorted(replay_many(spark, folder, ["members", "rentals"]).items()):
        out.append(
            res.outcomes.where(F.col("kind") != "applied").select(
                "source",
                F.lit(tbl).alias("tbl"),
                "log_seq",
                "log_pos",
                "row_idx",
                "op",
                "kind",
                "key_text",
            )
        )
    return out[0].unionByName(out[1])


def _cuts(spark: SparkSession, folder: str, tbl: str, seq_offset: int) -> DataFrame:
    """Per source: the cut ``(snapshot_seq + seq_offset, 4)`` of table ``tbl``."""
    cat = Tables(spark, folder).table_catalog
    return cat.where(F.col("tbl") == tbl).select(
        "source",
        (F.col("snapshot_seq") + seq_offset).alias("_cs"),
        F.lit(4).cast("bigint").alias("_cp"),
    )


def replay_as_of(spark: SparkSession, folder: str, tbl: str, cuts: DataFrame) -> ReplayResult:
    """Replay only the events strictly before each source's cut ``(_cs, _cp)``."""
    t = Tables(spark, folder)
    log = (
        t.row_changes.join(bounded_broadcast(cuts), "source")
        .where(before(F.col("log_seq"), F.col("log_pos"), F.col("_cs"), F.col("_cp")))
        .drop("_cs", "_cp")
    )
    return replay_table(spark, folder, tbl, log=log)


def replica_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Members as they stood at a per-source cut, ``(snapshot_seq + 14, 4)``."""
    return replay_as_of(spark, folder, "members", _cuts(spark, folder, "members", 14)).rows


def net_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Net effect on members between ``(snapshot_seq + 8, 4)`` and
    ``(snapshot_seq + 16, 4)``: one insert, update or delete per changed key.

    One replay up to the upper cut serves both ends: whether an event takes
    effect never depends on later events, so the state at the lower cut is
    the last effective touch before it (or the snapshot row).
    """
    shape = MEMBERS
    kc = shape.kcols()
    part = ["source", *kc]
    lo_cut = bounded_broadcast(_cuts(spark, folder, "members", 8))
    res = replay_as_of(spark, folder, "members", _cuts(spark, folder, "members", 16))
    coord = F.struct("log_seq", "log_pos", "row_idx")
    asserted = F.col("role").isin(INS, UPD, IN)
    lo = (
        res.touches.where("_eff")
        .join(lo_cut, "source")
        .where(before(F.col("log_seq"), F.col("log_pos"), F.col("_cs"), F.col("_cp")))
        .groupBy(*part)
        .agg(F.max_by(F.struct(asserted.alias("a"), F.col("image").alias("i")), coord).alias("_lo"))
    )
    hi = res.extra["winners"].select(*part, asserted.alias("_hi_a"), F.col("image").alias("_hi_i"))
    snap = base_rows(Tables(spark, folder).members, shape).select(
        *part, F.struct(*shape.names()).alias("_b")
    )

    def values(v: Column) -> Column:
        return F.struct(*[vfield(v, c).try_cast(t).alias(c) for c, t in shape.columns])

    j = (
        hi.join(lo, part, "left")
        .join(snap, part, "left")
        .withColumn("_lo_v", parse_image(F.col("_lo.i")))
        .withColumn("_hi_v", parse_image(F.col("_hi_i")))
    )
    lo_present = F.when(F.col("_lo").isNotNull(), F.col("_lo.a")).otherwise(F.col("_b").isNotNull())
    lo_vals = F.when(F.col("_lo").isNotNull(), values(F.col("_lo_v"))).otherwise(F.col("_b"))
    hi_vals = values(F.col("_hi_v"))
    differs = F.lit(False)
    for c in shape.names():
        differs = differs | ~lo_vals[c].eqNullSafe(hi_vals[c])
    change = (
        F.when(~lo_present & F.col("_hi_a"), F.lit("insert"))
        .when(lo_present & ~F.col("_hi_a"), F.lit("delete"))
        .when(lo_present & F.col("_hi_a") & differs, F.lit("update"))
    )
    return j.select(
        "source",
        F.col("_k0").cast("bigint").alias("member_id"),
        change.alias("change"),
        F.when(F.col("_hi_a"), hi_vals["login_count"]).alias("login_count"),
    ).where(F.col("change").isNotNull())


def member_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each member row with the coordinates bounding it."""
    res = replay_table(spark, folder, "members")
    v = versions(res, Tables(spark, folder).members, MEMBERS)
    return v.select(
        "source", "member_id", "from_seq", "from_pos", "from_idx", "to_seq", "to_pos", "to_idx",
        "status", "credit", "login_count",
    )


def rental_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each rentals row (two-column key) with the
    coordinates bounding it."""
    res = replay_table(spark, folder, "rentals")
    v = versions(res, Tables(spark, folder).rentals, SHAPES["rentals"])
    return v.select(
        "source", "store_id", "rental_no", "from_seq", "from_pos", "from_idx", "to_seq", "to_pos", "to_idx",
        "member_id", "returned_at", "amount", "state",
    )


def key_move_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose key changed, followed from first key to final key."""
    res = replay_table(spark, folder, "members")
    chains = move_chains(res, MEMBERS, res.rows)
    return chains.select(
        "source",
        F.col("first_k0").cast("bigint").alias("first_id"),
        F.col("final_k0").cast("bigint").alias("final_id"),
        "moves",
        "alive",
    )


def consolidate_members(spark: SparkSession, folder: str) -> DataFrame:
    """Live members of all sources in one table, each source in its own
    namespace (its destination schema)."""
    rows = replay_members(spark, folder)
    dest = bounded_broadcast(Tables(spark, folder).repl_sources.select("source", "dest_schema"))
    return rows.join(dest, "source", "left").select(
        "source", "dest_schema", "member_id", "email", "status", "credit", "login_count"
    )


def sequence_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum of every auto-increment column over the replayed replica."""
    t = Tables(spark, folder)
    auto = t.column_catalog.where("is_auto_increment").select("source", "tbl", "column_name").distinct().collect()
    out = None
    for tbl in sorted({r["tbl"] for r in auto} & set(_keyed_tables(spark, folder))):
        rows = replay_table(spark, folder, tbl).rows
        for col in sorted({r["column_name"] for r in auto if r["tbl"] == tbl}):
            srcs = sorted({r["source"] for r in auto if r["tbl"] == tbl and r["column_name"] == col})
            wanted = spark.createDataFrame([(s,) for s in srcs], "source string")
            hw = rows.where(F.col("source").isin(*srcs)).groupBy("source").agg(
                F.max(F.col(col).cast("bigint")).alias("high_water")
            )
            one = wanted.join(hw, "source", "left").select(
                "source", F.lit(tbl).alias("tbl"), F.lit(col).alias("column_name"), "high_water"
            )
            out = one if out is None else out.unionByName(one)
    return out if out is not None else spark.createDataFrame([], "source string, tbl string, column_name string, high_water bigint")


def orphans_after_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Live rentals whose member reference names no live member of the source."""
    res = replay_many(spark, folder, ["members", "rentals"])
    members = res["members"].rows.select("source", "member_id")
    rentals = res["rentals"].rows.where(F.col("member_id").isNotNull())
    return rentals.join(members, ["source", "member_id"], "left_anti").select(
        "source", "store_id", "rental_no", "member_id"
    )


def _keyed_tables(spark: SparkSession, folder: str) -> list[str]:
    cat = Tables(spark, folder).table_catalog
    return sorted(
        r["tbl"] for r in cat.where(F.size("key_cols") > 0).select("tbl").distinct().collect()
    )


def replay_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Replay one interleaved log into every registered keyed table, publish
    the replicas as a new version, and report sizes and event outcomes."""
    cat = Tables(spark, folder).table_catalog
    results = replay_many(spark, folder, _keyed_tables(spark, folder))
    doc = publish_version(
        spark, work_folder(spark, "replicas"), {k: r.rows for k, r in results.items()}, {"job": "replay_all_tables"}
    )
    reports = [
        _report(r, tbl, spark.read.parquet(doc["tables"][tbl]), cat) for tbl, r in results.items()
    ]
    return _union(reports, REPORT_SCHEMA)


REPORT_SCHEMA = "source string, tbl string, live_rows bigint, applied bigint, conflicts bigint, no_match bigint"


def _union(frames: list[DataFrame], empty_schema: str | None) -> DataFrame:
    """Union by name; an empty frame of ``empty_schema`` when there is none."""
    if not frames:
        return SparkSession.getActiveSession().createDataFrame([], empty_schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _report(res: ReplayResult, tbl: str, rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per registered source of ``tbl``: live rows and event outcomes."""
    live = rows.groupBy("source").agg(F.count(F.lit(1)).alias("live_rows"))
    kinds = res.outcomes.groupBy("source").agg(
        F.count_if(F.col("kind") == "applied").alias("applied"),
        F.count_if(F.col("kind") == "conflict").alias("conflicts"),
        F.count_if(F.col("kind") == "no_match").alias("no_match"),
    )
    srcs = catalog.where((F.col("tbl") == tbl) & (F.size("key_cols") > 0)).select("source")
    return srcs.join(live, "source", "left").join(kinds, "source", "left").select(
        "source",
        F.lit(tbl).alias("tbl"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("live_rows", "applied", "conflicts", "no_match")],
    )


def replay_staged_log(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every closed staged batch to the replicas of all keyed tables.

    Conflicting events are quarantined before anything is published; the
    replicas are published as a new version; the replayed batches are marked
    with their replay time in a new ledger, with per-batch counters.
    """
    t = Tables(spark, folder)
    closed = t.batch_ledger.where("processed").select("batch_id")
    log = t.row_changes.join(closed, "batch_id", "left_semi")
    root = work_folder(spark, "replay_staged_log")
    results = replay_many(spark, folder, _keyed_tables(spark, folder), log=log)
    conflicts = [
        res.outcomes.where(F.col("kind") == "conflict").withColumn("tbl", F.lit(tbl))
        for tbl, res in sorted(results.items())
    ]
    if conflicts:
        q = _union(conflicts, None)
        write_table(q.withColumn("quarantined_at", F.current_timestamp()), f"{root}/quarantine", mode="append")
    doc = publish_version(
        spark, f"{root}/replicas", {k: r.rows for k, r in results.items()}, {"job": "replay_staged_log"}
    )
    reports = [
        _report(r, tbl, spark.read.parquet(doc["tables"][tbl]), t.table_catalog) for tbl, r in results.items()
    ]
    now = F.current_timestamp().cast("timestamp_ntz")
    marked = t.batch_ledger.withColumn(
        "replayed_at", F.when(F.col("processed") & ~F.col("replayed"), now).otherwise(F.col("replayed_at"))
    ).withColumn("replayed", F.col("replayed") | F.col("processed"))
    write_table(marked, f"{root}/ledger")
    write_table(batch_counters(spark, folder).join(closed, "batch_id", "left_semi"), f"{root}/batch_counters")
    return _union(reports, REPORT_SCHEMA).select("source", "tbl", "live_rows", "conflicts")


def sync_tables(
    spark: SparkSession,
    folder: str,
    source: str = "shop_us",
    tables: tuple[str, ...] = ("rentals", "no_such_table"),
    seq_offset: int = 12,
) -> DataFrame:
    """Reload named tables of one source at a newer coordinate, purge their
    staged events before it, move their snapshot coordinate, and replay on.

    Returns the final rows of the reloaded tables of that source. Unknown
    table names are skipped and reported with the key check of each
    reloaded table.
    """
    t = Tables(spark, folder)
    root = work_folder(spark, "sync_tables")
    cat = t.table_catalog
    known = {r["tbl"] for r in cat.where(F.col("source") == source).select("tbl").collect()}
    reload = [x for x in tables if x in known]
    skipped = [x for x in tables if x not in known]
    outs, report = [], []
    for tbl in reload:
        shape = table_shape(t, tbl)
        cut = _cuts(spark, folder, tbl, seq_offset).where(F.col("source") == source)
        c = cut.first()
        cs, cp = c["_cs"], c["_cp"]
        # Stand-in reload: the source's table as it stood at the cut.
        snap = replay_as_of(spark, folder, tbl, cut).rows.where(F.col("source") == source)
        snap = write_table(snap, f"{root}/snapshot/{tbl}")
        # Registry: the table's snapshot coordinate moves to the cut.
        is_t = (F.col("source") == source) & (F.col("tbl") == tbl)
        reg = write_table(
            cat.withColumn("snapshot_seq", F.when(is_t, F.lit(cs)).otherwise(F.col("snapshot_seq")))
            .withColumn("snapshot_pos", F.when(is_t, F.lit(cp)).otherwise(F.col("snapshot_pos"))),
            f"{root}/registry/{tbl}",
        )
        # Purge this source's staged events of the table before the cut.
        stale = (
            (F.col("source") == source)
            & (F.col("tbl") == tbl)
            & before(F.col("log_seq"), F.col("log_pos"), F.lit(cs), F.lit(cp))
        )
        log = write_table(t.row_changes.where(~F.coalesce(stale, F.lit(False))), f"{root}/staged_log/{tbl}", partition_by=["source"])
        key_dups = (
            snap.groupBy(*shape.key).count().where(F.col("count") > 1).count()
        )
        report.append((tbl, key_dups))
        events = table_events(log.where(F.col("source") == source), reg, tbl)
        res = replay(snap, events, shape)
        outs.append(res.rows)
    write_table(
        spark.createDataFrame(
            [(source, x, "reloaded", k) for x, k in report] + [(source, x, "skipped_unknown", None) for x in skipped],
            "source string, tbl string, action string, key_violations bigint",
        ),
        f"{root}/report",
    )
    if not outs:
        shape = SHAPES["rentals"]
        return spark.createDataFrame([], "source string, " + ", ".join(f"{c} {t}" for c, t in shape.columns))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o, allowMissingColumns=True)
    return out


__all__ = [
    "replay_members",
    "replay_rentals",
    "replay_upsert_members",
    "replay_conflicts",
    "replica_as_of",
    "net_changes",
    "member_history",
    "key_move_chains",
    "consolidate_members",
    "sequence_high_water",
    "orphans_after_replay",
    "replay_all_tables",
    "replay_staged_log",
    "sync_tables",
]
