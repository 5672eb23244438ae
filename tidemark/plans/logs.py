"""Staged-log jobs: copies, gating, registry joins, scoping and log health.

Each job takes ``(spark, folder)`` where ``folder`` holds the tables, and
returns a DataFrame. Jobs whose result SQL states directly carry it as a
``*_SQL`` constant (DuckDB dialect, tables as views under their names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.coords import at_or_after, segment
from tidemark.functions.images import is_object, parse_image, vfield
from tidemark.functions.times import base64_flat, epoch_to_ntz
from tidemark.operators.events import (
    EVENT_ID,
    ROW_OPS,
    bounded_broadcast,
    distinct_events,
    gate_condition,
    needed_image_problem,
    with_registry,
)
from tidemark.operators.scans import max_before_position
from tidemark.sources.sinks import work_folder, write_table
from tidemark.sources.tables import Tables

# ---------------------------------------------------------------- copies


def dedupe_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event (smallest batch id copy) with the number of copies,
    written out as the deduplicated staged log."""
    log = Tables(spark, folder).row_changes
    dedup = distinct_events(log, copies=True)
    written = write_table(dedup, work_folder(spark, "dedup_log"), partition_by=["source"])
    return written.select(
        "source", "log_seq", "log_pos", "row_idx", "batch_id", "tbl", "op", "copies"
    )


DEDUPE_CHANGE_LOG_SQL = """
SELECT source, log_seq, log_pos, row_idx, min(batch_id) AS batch_id,
       arg_min(tbl, batch_id) AS tbl, arg_min(op, batch_id) AS op, count(*) AS copies
FROM row_changes GROUP BY source, log_seq, log_pos, row_idx
"""


def restaged_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches holding events already staged by an earlier batch of the source."""
    log = Tables(spark, folder).row_changes
    ev = log.select(*EVENT_ID, "batch_id").distinct()
    # First batch of each event by aggregation (partial before the shuffle),
    # so an event stored many times is never one task's whole input.
    first = ev.groupBy(*EVENT_ID).agg(F.min("batch_id").alias("_first"))
    ev = ev.join(first, list(EVENT_ID))
    return (
        ev.where(F.col("batch_id") > F.col("_first"))
        .groupBy("source", "batch_id")
        .agg(F.count(F.lit(1)).alias("restaged"), F.min("_first").alias("first_batch_id"))
        .select("source", "batch_id", "restaged", "first_batch_id")
    )


RESTAGED_BATCHES_SQL = """
WITH ev AS (SELECT DISTINCT source, log_seq, log_pos, row_idx, batch_id FROM row_changes),
f AS (SELECT *, min(batch_id) OVER (PARTITION BY source, log_seq, log_pos, row_idx) AS fb FROM ev)
SELECT source, batch_id, count(*) AS restaged, min(fb) AS first_batch_id
FROM f WHERE batch_id > fb GROUP BY source, batch_id
"""

# ---------------------------------------------------------------- gating


def _event_ids(log: DataFrame, *extra: str) -> DataFrame:
    """Distinct events with columns that are equal across copies."""
    return log.select(*EVENT_ID, *extra).dropDuplicates(list(EVENT_ID))


def consistency_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per (source, table): events passing and dropped by the snapshot gate."""
    t = Tables(spark, folder)
    ev = with_registry(_event_ids(t.row_changes, "tbl"), t.table_catalog)
    passed = gate_condition()
    return ev.groupBy("source", "tbl").agg(
        F.count_if(passed).alias("passed"), F.count_if(~passed).alias("dropped")
    )


CONSISTENCY_GATE_SQL = """
WITH ev AS (SELECT DISTINCT source, log_seq, log_pos, row_idx, tbl FROM row_changes),
g AS (
  SELECT ev.*, (ev.tbl IS NULL OR c.snapshot_seq IS NULL OR c.snapshot_pos IS NULL
        OR ev.log_seq > c.snapshot_seq
        OR (ev.log_seq = c.snapshot_seq AND ev.log_pos >= c.snapshot_pos)) AS ok
  FROM ev LEFT JOIN table_catalog c ON c.source = ev.source AND c.tbl = ev.tbl)
SELECT source, tbl, count(*) FILTER (WHERE ok) AS passed, count(*) FILTER (WHERE NOT ok) AS dropped
FROM g GROUP BY source, tbl
"""


def keyed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Row events of registered keyed tables, with the table's key columns."""
    t = Tables(spark, folder)
    reg = bounded_broadcast(
        t.table_catalog.where(F.size("key_cols") > 0).select("source", "tbl", "key_cols")
    )
    ev = _event_ids(t.row_changes.where(F.col("op").isin(*ROW_OPS)), "tbl", "op")
    return ev.join(reg, ["source", "tbl"]).select(
        "source", "tbl", "log_seq", "log_pos", "row_idx", "op", "key_cols"
    )


KEYED_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT source, log_seq, log_pos, row_idx, tbl, op FROM row_changes
            WHERE op IN ('insert', 'update', 'delete'))
SELECT ev.source, ev.tbl, log_seq, log_pos, row_idx, op, c.key_cols
FROM ev JOIN table_catalog c ON c.source = ev.source AND c.tbl = ev.tbl
WHERE len(c.key_cols) > 0
"""


def skipped_events(spark: SparkSession, folder: str) -> DataFrame:
    """Row events replay skips, per table: keyless or unregistered."""
    t = Tables(spark, folder)
    ev = with_registry(
        _event_ids(t.row_changes.where(F.col("op").isin(*ROW_OPS)), "tbl"), t.table_catalog
    )
    reason = F.when(~F.col("_registered"), F.lit("unregistered")).when(
        F.size("key_cols") == 0, F.lit("keyless")
    )
    return (
        ev.select("source", "tbl", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("source", "tbl", "reason")
        .agg(F.count(F.lit(1)).alias("events"))
    )


SKIPPED_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT source, log_seq, log_pos, row_idx, tbl FROM row_changes
            WHERE op IN ('insert', 'update', 'delete')),
r AS (SELECT ev.source, ev.tbl,
        CASE WHEN c.tbl IS NULL THEN 'unregistered' WHEN len(c.key_cols) = 0 THEN 'keyless' END AS reason
      FROM ev LEFT JOIN table_catalog c ON c.source = ev.source AND c.tbl = ev.tbl)
SELECT source, tbl, reason, count(*) AS events FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""


def purge_table_events(spark: SparkSession, folder: str) -> DataFrame:
    """Drop shop_eu's staged rentals events, rewrite the log, summarise it."""
    return purge_tables(spark, folder, "shop_eu", ["rentals"])


def purge_tables(spark: SparkSession, folder: str, source: str, tables: list[str]) -> DataFrame:
    log = Tables(spark, folder).row_changes
    purge = (F.col("source") == source) & F.col("tbl").isin(*tables)
    kept = log.where(~F.coalesce(purge, F.lit(False)))
    written = write_table(kept, work_folder(spark, "purged_log"), partition_by=["source"])
    return written.groupBy("source", "tbl").agg(F.count(F.lit(1)).alias("stored_rows"))


PURGE_TABLE_EVENTS_SQL = """
SELECT source, tbl, count(*) AS stored_rows FROM row_changes
WHERE NOT (source = 'shop_eu' AND coalesce(tbl = 'rentals', false))
GROUP BY source, tbl
"""


def resume_from_coordinate(spark: SparkSession, folder: str) -> DataFrame:
    """Events from each source's open batch start coordinate onward."""
    t = Tables(spark, folder)
    saved = (
        t.batch_ledger.where(~F.col("processed"))
        .groupBy("source")
        .agg(F.max(F.struct("log_seq", "log_pos")).alias("_c"))
        .select("source", F.col("_c.log_seq").alias("_s"), F.col("_c.log_pos").alias("_p"))
    )
    return (
        t.row_changes.join(bounded_broadcast(saved), "source")
        .where(at_or_after(F.col("log_seq"), F.col("log_pos"), F.col("_s"), F.col("_p")))
        .select("source", "log_seq", "log_pos", "row_idx", "tbl", "op")
        .distinct()
    )


RESUME_FROM_COORDINATE_SQL = """
WITH s AS (SELECT source, arg_max(log_seq, (log_seq, log_pos)) AS s, arg_max(log_pos, (log_seq, log_pos)) AS p
           FROM batch_ledger WHERE NOT processed GROUP BY source),
ev AS (SELECT DISTINCT source, log_seq, log_pos, row_idx, tbl, op FROM row_changes)
SELECT ev.* FROM ev JOIN s ON s.source = ev.source
WHERE ev.log_seq > s.s OR (ev.log_seq = s.s AND ev.log_pos >= s.p)
"""

# ---------------------------------------------------------------- quarantine


def quarantine_rows(log: DataFrame) -> DataFrame:
    """Staged rows whose needed image is missing or not a JSON object."""
    reason = needed_image_problem(F.col("op"), F.col("before"), F.col("after"))
    rows = log.where(F.col("op").isin(*ROW_OPS)).select(
        *EVENT_ID, "batch_id", "op", "before", "after", reason.alias("reason")
    ).where(F.col("reason").isNotNull()).distinct()
    failing = F.when(F.col("reason").isin("missing_before", "bad_before"), F.col("before")).otherwise(
        F.col("after")
    )
    return rows.select(
        *EVENT_ID, "batch_id", "reason", base64_flat(F.encode(failing, "UTF-8")).alias("payload")
    )


def quarantine_events(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside unstorable events in a quarantine table, with discard time,
    and write the others unchanged as the log to go on with."""
    log = Tables(spark, folder).row_changes
    root = work_folder(spark, "quarantine")
    written = write_table(
        quarantine_rows(log).withColumn("discarded_at", F.current_timestamp()), f"{root}/quarantined", mode="append"
    )
    write_table(passed_events(log), f"{root}/passed", partition_by=["source"])
    return written.select("source", "log_seq", "log_pos", "row_idx", "batch_id", "reason", "payload")


QUARANTINE_EVENTS_SQL = """
WITH r AS (SELECT DISTINCT source, log_seq, log_pos, row_idx, batch_id, op, before, after
           FROM row_changes WHERE op IN ('insert', 'update', 'delete')),
v AS (SELECT *,
        CASE WHEN json_valid(before) THEN json_type(before) = 'OBJECT' ELSE false END AS b_ok,
        CASE WHEN json_valid(after) THEN json_type(after) = 'OBJECT' ELSE false END AS a_ok,
        op IN ('update', 'delete') AS need_b, op IN ('update', 'insert') AS need_a FROM r),
q AS (SELECT *, CASE WHEN need_b AND before IS NULL THEN 'missing_before'
                     WHEN need_b AND NOT coalesce(b_ok, false) THEN 'bad_before'
                     WHEN need_a AND after IS NULL THEN 'missing_after'
                     WHEN need_a AND NOT coalesce(a_ok, false) THEN 'bad_after' END AS reason FROM v)
SELECT source, log_seq, log_pos, row_idx, batch_id, reason,
  to_base64(encode(CASE WHEN reason IN ('missing_before', 'bad_before') THEN before ELSE after END)) AS payload
FROM q WHERE reason IS NOT NULL
"""


def passed_events(log: DataFrame) -> DataFrame:
    """The staged rows quarantine lets through, unchanged."""
    problem = needed_image_problem(F.col("op"), F.col("before"), F.col("after"))
    return log.where(~F.coalesce(F.col("op").isin(*ROW_OPS), F.lit(False)) | problem.isNull())


# ---------------------------------------------------------------- ordering


def clock_skew_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose source time runs behind an earlier event of the source."""
    ev = _event_ids(Tables(spark, folder).row_changes, "event_time")
    ev = max_before_position(ev, ["source"], "event_time", "_prior")
    return ev.where(F.col("event_time") < F.col("_prior")).select(
        "source", "log_seq", "log_pos", "row_idx", "event_time",
        (F.col("_prior") - F.col("event_time")).alias("behind_seconds"),
    )


CLOCK_SKEW_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT source, log_seq, log_pos, row_idx, event_time FROM row_changes),
p AS (SELECT a.source, a.log_seq, a.log_pos, a.row_idx, a.event_time,
        (SELECT max(b.event_time) FROM ev b WHERE b.source = a.source
           AND (b.log_seq < a.log_seq OR (b.log_seq = a.log_seq AND b.log_pos < a.log_pos))) AS prior
      FROM ev a)
SELECT source, log_seq, log_pos, row_idx, event_time, prior - event_time AS behind_seconds
FROM p WHERE event_time < prior
"""


def segment_log(spark: SparkSession, folder: str) -> DataFrame:
    """Segment number of every event: DDL events before it within its file.

    Counted within stretches of the file, each offset by the total of those
    before it."""
    ev = _event_ids(Tables(spark, folder).row_changes, "op").withColumn("_seg", segment())
    part = ["source", "log_seq", "_seg"]
    is_ddl = F.coalesce((F.col("op") == "ddl").cast("int"), F.lit(0))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    totals = ev.groupBy(*part).agg(F.sum(is_ddl).alias("_ddl"))
    earlier = F.sum("_ddl").over(before(Window.partitionBy("source", "log_seq").orderBy("_seg")))
    totals = totals.select(*part, F.coalesce(earlier, F.lit(0)).alias("_offset"))
    within = F.sum(is_ddl).over(before(Window.partitionBy(*part).orderBy("log_pos", "row_idx")))
    ev = ev.withColumn("_within", F.coalesce(within, F.lit(0))).join(totals, part)
    return ev.select("source", "log_seq", "log_pos", "row_idx", (F.col("_offset") + F.col("_within")).cast("int").alias("segment"))


SEGMENT_LOG_SQL = """
WITH ev AS (SELECT DISTINCT source, log_seq, log_pos, row_idx, op FROM row_changes)
SELECT source, log_seq, log_pos, row_idx,
  CAST(coalesce(sum(CASE WHEN op = 'ddl' THEN 1 ELSE 0 END) OVER (
    PARTITION BY source, log_seq ORDER BY log_pos, row_idx
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS segment
FROM ev
"""


def log_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """Last coordinate, file and event time of every (source, batch)."""
    log = Tables(spark, folder).row_changes
    top = F.max(F.struct("log_seq", "log_pos", "row_idx", "log_file", "event_time")).alias("_m")
    return log.groupBy("source", "batch_id").agg(top).select(
        "source", "batch_id", "_m.log_file", "_m.log_seq", "_m.log_pos", "_m.row_idx", "_m.event_time"
    )


LOG_HIGH_WATER_SQL = """
WITH m AS (SELECT source, batch_id,
  max({'s': log_seq, 'p': log_pos, 'i': row_idx, 'f': log_file, 't': event_time}) AS c
  FROM row_changes GROUP BY source, batch_id)
SELECT source, batch_id, c.f AS log_file, c.s AS log_seq, c.p AS log_pos, c.i AS row_idx, c.t AS event_time FROM m
"""


def log_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: events, position range and source-time range."""
    ev = _event_ids(Tables(spark, folder).row_changes, "log_file", "event_time")
    return ev.groupBy("source", "log_file").agg(
        F.max("log_seq").alias("log_seq"),
        F.count(F.lit(1)).alias("events"),
        F.min("log_pos").alias("min_pos"),
        F.max("log_pos").alias("max_pos"),
        epoch_to_ntz(F.min("event_time")).alias("first_time"),
        epoch_to_ntz(F.max("event_time")).alias("last_time"),
    )


LOG_FILE_SUMMARY_SQL = """
WITH ev AS (SELECT DISTINCT ON (source, log_seq, log_pos, row_idx) source, log_seq, log_pos, row_idx, log_file, event_time
            FROM row_changes)
SELECT source, log_file, max(log_seq) AS log_seq, count(*) AS events, min(log_pos) AS min_pos,
  max(log_pos) AS max_pos, CAST(to_timestamp(min(event_time)) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_time,
  CAST(to_timestamp(max(event_time)) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_time
FROM ev GROUP BY source, log_file
"""


def change_volume_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events per source, table, operation and hour of source time."""
    ev = _event_ids(Tables(spark, folder).row_changes, "tbl", "op", "event_time")
    hour = F.date_trunc("hour", epoch_to_ntz(F.col("event_time"))).cast("timestamp_ntz")
    return ev.groupBy("source", "tbl", "op", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("events")
    )


CHANGE_VOLUME_HOURLY_SQL = """
WITH ev AS (SELECT DISTINCT ON (source, log_seq, log_pos, row_idx) source, tbl, op, event_time FROM row_changes)
SELECT source, tbl, op,
  date_trunc('hour', CAST(to_timestamp(event_time) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS hour,
  count(*) AS events
FROM ev GROUP BY ALL
"""

# ---------------------------------------------------------------- hot keys


def touched_keys(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per distinct event of a registered keyed table: the key texts it
    touches (before and after key, once if equal), one row each.

    Key texts are taken from the images before copies are removed, so the
    shuffle that removes copies carries short key texts, not whole images.
    """
    reg = bounded_broadcast(
        catalog.where(F.size("key_cols") > 0).select("source", "tbl", "key_cols")
    )
    # Each image is parsed once; key fields are read from the parsed value,
    # by name, for each distinct key-column list of the registry.
    keysets = sorted({tuple(r["key_cols"]) for r in catalog.where(F.size("key_cols") > 0).select("key_cols").distinct().collect()})
    ev = log.where(F.col("op").isin(*ROW_OPS)).select(
        *EVENT_ID, "tbl", "event_time", parse_image("before").alias("_bv"), parse_image("after").alias("_av")
    ).join(reg, ["source", "tbl"])

    def ktext(v: F.Column) -> F.Column:
        out = None
        for ks in keysets:
            parts = [vfield(v, k) for k in ks]
            complete = is_object(v)
            for p in parts:
                complete = complete & p.isNotNull()
            text = F.when(complete, F.concat_ws("|", *parts))
            match = F.col("key_cols") == F.array(*[F.lit(k) for k in ks])
            out = F.when(match, text) if out is None else out.when(match, text)
        return out

    keys = F.array_distinct(F.array_compact(F.array(ktext(F.col("_bv")), ktext(F.col("_av")))))
    ev = _event_ids(ev.select(*EVENT_ID, "tbl", "event_time", keys.alias("_keys")), "tbl", "event_time", "_keys")
    return ev.select("source", "tbl", "event_time", F.explode("_keys").alias("key_text"))


def hot_rows_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten most frequently changed rows of each keyed table per source."""
    t = Tables(spark, folder)
    counts = touched_keys(t.row_changes, t.table_catalog).groupBy(
        "source", "tbl", "key_text"
    ).agg(F.count(F.lit(1)).alias("touches"))
    w = Window.partitionBy("source", "tbl").orderBy(F.desc("touches"), F.asc("key_text"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("source", "tbl", "rank", "key_text", "touches")
    )


HOT_ROWS_TOP_K_SQL = """
WITH ev AS (SELECT DISTINCT ON (source, log_seq, log_pos, row_idx) source, log_seq, log_pos, row_idx, tbl, before, after
            FROM row_changes WHERE op IN ('insert', 'update', 'delete')),
k AS (SELECT ev.*, c.key_cols FROM ev JOIN table_catalog c ON c.source = ev.source AND c.tbl = ev.tbl
      WHERE len(c.key_cols) > 0),
p AS (SELECT *,
        CASE WHEN json_valid(before) THEN json_type(before) = 'OBJECT' ELSE false END AS b_ok,
        CASE WHEN json_valid(after) THEN json_type(after) = 'OBJECT' ELSE false END AS a_ok FROM k),
p2 AS (SELECT *,
        CASE WHEN b_ok THEN list_transform(key_cols, lambda x: json_extract_string(before, '$."' || x || '"')) END AS bp,
        CASE WHEN a_ok THEN list_transform(key_cols, lambda x: json_extract_string(after, '$."' || x || '"')) END AS ap
      FROM p),
t AS (SELECT source, tbl, log_seq, log_pos, row_idx,
        CASE WHEN bp IS NOT NULL AND list_bool_and(list_transform(bp, lambda x: x IS NOT NULL)) THEN array_to_string(bp, '|') END AS kb,
        CASE WHEN ap IS NOT NULL AND list_bool_and(list_transform(ap, lambda x: x IS NOT NULL)) THEN array_to_string(ap, '|') END AS ka FROM p2),
u AS (SELECT source, tbl, kb AS key_text FROM t WHERE kb IS NOT NULL
      UNION ALL SELECT source, tbl, ka FROM t WHERE ka IS NOT NULL AND (kb IS NULL OR ka <> kb)),
c AS (SELECT source, tbl, key_text, count(*) AS touches FROM u GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY source, tbl ORDER BY touches DESC, key_text) AS INTEGER) AS rank FROM c)
SELECT source, tbl, rank, key_text, touches FROM r WHERE rank <= 10
"""


def approx_changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct changed rows per source, table and UTC day (HLL++)."""
    t = Tables(spark, folder)
    keys = touched_keys(t.row_changes, t.table_catalog)
    day = F.to_date(epoch_to_ntz(F.col("event_time")))
    return keys.groupBy("source", "tbl", day.alias("day")).agg(
        F.approx_count_distinct("key_text", rsd=0.01).cast("double").alias("approx_keys")
    )
