"""Replay of rows and schema changes of all tables, registered or created in the log.

A registered table enters the statement log as the CREATE TABLE that its
catalog describes, at its snapshot coordinate. From there on it is a table like
those created in the log: the version fold gives the columns in force at every
coordinate, and its last statements decide the window of events that count.

Whether an event's after image fits the columns of its time depends on nothing
else, so it is judged before the replay, and events that fail are set aside.
Keys are carried forward through later type changes, so one row keeps one key.
The replay then sees one table with generic keys. Only the final rows are taken
through the casts, renames, added defaults and drops that came after them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.convert import spark_type
from tidemark.functions.coords import at_or_after, before
from tidemark.functions.dynamic import KIND, is_plain, kind, let, recast, typed
from tidemark.functions.images import bytes_to_unsigned, hex_lower, image_map
from tidemark.operators import ddl_log
from tidemark.operators.events import EVENT_ID, ROW_OPS, bounded_broadcast, needed_image_problem
from tidemark.operators.evolve import table_windows
from tidemark.operators.replay import TableShape, replay
from tidemark.session import cut_lineage
from tidemark.sources.sinks import write_table

TABLE = ["source", "tbl"]


@dataclass
class TypedReplica:
    """``rows``: live rows of all tables, ``fields`` listing (column_name, data_type, value) in column order.
    ``columns``: the final columns of each table. ``rejected_rows`` and ``rejected_events``: what was set
    aside, whole, with its failed checks."""

    rows: DataFrame
    columns: DataFrame
    rejected_rows: DataFrame
    rejected_events: DataFrame


def registered_statements(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """The CREATE TABLE of each registered table with a key, just before its snapshot coordinate."""
    quoted = lambda c: F.concat(F.lit("`"), c, F.lit("`"))
    declared = F.concat_ws(" ", quoted(F.col("column_name")), "column_type", F.when(~F.col("is_nullable"), F.lit("NOT NULL")))
    body = columns.dropDuplicates([*TABLE, "column_name"]).groupBy(*TABLE).agg(F.sort_array(F.collect_list(F.struct("ordinal", declared.alias("text"))))["text"].alias("items"))
    key = F.concat(F.lit("PRIMARY KEY ("), F.array_join(F.transform("key_cols", quoted), ", "), F.lit(")"))
    statement = F.concat(F.lit("CREATE TABLE "), quoted(F.col("tbl")), F.lit(" ("), F.array_join(F.array_append("items", key), ", "), F.lit(")"))
    start = [F.coalesce("snapshot_seq", F.lit(-1)).cast("bigint").alias("log_seq"), (F.coalesce("snapshot_pos", F.lit(0)) - 1).cast("bigint").alias("log_pos")]
    return tables.where(F.size("key_cols") > 0).join(body, TABLE).select("source", *start, statement.alias("statement"), "tbl")


def plans(versions: DataFrame, windows: DataFrame) -> DataFrame:
    """Per table and schema version: the interval it is in force, the columns to check (``checks``),
    and how the final columns (``finals``) and key parts (``keys``) follow from its values."""
    declared = kind(*map(F.col, ["data_type", "dims", "is_unsigned", "enum_labels"]))
    live = windows.where(~F.col("dropped")).select(*TABLE, "generation", "key_cols", "f_seq", "f_pos")
    active = F.isnull("f_seq") | before(F.col("from_seq"), F.col("from_pos"), F.col("f_seq"), F.col("f_pos"))
    found = cut_lineage(versions.join(live, [*TABLE, "generation"]).where(active).withColumn("kind", declared))

    steps = F.sort_array(F.collect_list(F.struct("version", "kind")))
    changed = lambda x, i: (i > 0) & ~x["kind"].eqNullSafe(F.get("all", i - 1)["kind"])
    history = found.groupBy(*TABLE, "cid").agg(steps.alias("all"), F.first("add_default").alias("default"), F.first("key_cols").alias("key_cols"))
    history = history.select(*TABLE, "cid", "default", F.get("all", F.lit(0))["kind"].alias("first_kind"), F.filter("all", changed).alias("steps"),
                             F.array_position(F.transform("key_cols", lambda k: F.concat(F.lit("0:"), k)), F.col("cid")).alias("place"))
    last = found.groupBy(*TABLE).agg(F.max("version").alias("version"))
    final = found.join(last, [*TABLE, "version"]).select(*TABLE, "cid", "ordinal", F.col("column_name").alias("name"), F.col("data_type").alias("shown"), F.col("kind").alias("final_kind"))

    spans = found.select(*TABLE, "version", "from_seq", "from_pos").distinct()
    later = spans.select(*TABLE, (F.col("version") - 1).alias("version"), F.col("from_seq").alias("to_seq"), F.col("from_pos").alias("to_pos"))
    spans = spans.join(later, [*TABLE, "version"], "left")
    own = found.select(*TABLE, "version", "cid", F.col("column_name").alias("own_name"), F.col("kind").alias("own_kind"))
    part = F.struct("ordinal", "name", "shown", "final_kind", "own_name", F.coalesce("own_kind", "first_kind").alias("kind"), "default", "place",
                    F.filter("steps", lambda s: s["version"] > F.col("version"))["kind"].alias("steps"))
    parts = spans.join(history.join(final, [*TABLE, "cid"]), TABLE).join(own, [*TABLE, "version", "cid"], "left")
    ways = parts.groupBy(*TABLE, "version").agg(F.sort_array(F.collect_list(part)).alias("finals"))
    by_place = lambda a, b: a["place"] - b["place"]
    keys = F.array_sort(F.filter("finals", lambda c: c["place"] > 0), lambda a, b: by_place(a, b).cast("int"))
    checks = found.groupBy(*TABLE, "version").agg(F.sort_array(F.collect_list(F.struct("ordinal", "column_name", "kind", "nullable"))).alias("checks"))
    return cut_lineage(spans.join(ways, [*TABLE, "version"]).join(checks, [*TABLE, "version"]).withColumn("keys", keys))


def carried(values: Column, c: Column) -> Column:
    """A column's final value, from the values of an image and how the column changed since."""
    given = F.when(c["own_name"].isNotNull(), F.try_element_at(values, c["own_name"])).otherwise(c["default"])
    start = F.struct(typed(given, c["kind"])["value"].alias("value"), c["kind"].cast(KIND).alias("kind"))
    step = lambda now, kind: F.struct(recast(now["value"], now["kind"], kind).alias("value"), kind.cast(KIND).alias("kind"))
    # Most values are plain and of an unchanged type, and need no conversion.
    converted = F.aggregate(c["steps"], start, step)["value"]
    return let(given, lambda text: F.when((F.size(c["steps"]) == 0) & is_plain(text, c["kind"]), text).otherwise(converted))


def failed_checks(values: Column) -> Column:
    """What is wrong with an image under the columns in force, as (column_name, failed_check)."""

    def check(c: Column) -> Column:
        missing = lambda found: F.when(~c["nullable"] & found["value"].isNull(), F.lit("not_null"))
        failed = let(typed(F.try_element_at(values, c["column_name"]), c["kind"]), lambda found: F.coalesce(found["failed"], missing(found)))
        return F.struct(c["column_name"].alias("column_name"), failed.alias("failed_check"))

    def doubtful(c: Column) -> Column:
        return let(F.try_element_at(values, c["column_name"]), lambda text: ~is_plain(text, c["kind"]) | (~c["nullable"] & text.isNull()))

    return F.filter(F.transform(F.filter("checks", doubtful), check), lambda c: c["failed_check"].isNotNull())


def row_key(values: Column) -> Column:
    """The key of an image as it is in the final table, as a JSON list; null if a part is missing."""
    parts = F.transform("keys", lambda c: carried(values, c))
    return let(parts, lambda p: F.when(~F.exists(p, F.isnull), F.to_json(p)))


def dump_image(dump: DataFrame, bit_columns: set[str]) -> Column:
    """A dump row as the JSON image that the log would hold."""

    def field(name: str, kind: str) -> Column:
        if name in bit_columns:
            return bytes_to_unsigned(F.col(name)).alias(name)
        return hex_lower(F.col(name)).alias(name) if kind == "binary" else F.col(name)

    return F.to_json(F.struct(*[field(n, k) for n, k in dump.dtypes if n != "source"]), {"ignoreNullFields": "false"})


def judged(rows: DataFrame, image: str) -> DataFrame:
    """``rows`` with their image (parsed as ``_after``) under the columns in force: ``failures`` and ``generic``, the row of the one table replayed."""
    rows = rows.withColumn("_after", image_map(image))
    rows = rows.withColumn("failures", F.when(F.col("_after").isNotNull(), failed_checks(F.col("_after"))))
    generic = F.struct("tbl", row_key(F.col("_after")).alias("key"), "version", "since", F.col(image).alias("image"))
    return rows.withColumn("generic", F.when(F.col("_after").isNotNull(), generic))


GENERIC = TableShape(("tbl", "key"), (("tbl", "string"), ("key", "string"), ("version", "int"), ("since", "string"), ("image", "string")))
"""The one table that all tables are replayed as. ``since`` tells which contents of a table a row
belongs to: they begin anew when it is created or truncated."""


@dataclass
class Schemas:
    """What the statements so far say: ``created`` registered tables, ``active`` tables with the window
    of their events, and ``ways`` from each schema version to the last."""

    created: DataFrame
    active: DataFrame
    ways: DataFrame


def read_schemas(statements: DataFrame, tables: DataFrame, columns: DataFrame) -> Schemas:
    """Analyse captured statements together with those that the catalogs stand for."""
    created = cut_lineage(registered_statements(tables, columns))
    found = ddl_log.analyse(ddl_log.ddl_events(statements).unionByName(created.drop("tbl")))
    windows = cut_lineage(table_windows(found, found))
    start = F.coalesce("t_seq", "c_seq").alias("s_seq"), F.coalesce("t_pos", "c_pos").alias("s_pos")
    active = windows.where(~F.col("dropped")).select(*TABLE, *start, "f_seq", "f_pos", "t_seq", "c_seq", "c_pos")
    active = active.withColumn("since", F.concat_ws(".", F.col("s_seq").cast("string"), F.col("s_pos").cast("string")))
    return Schemas(created, cut_lineage(active), plans(ddl_log.versions(found), windows))


def load_dumps(schemas: Schemas, dumps: dict[str, DataFrame], columns: DataFrame) -> DataFrame:
    """Judged dump rows of the registered tables that still hold them."""
    created = schemas.created.select(*TABLE, F.col("log_seq").alias("c_seq"), F.col("log_pos").alias("c_pos"))
    loaded = schemas.active.where(F.isnull("t_seq")).join(created, [*TABLE, "c_seq", "c_pos"]).select(*TABLE, "since")
    first = bounded_broadcast(schemas.ways.where("version = 0").join(loaded, TABLE))
    bits = {r["column_name"] for r in columns.where("data_type = 'bit'").select("column_name").distinct().collect()}
    images = [dump.distinct().select("source", F.lit(name).alias("tbl"), dump_image(dump, bits).alias("image")) for name, dump in sorted(dumps.items())]
    return judged(reduce(DataFrame.unionByName, images).join(first, TABLE), "image").select(*TABLE, "image", "failures", "generic")


def judge_events(log: DataFrame, schemas: Schemas) -> DataFrame:
    """Row events that count for some table, with their failed checks and their images for the replay."""
    now = F.col("log_seq"), F.col("log_pos")
    rows = log.where(F.col("op").isin(*ROW_OPS)).select(*EVENT_ID, "tbl", "op", "before", "after", "batch_id")
    rows = rows.join(bounded_broadcast(schemas.active), TABLE).where(at_or_after(*now, F.col("s_seq"), F.col("s_pos")))
    rows = rows.where(F.isnull("f_seq") | before(*now, F.col("f_seq"), F.col("f_pos")))
    rows = rows.join(bounded_broadcast(schemas.ways), TABLE).where(
        at_or_after(*now, F.col("from_seq"), F.col("from_pos")) & (F.isnull("to_seq") | before(*now, F.col("to_seq"), F.col("to_pos")))
    )
    snapshot = schemas.created.select(*TABLE, F.col("log_seq").alias("p_seq"), F.col("log_pos").alias("p_pos"))
    rows = rows.join(bounded_broadcast(snapshot), TABLE, "left").where(F.isnull("p_seq") | before(F.col("p_seq"), F.col("p_pos"), *now))
    rows = judged(rows, "after").withColumn("_before", image_map("before"))
    old = F.when(F.col("_before").isNotNull(), F.struct("tbl", row_key(F.col("_before")).alias("key")))
    problem = needed_image_problem(F.col("op"), F.col("before"), F.col("after"), F.col("_before").isNotNull(), F.col("_after").isNotNull())
    problem = F.when(problem.isNotNull(), F.array(F.struct(F.lit(None).cast("string").alias("column_name"), problem.alias("failed_check"))))
    failures = F.coalesce(problem, F.when(F.col("op") != "delete", F.col("failures")))
    return rows.select(*EVENT_ID, "tbl", "op", "before", "after", "batch_id", failures.alias("failures"), old.alias("old"), "generic")


def passed() -> Column:
    return F.coalesce(F.size("failures"), F.lit(0)) <= 0


def generic_events(events: DataFrame) -> DataFrame:
    """Judged events that passed, as events of the one generic table."""
    return events.where(passed()).select(*EVENT_ID, "op", F.to_json("old").alias("before"), F.to_json("generic").alias("after"), "batch_id")


def final_rows(live: DataFrame, schemas: Schemas) -> DataFrame:
    """Rows of the generic table as their own tables hold them: ``row_key`` and ``fields``."""
    # Parsed below the join, or Spark would parse the image again for each column.
    known = live.withColumn("_v", image_map("image")).join(bounded_broadcast(schemas.ways.select(*TABLE, "version", "finals")), [*TABLE, "version"])
    fields = F.transform("finals", lambda c: F.struct(c["name"].alias("column_name"), c["shown"].alias("data_type"), carried(F.col("_v"), c).alias("value")))
    return known.select(*TABLE, F.array_join(F.from_json("key", "array<string>"), "|").alias("row_key"), fields.alias("fields"))


def replay_typed(log: DataFrame, tables: DataFrame, columns: DataFrame, dumps: dict[str, DataFrame], folder: str) -> TypedReplica:
    """Replay ``log`` onto the dumps of all registered keyed tables and onto tables it creates.

    ``tables`` and ``columns`` are the catalogs; ``dumps`` maps a table's name
    to its rows of all sources. Results are written under ``folder``.
    """
    schemas = read_schemas(log, tables, columns)
    base = write_table(load_dumps(schemas, dumps, columns), f"{folder}/loaded")
    events = write_table(judge_events(log, schemas), f"{folder}/events")
    live = replay(base.where(passed()).select("source", "generic.*"), generic_events(events), GENERIC).rows
    rows = write_table(final_rows(live, schemas), f"{folder}/rows", partition_by=TABLE)
    return TypedReplica(rows, final_columns(schemas), base.where(~passed()).drop("generic"), events.where(~passed()).drop("old", "generic"))


def final_columns(schemas: Schemas) -> DataFrame:
    """The columns of each table after the last statement."""
    last = schemas.ways.where(F.isnull("to_seq")).select(*TABLE, F.inline("finals"))
    return last.select(*TABLE, "ordinal", F.col("name").alias("column_name"), *[f"final_kind.{c}" for c in ("data_type", "dims", "is_unsigned", "enum_labels")])


def write_typed(replica: TypedReplica, folder: str) -> dict[tuple[str, str], str]:
    """Write one table per replicated table, its columns in their declared types; returns their paths."""
    declared: dict[tuple[str, str], list] = {}
    for c in replica.columns.orderBy(*TABLE, "ordinal").collect():
        declared.setdefault((c["source"], c["tbl"]), []).append((c["column_name"], spark_type(c["data_type"], c["dims"], c["is_unsigned"])))
    paths = {}
    for (source, tbl), columns in declared.items():
        own = replica.rows.where((F.col("source") == source) & (F.col("tbl") == tbl)).select(F.map_from_arrays("fields.column_name", "fields.value").alias("v"))
        value = lambda name, kind: F.unhex(F.try_element_at("v", F.lit(name))) if kind == "binary" else F.try_element_at("v", F.lit(name)).cast(kind)
        paths[source, tbl] = f"{folder}/{source}/{tbl}"
        own.select(*[value(n, k).alias(n) for n, k in columns]).write.parquet(paths[source, tbl])
    return paths
