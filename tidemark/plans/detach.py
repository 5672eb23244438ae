"""Cut one source over: finish its replay, check the result, then end its replication.

The steps are kept in a journal. Each writes its tables first and enters them
in the journal last, so a run that stops anywhere is taken up by the next one,
and nothing of the source is removed before its final tables were checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.images import image_map
from tidemark.operators.as_of import ABSENT
from tidemark.plans.replication import replay_table
from tidemark.plans.shapes import SHAPES
from tidemark.plans.temporal import snapshot_images
from tidemark.sources.sinks import add_pointer, new_version_id, read_pointer, work_folder
from tidemark.sources.tables import Tables

CHECKS = "kind string, tbl string, name string, value bigint"
REGISTRY = ("repl_sources", "table_catalog", "column_catalog", "fk_catalog", "batch_ledger")


class Journal:
    """Finished steps of a cut-over and the folders of their tables."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self.paths: dict[str, str] = (read_pointer(spark, root) or {"done": {}})["done"]

    def step(self, name: str, table) -> DataFrame:
        """The table of a step, made by ``table()`` unless an earlier run finished it."""
        if name not in self.paths:
            path = f"{self.root}/{name}/{new_version_id()}"
            table().write.parquet(path)
            self.paths[name] = path
            add_pointer(self.spark, self.root, {"done": self.paths})
        return self.spark.read.parquet(self.paths[name])


def final_rows(t: Tables, tbl: str, source: str) -> DataFrame:
    """``row`` of each row of a source's table at the end of its log: a map from column to text."""
    if tbl not in SHAPES:
        own = getattr(t, tbl).where(F.col("source") == source).drop("source").distinct()
        texts = [F.hex(c) if kind == "binary" else F.col(c).cast("string") for c, kind in own.dtypes]
        return own.select(F.map_from_arrays(F.array(*map(F.lit, own.columns)), F.array(*texts)).alias("row"))
    part = ["source", *SHAPES[tbl].kcols()]
    result = replay_table(t.spark, t.folder, tbl, log=t.row_changes.where(F.col("source") == source))
    last = result.extra["winners"]
    kept = snapshot_images(t, tbl).where(F.col("source") == source).join(last, part, "left_anti").select("image")
    return kept.unionByName(last.where(~F.col("role").isin(*ABSENT)).select("image")).select(image_map("image").alias("row"))


def sequences(t: Tables, source: str, final: dict[str, DataFrame]) -> list[DataFrame]:
    """The largest value of each auto-increment column, where the target's sequences continue."""
    columns = t.column_catalog.where((F.col("source") == source) & F.col("is_auto_increment")).select("tbl", "column_name").distinct()
    value = lambda name: F.max(F.try_element_at("row", F.lit(name)).try_cast("bigint")).alias("value")
    return [final[r["tbl"]].agg(value(r["column_name"])).select(F.lit("sequence").alias("kind"), F.lit(r["tbl"]).alias("tbl"), F.lit(r["column_name"]).alias("name"), "value")
            for r in columns.collect() if r["tbl"] in final]


def orphans(t: Tables, source: str, final: dict[str, DataFrame]) -> list[DataFrame]:
    """How many rows of each foreign key's child point at no parent."""
    out = []
    for r in t.fk_catalog.where(F.col("source") == source).dropDuplicates(["fk_name"]).collect():
        if r["child_tbl"] not in final or r["parent_tbl"] not in final:
            continue
        names = [f"k{i}" for i in range(len(r["child_cols"]))]
        side = lambda tbl, columns, names=names: final[tbl].select(*[F.try_element_at("row", F.lit(c)).alias(n) for c, n in zip(columns, names, strict=True)]).dropna()
        # Children are counted per key first, so that a busy parent is one row of the join.
        children = side(r["child_tbl"], r["child_cols"]).groupBy(*names).agg(F.count("*").alias("n"))
        lost = children.join(side(r["parent_tbl"], r["parent_cols"]).distinct(), names, "left_anti")
        total = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("value")
        out.append(lost.agg(total).select(F.lit("foreign_key").alias("kind"), F.lit(r["child_tbl"]).alias("tbl"), F.lit(r["fk_name"]).alias("name"), "value"))
    return out


def detach(t: Tables, source: str, root: str) -> DataFrame:
    """Detach ``source`` with a journal under ``root``; returns its checks.

    Call it again with the same ``root`` to go on after a stop. The tables that
    remain for the other sources are written beside the journal.
    """
    journal = Journal(t.spark, root)
    registered = sorted({r["tbl"] for r in t.table_catalog.where(F.col("source") == source).select("tbl").collect()})
    final = {tbl: journal.step(f"final_{tbl}", lambda tbl=tbl: final_rows(t, tbl, source)) for tbl in registered}

    def checks() -> DataFrame:
        out = t.spark.createDataFrame([], CHECKS)
        for found in (*sequences(t, source, final), *orphans(t, source, final)):
            out = out.unionByName(found)
        return out.coalesce(1)

    checked = journal.step("checks", checks)
    for name in (*REGISTRY, "row_changes"):
        journal.step(f"remaining_{name}", lambda name=name: getattr(t, name).where(F.col("source") != source))
    return checked


def detach_replica(spark: SparkSession, folder: str, source: str = "shop_eu") -> DataFrame:
    """Where sequences continue and how many rows break foreign keys, as ``source`` leaves replication."""
    return detach(Tables(spark, folder), source, work_folder(spark, "detach"))
