"""Connected components of any link table, by randomised contraction.

Each round maps every node to whichever of itself and its neighbours hashes
lowest, and replaces links by links between these representatives. A constant
share of nodes goes in every round whatever the shape of the graph, so long
chains and large stars alike end after a few; one task finishes a small rest. Minima are aggregated before
they are shuffled; no node's neighbours are ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import saved


REST = 50_000
"""Links so few that one task settles them."""


def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``head`` of each node of a small graph, link by link."""
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    kind = pa.int64()
    for batch in batches:
        kind = batch["a"].type
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            parent[find(a)] = find(b)
    yield pa.RecordBatch.from_pydict({"a": pa.array(parent, kind), "head": pa.array([find(x) for x in list(parent)], kind)})


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node.

    ``links`` has two columns of one type, in either direction and repeated at
    will. Links with a null end are ignored; a node linked only to itself is
    its own component. Nodes without links do not appear.
    """
    a, b = links.columns
    pairs = F.array(F.struct(F.col(a).alias("a"), F.col(b).alias("b")), F.struct(F.col(b).alias("a"), F.col(a).alias("b")))
    edges = saved(links.dropna().select(F.inline(pairs)).distinct())
    labels, turn = None, 0
    while labels is None or not edges.isEmpty():
        rank = lambda c, turn=turn: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("order"), F.col(c).alias("head"))
        few = edges.limit(REST + 1).count() <= REST
        nearest = edges.groupBy("a").agg(F.min(rank("b")).alias("near"))
        kind = edges.schema["a"].dataType.simpleString()
        head = edges.coalesce(1).mapInArrow(settle, f"a {kind}, head {kind}") if few else nearest.select("a", F.least("near", rank("a"))["head"].alias("head"))
        head = saved(head)
        labels = head.withColumnsRenamed({"a": "node"}) if labels is None else saved(
            labels.join(head, labels["head"] == head["a"], "left").select("node", F.coalesce(head["head"], labels["head"]).alias("head"))
        )
        if few:
            break
        left = edges.join(head, "a").select("b", F.col("head").alias("x"))
        moved = left.join(head.withColumnRenamed("a", "b"), "b").select(F.col("x").alias("a"), F.col("head").alias("b"))
        edges = saved(moved.where("a != b").distinct())
        turn += 1
    least = labels.groupBy("head").agg(F.min("node").alias("component"))
    return labels.join(least, "head").select("node", "component")
