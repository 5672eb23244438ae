"""Mix sources to target weights when documents may belong to several.

Documents are summed by membership pattern (the set of sources they belong
to). A min-cost flow then routes each pattern's words to the targets of its
sources. Repeating words costs more with every copy, so nothing is repeated
while unused words could do. Finally each pattern's documents are laid out in
a seeded order and taken from its start until the routed words are reached.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import saved

BUCKETS = 1024
"""Parts of a pattern's seeded order, each summed by its own task."""

Pattern = tuple[str | None, ...]


def share_out(sizes: Mapping, weights: Mapping, total: float, most: float) -> dict:
    """Split ``total`` by weight; no share above ``most`` times its size.

    What exceeds a limit is shared anew among the rest.
    """
    shares, open_keys = {}, set(sizes)
    while open_keys:
        left, weight = total - sum(shares.values()), sum(weights[k] for k in open_keys)
        full = {k for k in open_keys if left * weights[k] / weight > most * sizes[k]}
        shares |= {k: float(most * sizes[k]) for k in full} if full else {k: left * weights[k] / weight for k in open_keys}
        open_keys -= full or open_keys
    return shares


def route(patterns: Mapping[Pattern, int], targets: Mapping[str | None, float], copies: int) -> dict[Pattern, dict]:
    """Words of each pattern that go to each source.

    Capacity is opened copy by copy. As only copies cost, filling each level
    by augmenting paths before opening the next gives the cheapest flow.
    """
    flow = {p: dict.fromkeys(p, 0.0) for p in patterns}
    missing = dict(targets)
    members: dict = {}
    for p in patterns:
        for source in p:
            members.setdefault(source, []).append(p)
    for copy in range(1, copies + 1):
        for start in patterns:
            while (spare := copy * patterns[start] - sum(flow[start].values())) > 1e-6:
                path = shortest_path(start, flow, missing, members)
                if not path:
                    break
                moved = min([spare, missing[path[-1][1]], *(flow[q][s] for (_, s), (q, _) in zip(path, path[1:], strict=False))])
                for i, (p, source) in enumerate(path):
                    flow[p][source] += moved
                    if i:
                        flow[p][path[i - 1][1]] -= moved
                missing[path[-1][1]] -= moved
    return flow


def shortest_path(start: Pattern, flow: Mapping, missing: Mapping, members: Mapping) -> list[tuple]:
    """Steps (pattern, source) from a pattern to a source that lacks words.

    A later pattern gives up words for the source before to serve its next.
    """
    came: dict = {source: (start, None) for source in start}
    queue = deque(came)
    while queue:
        source = queue.popleft()
        if missing.get(source, 0) > 1e-6:
            steps = []
            while source in came and (not steps or steps[-1][0] != start):
                pattern, before = came[source]
                steps.append((pattern, source))
                source = before
            return steps[::-1]
        for pattern in members[source]:
            if flow[pattern][source] > 1e-6:
                for other in pattern:
                    if other not in came:
                        came[other] = (pattern, source)
                        queue.append(other)
    return []


def select_documents(docs: DataFrame, flow: Mapping[Pattern, Mapping], sizes: Mapping[Pattern, int], copies: int, seed: int) -> DataFrame:
    """Add ``uses``, the source of each copy taken of a document.

    Copies of a pattern's documents lie end to end; each source takes a
    stretch of that line, and a copy belongs to the stretch its middle is in.
    A source so misses its words by less than one document per pattern.
    """
    spark = docs.sparkSession
    stretches = []
    for pattern, parts in flow.items():
        end, stops = 0.0, []
        for source, words in parts.items():
            end += words
            stops.append((end, source))
        stretches.append((list(pattern), sizes[pattern], stops))
    lines = spark.createDataFrame(stretches, "sources array<string>, line bigint, stops array<struct<stop: double, source: string>>")
    lines = lines.withColumn("pattern", F.to_json("sources")).drop("sources")

    ordered = docs.withColumn("pattern", F.to_json("sources")).withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
    ordered = ordered.withColumn("bucket", F.pmod(F.shiftright("order", 40), F.lit(BUCKETS)))
    before = lambda *keys: Window.partitionBy("pattern", *keys[:-1]).orderBy(*keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    buckets = ordered.groupBy("pattern", "bucket").agg(F.sum("size").alias("words"))
    buckets = buckets.select("pattern", "bucket", F.coalesce(F.sum("words").over(before(["bucket"])), F.lit(0)).alias("bucket_start"))
    within = F.coalesce(F.sum("size").over(before("bucket", ["order", "doc_id", "size"])), F.lit(0))
    placed = ordered.withColumn("within", within).join(buckets, ["pattern", "bucket"]).join(F.broadcast(lines), "pattern")
    middle = F.col("bucket_start") + F.col("within") + F.col("size") / 2
    taker = lambda copy: F.get(F.filter("stops", lambda s: s["stop"] > middle + copy * F.col("line")), F.lit(0))
    taken = F.filter(F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), taker), lambda s: s.isNotNull())
    return placed.select(*docs.columns, F.transform(taken, lambda s: s["source"]).alias("uses"))


def mix(docs: DataFrame, weights: list[float], share: float, copies: int, seed: int = 0) -> DataFrame:
    """Take documents so that the words of each source come near its target.

    ``docs`` has ``doc_id``, ``sources`` (array of names) and ``size``. Sources
    in order of name, null last, weigh ``weights`` in turn and split ``share``
    times all words, none above ``copies`` times its own. New columns: ``uses``
    (one source per copy taken), ``source_size`` and ``target`` of the first
    source. Documents of size 0 or without a source are never taken. The
    driver holds one row per pattern and source, never documents.
    """
    docs = saved(docs.select("doc_id", F.array_sort(F.array_distinct("sources")).alias("sources"), F.coalesce("size", F.lit(0)).alias("size")))
    patterns = docs.where("sources is not null").groupBy("sources").agg(F.sum("size").alias("words")).orderBy(F.to_json("sources"))
    sizes = {tuple(r["sources"]): r["words"] for r in patterns.collect()}
    totals: dict[str | None, int] = {}
    for pattern, words in sizes.items():
        for source in pattern:
            totals[source] = totals.get(source, 0) + words
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    targets = share_out(totals, {s: weights[i % len(weights)] for i, s in enumerate(names)}, share * sum(sizes.values()), copies)
    taken = select_documents(docs, route(sizes, targets, copies), sizes, copies, seed)
    facts = docs.sparkSession.createDataFrame([(s, totals[s], targets[s]) for s in names], "first string, source_size long, target double")
    first = F.get("sources", F.lit(0))
    return taken.join(F.broadcast(facts), first.eqNullSafe(F.col("first"))).drop("first")
