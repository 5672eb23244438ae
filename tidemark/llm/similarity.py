"""Documents whose sets of word shingles overlap by 80% or more, at any scale.

Two such sets share a token among the first fifth of each, whatever order the
tokens are put in. One global order finds candidates: documents meet at shared
prefix tokens, with tokens that many documents have ordered last, so that a
common passage brings nobody together. Candidates must then agree on much of
their first tokens under two further orders. Only documents that pass every
order are compared as whole sets.

Equal sets are one node from the start. A token's holders are not paired with
each other: they join the cluster of one of them, and within a cluster
documents are compared with a block of its members at a time. In a cluster
larger than a block, only documents that did not end up with the majority are
compared with everyone, which leaves no possible link untested between
different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.decontamination import contained
from tidemark.llm.storage import saved
from tidemark.llm.text import SPACED, Slice, annotate, mix, whole_windows, window_hashes

SHINGLE = 5
PERCENT = 80
BLOCK = 128
"""Documents of a cluster that others are compared with at a time."""
PART = 2048
"""Documents of a large cluster compared by one task."""
MAX_COMMON = 100_000
"""Tokens ordered last, at most. They only steer the search."""
FILTER_BITS = 1 << 23
HEAD = 64
"""First tokens compared under the further orders."""
HEAD_PERCENT = 40
"""Share of them that must agree. A similar pair shares 80% on average and
fewer than this by chance once in 10**10 pairs; sets of up to ``HEAD`` tokens
are compared whole, so none of theirs is missed."""
ORDERS = (np.uint64(0x1B873593A5A5), np.uint64(0x7F4A7C15F39C), np.uint64(0x2545F4914F6C))
TOKEN_BITS = np.uint64(48)
TOKEN = np.uint64((1 << 48) - 1)
HEAD_BITS = np.uint32(31)
"""First tokens are cut to so many bits. Equal ones stay equal, so no candidate is lost."""


def shingle_sets(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle hashes of each text in rising order, and where each text's begin."""
    words = part.words(SPACED, lower=True)
    hashes = words.hashes()
    starts = whole_windows(words, SHINGLE)
    owners, found = [words.owner[starts]], [window_hashes(hashes, SHINGLE)[starts]]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(words.counts == size)
        if len(short):
            owners.append(short)
            found.append(window_hashes(hashes, size)[words.bounds[short]])
    keys = np.sort(np.concatenate(owners).astype(np.uint64) << TOKEN_BITS | np.concatenate(found) >> np.uint64(16))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return keys & TOKEN, np.searchsorted(keys, np.arange(len(part) + 1).astype(np.uint64) << TOKEN_BITS)


def set_ids(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets."""
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(mix(tokens + np.uint64(1)), out=sums[1:])
    return mix(np.diff(sums[bounds]) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def prefix_length(n: np.ndarray | int) -> np.ndarray | int:
    """Tokens of a set of ``n`` of which a similar set has at least one."""
    return n - (PERCENT * n + 99) // 100 + 1


def lists(values: np.ndarray, bounds: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    offsets = pa.array(bounds.astype(np.int32), mask=None if missing is None else np.append(missing, False))
    return pa.ListArray.from_arrays(offsets, pa.array(values.view(f"i{values.itemsize}")))


def describe(part: Slice) -> tuple:
    """Size and number of each set, and the tokens that several sets of the slice have, with a holder."""
    tokens, bounds = shingle_sets(part)
    ids, sizes = set_ids(tokens, bounds), np.diff(bounds)
    values, first, counts = np.unique(tokens, return_index=True, return_counts=True)
    holders = np.repeat(ids, sizes)[first]
    common = [{"token": int(t), "holder": int(h)} for t, h in zip(values[counts > 1], holders[counts > 1], strict=True)]
    return sizes, pa.array(ids, mask=sizes == 0), [common if i == 0 else [] for i in range(len(part))]


def prefixes(part: Slice, common: np.ndarray, holders: np.ndarray) -> tuple:
    """Prefix tokens of each set under the first order; for common ones, their holder instead."""
    tokens, bounds = shingle_sets(part)
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(part)), sizes)
    frequent = contained(tokens, common)
    rank = mix(tokens ^ ORDERS[0]) >> np.uint64(17) | frequent.astype(np.uint64) << np.uint64(47)
    order = np.argsort(owner.astype(np.uint64) << TOKEN_BITS | rank)
    kept = order[np.arange(len(tokens)) - bounds[owner] < prefix_length(sizes)[owner]]
    rare, held = kept[~frequent[kept]], kept[frequent[kept]]
    pairs = np.unique(np.stack([owner[held], np.searchsorted(common, tokens[held])]), axis=1)
    ends = lambda owners: np.searchsorted(owners, np.arange(len(part) + 1))
    ids = set_ids(tokens, bounds)
    return pa.array(ids, mask=sizes == 0), lists(tokens[rare], ends(owner[rare])), lists(holders[pairs[1]], ends(pairs[0]))


class Postings:
    """Which sets of a block have a token."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self.n, self.tokens = len(sets), tokens[order]
        self.owner = np.repeat(np.arange(self.n), [len(s) for s in sets])[order]

    def shared(self, tokens: np.ndarray) -> np.ndarray:
        """How many of the tokens each set has."""
        low, high = np.searchsorted(self.tokens, tokens), np.searchsorted(self.tokens, tokens, "right")
        counts = high - low
        places = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        return np.bincount(self.owner[places], minlength=self.n)


class Heads:
    """Documents that agree on their first tokens under every further order."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.orders = []
        for tag in range(1, len(ORDERS)):
            own = [s[s >> HEAD_BITS == tag - 1] for s in sets]
            self.orders.append((tag, np.array([len(s) for s in own]), Postings(own)))

    def similar(self, tokens: np.ndarray) -> np.ndarray:
        passed = True
        for tag, sizes, postings in self.orders:
            own = tokens[tokens >> HEAD_BITS == tag - 1]
            passed &= 100 * postings.shared(own) >= HEAD_PERCENT * np.maximum(sizes, len(own))
        return np.flatnonzero(passed)


class Sets:
    """Documents whose whole sets are similar."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes, self.postings = np.array([len(s) for s in sets]), Postings(sets)

    def similar(self, tokens: np.ndarray) -> np.ndarray:
        both = self.postings.shared(tokens)
        return np.flatnonzero(100 * both >= PERCENT * (self.sizes + len(tokens) - both))


class Block:
    """Members of a cluster that further members are compared with."""

    def __init__(self, ids: list[int], members: Heads | Sets) -> None:
        self.ids, self.members, self.group = ids, members, np.arange(len(ids))

    def links(self, node: int, tokens: np.ndarray) -> list[tuple[int, int]]:
        """Links of one document that connect anything not yet connected here."""
        similar = self.members.similar(tokens)
        groups, first = np.unique(self.group[similar], return_index=True)
        self.group[np.isin(self.group, groups[1:])] = groups[0] if len(groups) else 0
        return [(self.ids[i], node) for i in similar[first] if self.ids[i] != node]


def compare(rows: DataFrame, kind: type[Heads] | type[Sets]) -> DataFrame:
    """Links within each ``(cluster, part)``, between its base rows and all its rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block, ids, sets = None, None, [], []

        def close() -> list[tuple[int, int]]:
            nonlocal block
            block = Block(ids, kind(sets))
            return [link for node, tokens in zip(ids, sets, strict=True) for link in block.links(node, tokens)] if len(ids) > 1 else []

        for batch in batches:
            links, column = [], batch["tokens"]
            values, bounds = np.asarray(column.flatten()), np.append(0, np.cumsum(np.asarray(column.value_lengths())))
            values = values.view(f"u{values.itemsize}")
            keys = zip(*(batch[c].to_pylist() for c in ("cluster", "part", "other", "node")), strict=True)
            for i, (cluster, part, other, node) in enumerate(keys):
                if key != (cluster, part):
                    links += close() if ids and not block else []
                    key, block, ids, sets = (cluster, part), None, [], []
                tokens = values[bounds[i] : bounds[i + 1]]
                if other:
                    links += close() if ids and not block else []
                    links += block.links(node, tokens) if block else []
                else:
                    ids.append(node)
                    sets.append(tokens.copy())
            yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
        if ids and not block:
            links = close()
            yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    keys = ["cluster", "part"]
    return rows.select(*keys, "other", "node", "tokens").repartition(*keys).sortWithinPartitions(*keys, "other", "node").mapInArrow(run, "a long, b long")


def find_clusters(texts: DataFrame, described: DataFrame) -> DataFrame:
    """``cluster`` and ``node``: sets that share a prefix token with the cluster's own set.

    A rare token's cluster is its first holder. Common tokens bring their
    holder along, so their rows are dealt out evenly.
    """
    seen = described.select(F.inline("common")).groupBy("token").agg(F.count("*").alias("n"), F.min("holder").alias("holder"))
    top = seen.where("n > 2").orderBy(F.desc("n"), "token").limit(MAX_COMMON).toArrow().sort_by("token")
    common = texts.sparkSession.sparkContext.broadcast(tuple(top[c].to_numpy().view(np.uint64) for c in ("token", "holder")))
    index = annotate(texts, "node long, tokens array<long>, holders array<long>", lambda part: prefixes(part, *common.value), keep=[])
    nobody = F.lit(None).cast("long")
    places = F.concat(
        F.transform("tokens", lambda t: F.struct(t.alias("place"), nobody.alias("holder"))),
        F.transform("holders", lambda h: F.struct(F.xxhash64("node", h).alias("place"), h.alias("holder"))),
    )
    rows = index.select("node", F.inline(places))
    first = F.min("node").over(Window.partitionBy("place"))
    return rows.select(F.coalesce("holder", first).alias("cluster"), "node").where("cluster != node").distinct()


def mark_nodes(nodes: DataFrame) -> np.ndarray:
    """A bit map of ``FILTER_BITS`` that has every node, and by chance some others."""
    bit = F.pmod("node", F.lit(FILTER_BITS))
    words = nodes.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, int(pmod(node, {FILTER_BITS}) % 64))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    marks = np.zeros(FILTER_BITS // 64, np.int64)
    marks[found["word"].to_numpy()] = found["bits"].to_numpy()
    return marks.view(np.uint64)


def marked_sets(part: Slice, marks: np.ndarray, heads: bool) -> tuple:
    """Nodes, and the tokens of those marked: all, or the first under each further order."""
    tokens, bounds = shingle_sets(part)
    ids, sizes = set_ids(tokens, bounds), np.diff(bounds)
    bit = ids % FILTER_BITS
    wanted = (marks[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1) > 0) & (sizes > 0)
    found = [tokens[bounds[i] : bounds[i + 1]] if wanted[i] else tokens[:0] for i in range(len(part))]
    if heads:
        found = [np.concatenate([first_tokens(s, tag) for tag in range(1, len(ORDERS))]) for s in found]
    return ids, lists(np.concatenate(found), np.cumsum([0, *map(len, found)]), ~wanted)


def first_tokens(tokens: np.ndarray, tag: int) -> np.ndarray:
    """The first ``HEAD`` tokens under an order, cut short and marked with its number."""
    if len(tokens) > HEAD:
        tokens = tokens[np.argpartition(mix(tokens ^ ORDERS[tag]), HEAD)[:HEAD]]
    return tokens.astype(np.uint32) & np.uint32((1 << 31) - 1) | np.uint32(tag - 1) << HEAD_BITS


def spread(rows: DataFrame, is_base: F.Column, blocks: F.Column, parts: F.Column) -> DataFrame:
    """Deal a cluster out: each base row meets every other row in one ``part``.

    Base rows go to one of ``blocks`` and all its ``parts``, other rows to one
    of ``parts`` of every block.
    """
    chosen = lambda n: F.pmod(F.xxhash64("node", F.lit(7)), n)
    count_to = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    base = F.transform(count_to(parts), lambda p: F.struct((chosen(blocks) * parts + p).alias("part"), F.lit(False).alias("other")))
    rest = F.transform(count_to(blocks), lambda b: F.struct((b * parts + chosen(parts)).alias("part"), F.lit(True).alias("other")))
    return rows.select("cluster", "node", F.inline(F.when(is_base, F.concat(base, rest)).otherwise(rest)))


def find_links(texts: DataFrame, members: DataFrame, kind: type[Heads] | type[Sets]) -> DataFrame:
    """Links that connect all similar sets within clusters, as pairs of nodes."""
    marks = texts.sparkSession.sparkContext.broadcast(mark_nodes(members))
    width = "int" if kind is Heads else "long"
    found = annotate(texts, f"node long, tokens array<{width}>", lambda part: marked_sets(part, marks.value, kind is Heads), keep=[])
    sets = saved(found.where("tokens is not null").groupBy("node").agg(F.first("tokens").alias("tokens")))
    members = members.join(members.groupBy("cluster").agg(F.count("*").alias("size")), "cluster").where("size > 1")
    up = lambda n, most: F.ceil(F.col(n) / most).cast("long")

    is_base = F.pmod(F.xxhash64("node"), up("size", BLOCK)) == 0
    links = saved(compare(spread(members, is_base, F.lit(1).cast("long"), up("size", PART)).join(sets, "node"), kind))
    large = members.where(F.col("size") > BLOCK)
    if large.isEmpty():
        return links
    groups = components(links)
    placed = large.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    largest = placed.groupBy("cluster", "component").agg(F.count("*").alias("n")).groupBy("cluster").agg(
        F.max_by("component", F.struct("n", "component")).alias("majority"), (F.sum("n") - F.max("n")).alias("outside")
    )
    placed = placed.join(largest.where("outside > 0"), "cluster")
    rest = spread(placed, F.col("component") != F.col("majority"), up("outside", BLOCK), up("size", PART))
    return links.union(compare(rest.join(sets, "node"), kind))


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    A document's set is its distinct runs of five words, or all its words if
    fewer. ``component_id`` is the smallest ``doc_id`` reachable over links.
    Null texts and texts without words are linked with nothing; repeated rows
    are linked with each other. Hashes of 48 and 64 bits stand for shingles and
    sets, so a wrong comparison is possible once in about 10**9 pairs.
    """
    texts = docs.select("doc_id", "text")
    described = saved(annotate(texts, "n_shingles long, node long, common array<struct<token: long, holder: long>>", describe, keep=["doc_id"]))
    clusters = saved(find_clusters(texts, described))
    clusters = clusters.union(clusters.select("cluster", F.col("cluster").alias("node")).distinct())
    likely = saved(components(find_links(texts, clusters, Heads)).withColumnRenamed("component", "cluster"))
    groups = components(find_links(texts, likely, Sets)).withColumnRenamed("component", "group")
    placed = described.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
    placed = placed.withColumn("group", F.coalesce("group", "node"))
    first = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return placed.join(first, "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
