"""Find benchmark passages in documents by winnowed word fingerprints.

A benchmark item is cut into windows of ``SPAN`` consecutive words; an item
with fewer words is one window. Winnowing keeps, of every ``SPAN`` words, the
smallest hash among their runs of ``GRAM`` words. Two texts that share a span
of ``SPAN`` words therefore share a fingerprint, so looking up only the kept
fingerprints of a document misses nothing. Each match is then extended to the
windows around it, which are compared as a whole.

The benchmark is broadcast in blocks of a fixed size, however large it is;
documents stream past each block and are never shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import ALPHANUMERIC, Slice, Words, annotate, covered, whole_windows, window_hashes

SPAN = 10
GRAM = 5
BLOCK_BYTES = 16 << 20
"""Benchmark text broadcast at a time."""


class ItemWindows(NamedTuple):
    """Sorted window hashes; ``items[first[i]:first[i + 1]]`` have window i."""

    hashes: np.ndarray
    first: np.ndarray
    items: np.ndarray
    fingerprints: np.ndarray


def contained(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values are in a sorted table."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def winnow(grams: np.ndarray, windows: np.ndarray, span: int = SPAN, gram: int = GRAM) -> np.ndarray:
    """Positions of the smallest gram of each window, ties included.

    ``windows`` holds the first word of every span that may be shared.
    """
    width = span - gram + 1
    n = len(grams) - width + 1
    if n <= 0 or not len(windows):
        return np.zeros(0, np.int64)
    least = grams[:n].copy()
    for j in range(1, width):
        np.minimum(least, grams[j : j + n], out=least)
    allowed = np.zeros(n, bool)
    allowed[windows] = True
    kept = np.zeros(len(grams), bool)
    for j in range(width):
        kept[j : j + n] |= allowed & (grams[j : j + n] == least)
    return np.flatnonzero(kept)


def index_items(texts: pa.Array) -> dict[int, ItemWindows]:
    """Windows of the items by their length in words."""
    words = Slice(texts).words(ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    tables = {}
    for size in sorted({min(int(n), SPAN) for n in words.counts} - {0}):
        starts = whole_windows(words, size)
        if size < SPAN:
            starts = starts[words.counts[words.owner[starts]] == size]
        all_windows = window_hashes(hashes, size)
        order = np.lexsort((words.owner[starts], all_windows[starts]))
        keys, first = np.unique(all_windows[starts][order], return_index=True)
        grams = window_hashes(hashes, GRAM)
        kept = np.unique(grams[winnow(grams, starts)]) if size == SPAN else keys
        tables[size] = ItemWindows(keys, np.append(first, len(order)), words.owner[starts][order], kept)
    return tables


def shared_windows(words: Words, hashes: np.ndarray, size: int, table: ItemWindows) -> tuple[np.ndarray, np.ndarray]:
    """First words of the document windows found in the benchmark, and their place in the table."""
    starts = whole_windows(words, size)
    if size == SPAN:
        grams = window_hashes(hashes, GRAM)
        kept = winnow(grams, starts)
        anchors = kept[contained(grams[kept], table.fingerprints)]
        around = np.unique(anchors[:, None] - np.arange(SPAN - GRAM + 1))
        starts = around[contained(around, starts)]
    if not len(starts):
        return starts, starts
    found = window_hashes(hashes, size)[starts]
    hit = contained(found, table.hashes)
    return starts[hit], np.searchsorted(table.hashes, found[hit])


def find_in_slice(part: Slice, tables: dict[int, ItemWindows], names: list[str | None]) -> tuple:
    """Per text: its number of words, the runs of hit words, and the items hit."""
    words = part.words(ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    hit = np.zeros(len(hashes), bool)
    items: dict[int, set[int]] = {}
    for size, table in tables.items():
        starts, places = shared_windows(words, hashes, size, table)
        if len(starts):
            hit |= covered(starts, size, len(hashes))
            for text, place in np.unique(np.stack([words.owner[starts], places], 1), axis=0):
                items.setdefault(int(text), set()).update(table.items[table.first[place] : table.first[place + 1]].tolist())
    spans: list[list] = [[] for _ in range(len(part))]
    for text in items:
        low, high = words.bounds[text], words.bounds[text + 1]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[low:high], [False]]).astype(np.int8)))
        spans[text] = [{"first": int(a), "stop": int(b)} for a, b in edges.reshape(-1, 2)]
    found = [sorted({names[i] for i in items.get(t, ()) if names[i] is not None}) for t in range(len(part))]
    return words.counts, spans, found


def find_benchmark(docs: DataFrame, items: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    New columns: ``n_words``; ``hit_spans``, runs of hit words as ``first``
    and ``stop`` word positions; ``hit_items``, ids of the items found, as
    sorted strings. Null and empty texts have no words. Items without text
    match nothing; items without an id mark words but are not listed. Repeated
    documents each get their row, repeated items count once.
    """
    items = items.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    context = docs.sparkSession.sparkContext
    columns = [c for c in keep or docs.columns if c not in ("n_words", "hit_spans", "hit_items")]
    empty = {"hit_spans": "array<struct<first: int, stop: int>>", "hit_items": "array<string>"}
    found = docs.withColumns({name: F.array().cast(kind) for name, kind in empty.items()})
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        names = rows.column("item").to_pylist()
        shared = context.broadcast((index_items(rows.column("text").combine_chunks()) if names else {}, names))
        found = annotate(
            found,
            "n_words long, _spans array<struct<first: int, stop: int>>, _items array<string>",
            lambda part, shared=shared: find_in_slice(part, *shared.value),
            keep=list(dict.fromkeys([*columns, *empty, *(["text"] if block + 1 < blocks else [])])),
        ).withColumns({
            "hit_spans": F.concat("hit_spans", "_spans"),
            "hit_items": F.array_sort(F.array_union("hit_items", "_items")),
        })
    return found.select(*columns, "n_words", *empty)


def hit_words() -> F.Column:
    """Number of distinct words in ``hit_spans``."""
    positions = F.transform("hit_spans", lambda s: F.sequence(s["first"], s["stop"] - 1))
    return F.size(F.array_distinct(F.flatten(positions))).cast("long")
