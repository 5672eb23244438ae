"""Remove every byte string of a given length that also occurs elsewhere.

A string of ``length`` bytes belongs to the smallest of its hashed pieces, its
anchor. Strings in a row with one anchor form a segment, so equal strings
always meet at equal anchors, wherever they stand. Segments that occur twice as
a whole need no more than a count. Where different segments share an anchor,
one of each is put in suffix order, and the longest-previous-factor array gives
each place its earlier match. Anchors with too many different segments for one
task have their strings counted one by one instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.storage import saved
from tidemark.llm.suffixes import previous_factors, suffix_order
from tidemark.llm.text import Slice, byte_window_hashes, slices, span_hashes

LENGTH = 400
BLOCK = 1 << 19
"""Bytes put in suffix order at a time, unless one anchor has more."""
MOST = 4096
"""Different segments of an anchor that one task takes."""
COMMON = 1000
"""Rows in this many have a key of their own handled apart, at most as many keys."""


def explode_texts(docs: DataFrame, fields: str, compute: Callable[[pa.RecordBatch, Slice], tuple], keep: list[str]) -> DataFrame:
    """Any number of rows per text: ``compute`` returns the text each belongs to and the new columns."""
    new = StructType.fromDDL(fields)
    arrow = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, part in slices(batch, "text"):
                owner, *values = compute(rows, part)
                kept = [rows[c].take(pa.array(owner)) for c in keep]
                values = [v if isinstance(v, pa.Array) else pa.array(v, f.type) for v, f in zip(values, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([*kept, *values], names=[*keep, *new.names])

    return docs.mapInArrow(run, StructType([docs.schema[c] for c in keep] + new.fields))


def segments(part: Slice, length: int) -> tuple[np.ndarray, ...]:
    """Text, anchor, content hash, first string and number of strings of each segment."""
    piece = max(length // 3, 1)
    width, strings = length - piece + 1, len(part.data) - length + 1
    if strings <= 0:
        return (np.zeros(0, np.int64),) * 5
    hashes = byte_window_hashes(part.data, piece)
    least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:strings], least[width - size : width - size + strings])
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(part)), np.diff(part.offsets))[:strings]
    anchors[np.arange(length, length + strings) > part.offsets[owner + 1]] = -1
    starts = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])))
    ends = np.append(starts[1:], strings)
    whole = anchors[starts] >= 0
    starts, ends = starts[whole], ends[whole]
    owner = owner[starts]
    content = span_hashes(part.data, starts, ends + length - 1)
    return owner, hashes[anchors[starts]].view(np.int64), content.view(np.int64), starts - part.offsets[owner], ends - starts


def joined(rows: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with the facts of their key; ``facts`` has one row per key and ``n``, its rows.

    Keys with a large share of all rows are joined where the rows are, so that
    none of them ends up in one task. There are at most ``COMMON`` of those.
    """
    total = facts.agg(F.sum("n")).first()[0] or 0
    large = F.col("n") > total / COMMON
    found = rows.join(facts.where(~large), keys)
    common = facts.where(large)
    return found if common.isEmpty() else found.unionByName(rows.join(F.broadcast(common), keys))


def segment_bytes(rows: pa.RecordBatch, part: Slice, length: int) -> tuple:
    """The text of each segment listed in ``open``."""
    listed = rows["open"]
    fields = listed.flatten()
    anchor, start, strings = (np.asarray(fields.field(i)) for i in range(3))
    owner = np.repeat(np.arange(len(part)), np.asarray(listed.value_lengths()))
    starts, sizes = start + part.offsets[owner], strings + length - 1
    bounds = np.append(0, np.cumsum(sizes))
    data = part.data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)]
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(owner), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
    return owner, anchor, start, texts.cast(pa.binary())


def flagged(places: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of flagged places: the segment, the first string in it and how many there are.

    ``places`` are flags over all strings of segments laid end to end, ``strings`` their numbers.
    """
    bounds = np.append(0, np.cumsum(strings))
    edges = np.zeros(len(places) + 1, bool)
    edges[1:-1] = places[1:] != places[:-1]
    edges[bounds] = True
    cuts = np.flatnonzero(edges)
    starts, ends = cuts[:-1], cuts[1:]
    on = places[starts]
    owner = np.searchsorted(bounds, starts[on], "right") - 1
    return owner, starts[on] - bounds[owner], ends[on] - starts[on]


def repeated_in(texts: list[bytes], length: int, keep_first: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings of the texts that occur elsewhere in them, as ``flagged`` lists them."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    strings = sizes - length + 1
    firsts = np.repeat(np.cumsum(sizes) - sizes, strings)
    starts = firsts + np.arange(len(firsts)) - np.repeat(np.cumsum(strings) - strings, strings)
    order, common = suffix_order(data, starts, length)
    factors, source = previous_factors(order, common)
    later = factors >= length
    found = later.copy()
    if not keep_first:
        found[source[later]] = True
    places = np.zeros(len(data), bool)
    places[order] = found
    return flagged(places[starts], strings)


def compare(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``row``, ``start`` and ``strings`` of repeated strings among segments with the same anchor."""
    schema = StructType([texts.schema["row"], *StructType.fromDDL("start long, strings long").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, last = [], 0, None

        def close() -> pa.RecordBatch:
            rows = pa.concat_arrays([w[0] for w in waiting])
            starts = np.concatenate([w[1] for w in waiting])
            owner, first, strings = repeated_in([t for w in waiting for t in w[2]], length, keep_first)
            return pa.RecordBatch.from_arrays([rows.take(pa.array(owner)), pa.array(starts[owner] + first), pa.array(strings)], names=["row", "start", "strings"])

        for batch in batches:
            anchors, starts = np.asarray(batch["anchor"]), np.asarray(batch["start"])
            sizes = np.asarray(pc.binary_length(batch["data"])).astype(np.int64)
            cuts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
            for i, j in zip(cuts, [*cuts[1:], len(anchors)]):
                if size > BLOCK and anchors[i] != last:
                    yield close()
                    waiting, size = [], 0
                waiting.append((batch["row"][i:j], starts[i:j], batch["data"][i:j].to_pylist()))
                size, last = size + sizes[i:j].sum(), anchors[i]
        if waiting:
            yield close()

    order = ["anchor", "row", "start"]
    single = texts.repartition("anchor").groupBy(*order).agg(F.first("data").alias("data"))
    return single.sortWithinPartitions(*order).mapInArrow(run, schema)


def count_strings(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same as ``compare`` for any number of segments, string by string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                hashes = byte_window_hashes(np.frombuffer(batch["data"][i].as_buffer(), np.uint8), length)
                owner = pa.array(np.full(len(hashes), i))
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].take(owner), pa.array(np.arange(len(hashes)) + batch["start"][i].as_py()), pa.array(hashes.view(np.int64))], names=["row", "start", "string"]
                )

    schema = StructType([texts.schema["row"], *StructType.fromDDL("start long, string long").fields])
    strings = saved(texts.groupBy("row", "start").agg(F.first("data").alias("data")).mapInArrow(run, schema))
    facts = saved(strings.groupBy("string").agg(F.count("*").alias("n"), F.min(F.struct("row", "start")).alias("first")).where("n > 1"))
    found = joined(strings, facts, ["string"])
    if keep_first:
        found = found.where(F.struct("row", "start") != F.col("first"))
    return found.select("row", "start", F.lit(1).cast("long").alias("strings"))


def remove(rows: pa.RecordBatch, part: Slice, length: int) -> tuple:
    """Stretches removed from each text, and what is left of it."""
    listed = rows["found"]
    sizes = np.asarray(listed.value_lengths().fill_null(0))
    fields = listed.flatten()
    owner = np.repeat(np.arange(len(part)), sizes)
    starts = np.asarray(fields.field(0)) + part.offsets[owner]
    steps = np.zeros(len(part.data) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + np.asarray(fields.field(1)) + length - 1, -1)
    gone = np.cumsum(steps[:-1]) > 0
    owner, start, size = flagged(gone, np.diff(part.offsets)) if len(gone) else (np.zeros(0, np.int64),) * 3
    spans = pa.StructArray.from_arrays([pa.array(start), pa.array(start + size)], ["start", "end"])
    bounds = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
    left = np.append(0, np.cumsum(~gone))[part.offsets]
    kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(left), pa.py_buffer(part.data[~gone])])
    return np.arange(len(part)), pa.ListArray.from_arrays(pa.array(bounds), spans), kept.cast(pa.binary())


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """Add ``removed`` (stretches of bytes) and ``kept`` (the bytes left) to ``doc_id`` of each document.

    Every byte within a string of ``length`` bytes that also starts anywhere
    else is removed, in the same document or another. With ``keep_first`` the
    first copy stays, by ``doc_id`` and place. Strings are judged on the texts
    as given and do not cross documents; a cut may split a character. Null
    texts count as empty. Repeated rows are copies of each other, and with
    ``keep_first`` both stay.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text")).alias("row")
    texts = docs.select(row, "text")
    found = saved(explode_texts(texts, "anchor long, content long, start long, strings long", lambda rows, part: segments(part, length), ["row"]))
    keys = ["anchor", "content"]
    counted = found.groupBy(*keys).agg(F.count("*").alias("n"), F.min(F.struct("row", "start")).alias("first"))
    counted = saved(counted)
    shared = counted.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("all")).where("all > 1")
    facts = saved(counted.join(shared.drop("all"), "anchor"))
    met = saved(joined(found, facts, keys).withColumn("leads", F.struct("row", "start") == F.col("first")).drop("first", "content"))

    sure = met.where((F.col("n") > 1) & ~F.col("leads") if keep_first else F.col("n") > 1).select("row", "start", "strings")
    unsure = met.where((F.col("kinds") > 1) & F.col("leads"))
    listed = unsure.dropDuplicates(["row", "start"]).groupBy("row").agg(F.collect_list(F.struct("anchor", "start", "strings")).alias("open"))
    parts = explode_texts(texts.join(listed, "row"), "anchor long, start long, data binary", lambda rows, part: segment_bytes(rows, part, length), ["row"])
    many = counted.groupBy("anchor").agg(F.count("*").alias("kinds")).where(F.col("kinds") > MOST).select("anchor")
    parts = saved(parts)
    compared = compare(parts.join(many, "anchor", "left_anti"), length, keep_first)
    if not many.isEmpty():
        compared = compared.unionByName(count_strings(parts.join(many, "anchor", "left_semi"), length, keep_first))

    spans = sure.unionByName(compared).distinct().groupBy("row").agg(F.collect_list(F.struct("start", "strings")).alias("found"))
    return explode_texts(
        texts.join(spans, "row", "left"), "removed array<struct<start: long, end: long>>, kept binary", lambda rows, part: remove(rows, part, length), ["row"]
    ).select("row.doc_id", "removed", "kept")
