"""Phrases whose words occur together far more often than apart.

Word sequences of two to four words are counted exactly in counting quotient
filters (``counting``): every task packs word numbers into pairs, counts them
and sends one sorted filter per range of keys; filters of a range are merged.
A sequence is only counted where all shorter ones within it may be frequent,
which fixed-size bit maps tell.

A word's number is a hash of its language and letters. Words that share one are
found when the vocabulary is put together; the corpus is then counted again
with other numbers. No dictionary is sent to any task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.bitmaps import bitmap, marked
from tidemark.llm.counting import Counts, merge, pack, permute, restore, unpack
from tidemark.llm.storage import saved
from tidemark.llm.text import Slice, Words, mix, slices, span_hashes

LONGEST = 4
WORD_BITS, PAIR_BITS = 1 << 24, 1 << 25
PENDING = 1 << 21
"""Entries a task gathers before it merges them, and before it sends them."""
RANGE_WORDS = 1 << 22
"""Words of the corpus per range of keys."""
RANGE_BITS = 11
"""Ranges of keys, as a power of two, at least. Keeps single filters small."""

_STOPS = np.zeros(256, bool)
_STOPS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_INSIDE = ~_STOPS
_INSIDE[[0x20, 0x09]] = False


def numbered(rows: pa.RecordBatch, part: Slice, seed: int) -> tuple[Words, np.ndarray]:
    """The words of a slice and the number of each."""
    words = part.words(_INSIDE, lower=True)
    hashes = span_hashes(words.data ^ np.uint8(seed), words.starts, words.ends)
    return words, mix(hashes ^ np.asarray(rows["tongue"]).view(np.uint64)[words.owner])


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The text in each span."""
    bounds = np.append(0, np.cumsum(ends - starts))
    places = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[places]))


def vocabulary(docs: DataFrame, seed: int) -> DataFrame:
    """``id``, ``tongue``, ``word`` and ``n`` of every word; ``clash`` where several share an id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0

        def close() -> pa.RecordBatch:
            nonlocal found, size
            ids, tongues, n = (np.concatenate([f[i] for f in found]) for i in range(3))
            values, first, inverse = np.unique(ids, return_index=True, return_inverse=True)
            words = pa.concat_arrays([f[3] for f in found]).take(pa.array(first)).cast(pa.string())
            found, size = [], 0
            return pa.RecordBatch.from_arrays(
                [pa.array(values.view(np.int64)), pa.array(tongues[first]), words, pa.array(np.bincount(inverse, n).astype(np.int64))],
                names=["id", "tongue", "word", "n"],
            )

        for batch in batches:
            for rows, part in slices(batch, "text"):
                words, ids = numbered(rows, part, seed)
                values, first, n = np.unique(ids, return_index=True, return_counts=True)
                tongues = np.asarray(rows["tongue"])[words.owner[first]]
                found.append((values, tongues, n, strings(words.data, words.starts[first], words.ends[first])))
                size += len(values)
                if size > PENDING // 4:
                    yield close()
        if found:
            yield close()

    every = docs.mapInArrow(run, "id long, tongue long, word string, n long")
    unlike = (F.min("word") != F.max("word")) | (F.min("tongue") != F.max("tongue"))
    return every.groupBy("id").agg(F.min("tongue").alias("tongue"), F.min("word").alias("word"), F.sum("n").alias("n"), unlike.alias("clash"))


def count_pairs(docs: DataFrame, pairs: Callable, ranges: int, least: int) -> DataFrame:
    """Pairs that occur ``least`` times: ``size``, ``key``, ``first``, ``second``, ``n``.

    ``pairs`` lists (size, first, second) for a slice. Keys are split into two
    to the power of ``ranges`` ranges. ``clash`` marks keys of several pairs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: dict[int, list[Counts]] = {}
        totals: dict[int, int] = {}

        def close(size: int) -> pa.RecordBatch:
            counts = merge(pending.pop(size))
            totals[size] = 0
            tops = (counts.keys >> np.uint64(64 - ranges)).astype(np.int64)
            starts = np.flatnonzero(np.append(True, tops[1:] != tops[:-1])) if len(tops) else []
            filters = [pack(Counts(*(a[i:j] for a in counts)), ranges) for i, j in zip(starts, [*starts[1:], len(tops)])]
            return pa.RecordBatch.from_pydict(
                {"size": pa.array([size] * len(starts), pa.int32()), "top": pa.array(tops[starts], pa.int64()), "filter": pa.array(filters, pa.binary())}
            )

        for batch in batches:
            for rows, part in slices(batch, "text"):
                for size, first, second in pairs(rows, part):
                    pending.setdefault(size, []).append(Counts(permute(first, second), second, np.ones(len(first), np.int64)))
                    totals[size] = totals.get(size, 0) + len(first)
                    if totals[size] > PENDING:
                        pending[size] = [merge(pending[size])]
                        totals[size] = len(pending[size][0].keys)
                        if totals[size] > PENDING // 2:
                            yield close(size)
        for size in list(pending):
            yield close(size)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, found, waiting = None, [], 0

        def close() -> pa.RecordBatch:
            keys, second, n = merge(found)
            same = np.append(False, keys[1:] == keys[:-1]) if len(keys) else np.zeros(0, bool)
            same[:-1] |= same[1:]
            kept = n >= least
            keys, second, n, same = keys[kept], second[kept], n[kept], same[kept]
            columns = [np.full(len(keys), at[0], np.int32), keys.view(np.int64), restore(keys, second).view(np.int64), second.view(np.int64), n, same]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["size", "key", "first", "second", "n", "clash"])

        for batch in batches:
            for size, top, data in zip(batch["size"].to_pylist(), batch["top"].to_pylist(), batch["filter"], strict=True):
                if at != (size, top) and found:
                    yield close()
                    found, waiting = [], 0
                at = size, top
                found.append(unpack(data.as_buffer(), ranges, top))
                waiting += len(found[-1].keys)
                if waiting > PENDING:
                    found, waiting = [merge(found)], 0
        if found:
            yield close()

    filters = docs.mapInArrow(count, "size int, top long, filter binary").repartition("size", "top").sortWithinPartitions("size", "top")
    return filters.mapInArrow(combine, "size int, key long, first long, second long, n long, clash boolean")


def frequent(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """All words (``id``, ``tongue``, ``word``, ``n``), and the frequent phrases as lists of word ids (``ids``, ``n``)."""
    context = docs.sparkSession.sparkContext
    for seed in range(256):
        words = saved(vocabulary(docs, seed))
        common = words.where(F.col("n") >= least)
        if not common.where("clash").isEmpty():
            continue
        total = words.agg(F.sum("n")).first()[0] or 0
        ranges = max(RANGE_BITS, (total // RANGE_WORDS).bit_length())
        known = context.broadcast(bitmap(common.select("id"), WORD_BITS))

        def neighbours(rows: pa.RecordBatch, part: Slice, seed=seed, known=known) -> tuple[np.ndarray, np.ndarray]:
            """Word ids, and which words are followed by another of their piece, both perhaps frequent."""
            words, ids = numbered(rows, part, seed)
            pieces = np.cumsum(_STOPS[part.data])[words.starts] + words.owner
            likely = marked(known.value, ids)
            return ids, likely[:-1] & likely[1:] & (pieces[:-1] == pieces[1:])

        def twos(rows: pa.RecordBatch, part: Slice) -> Iterator[tuple]:
            ids, linked = neighbours(rows, part)
            yield 2, ids[:-1][linked], ids[1:][linked]

        pairs = saved(count_pairs(docs, twos, ranges, least))
        if not pairs.where("clash").isEmpty():
            continue
        together = context.broadcast(bitmap(pairs.select("key"), PAIR_BITS))

        def longer(rows: pa.RecordBatch, part: Slice, together=together) -> Iterator[tuple]:
            ids, linked = neighbours(rows, part)
            keys = permute(ids[:-1], ids[1:])
            linked[linked] = marked(together.value, keys[linked])
            three = linked[:-1] & linked[1:]
            yield 3, keys[:-1][three], ids[2:][three]
            four = three[:-1] & three[1:]
            yield 4, keys[:-2][four], keys[2:][four]

        rest = saved(count_pairs(docs, longer, ranges, least))
        start = pairs.select(F.col("key").alias("first"), F.array("first", "second").alias("head"))
        end = start.withColumnsRenamed({"first": "second", "head": "tail"})
        threes = rest.where("size = 3").join(start, "first").select(F.concat("head", F.array("second")).alias("ids"), "n")
        fours = rest.where("size = 4").join(start, "first").join(end, "second").select(F.concat("head", "tail").alias("ids"), "n")
        return words, saved(pairs.select(F.array("first", "second").alias("ids"), "n").union(threes).union(fours))
    raise RuntimeError("words keep sharing numbers")


def part_of(ids: Column | str, start: int | Column, size: int | Column) -> Column:
    return F.slice(ids, F.lit(start) if isinstance(start, int) else start, F.lit(size) if isinstance(size, int) else size)


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, absorbed: int = 80) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Words are lower-cased (A-Z) and separated by blanks and tabs; a phrase does
    not cross ``.,;:!?`` or a line end. ``a`` counts a phrase of two to four
    words that occurs at least ``least`` times, ``l`` and ``r`` its two parts
    at the cut with the smallest score ``2000000 * a / (l + r)``, and ``n`` all
    words of the language. A phrase gives way to a longer one around it that
    occurs ``absorbed`` percent as often. Null texts have no words; repeated
    rows count each; a null language is ``und``.
    """
    lang = F.coalesce("lang", F.lit("und"))
    docs = docs.select("text", F.xxhash64(lang).alias("tongue"), lang.alias("lang"))
    words, phrases = frequent(docs.select("text", "tongue"), least)

    counts = words.where(F.col("n") >= least).select(F.array("id").alias("ids"), "n", "tongue").unionByName(phrases, allowMissingColumns=True)
    size = F.size("ids")
    cuts = phrases.select("ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": part_of("ids", 1, F.col("k")), "right": part_of("ids", F.col("k") + 1, size - F.col("k"))})
    cuts = cuts.join(counts.select(F.col("ids").alias("left"), F.col("n").alias("l"), "tongue"), "left")
    cuts = cuts.join(counts.select(F.col("ids").alias("right"), F.col("n").alias("r")), "right")
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)").alias("score")
    scored = cuts.groupBy("ids", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"), F.max("tongue").alias("tongue"))

    inner = [part_of("ids", i, n) for n in range(2, LONGEST) for i in range(1, LONGEST + 2 - n)]
    within = F.filter(F.array(*inner), lambda p: (F.size(p) >= 2) & (F.size(p) < size))
    around = phrases.where(size > 2).select(F.col("n").alias("around"), F.explode(within).alias("ids")).groupBy("ids").agg(F.max("around").alias("around"))
    wide = lambda c: F.col(c).cast("decimal(20, 0)")
    kept = scored.join(around, "ids", "left").where(F.isnull("around") | (wide("around") * 100 < wide("a") * absorbed))

    order = [F.desc("cut.score"), F.desc("a")]
    best = kept.withColumn("place", F.rank().over(Window.partitionBy("tongue").orderBy(*order))).where(F.col("place") <= top)
    spelled = best.select("*", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id")
    spelled = spelled.groupBy("ids", "a", "cut", "tongue").agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase"))
    totals = words.groupBy("tongue").agg(F.sum("n").alias("n"))
    spelled = spelled.join(totals, "tongue").join(docs.select("tongue", "lang").distinct(), "tongue")
    ranked = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("tongue").orderBy(*order, "phrase")).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
