"""Language identification with language-bitmask n-gram filters.

One Bloom filter per language would need a lookup per language. Here the
filters are bit-sliced: each slot holds a bit mask over languages, so the AND
of an n-gram's slots gives every language that has it. Per text, the hits of
each language are counted, corrected for that filter's false positives, and
the language with the largest share of n-grams wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import Slice, annotate, fold_case, mix, per_text, slices

GRAM = 5
"""Bytes of an n-gram."""
SLOTS = 1 << 19
GRAMS_PER_LANGUAGE = 30_000
SAMPLE_BYTES = 32 << 20
"""Text the filters are learned from, shared evenly by the languages."""
UNDETERMINED = "und"

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class LanguageFilters(NamedTuple):
    names: list[str]
    masks: np.ndarray
    """(languages / 64, slots) bit masks."""
    false_rate: np.ndarray


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams of letters and blanks within each padded text, and where each text's begin."""
    part = Slice(pc.binary_join_element_wise("  ", texts.fill_null(""), "    ", ""))
    data = fold_case(part.data)
    codes = np.where(_LETTERS[data], data, 0x20).astype(np.uint64)
    n = max(len(codes) - GRAM + 1, 0)
    packed = np.zeros(n, np.uint64)
    for j in range(GRAM):
        packed = packed << np.uint64(8) | codes[j : j + n]
    whole = np.ones(n, bool)
    for j in range(1, GRAM):
        whole[part.offsets[1:-1] - j] = False
    return packed[whole], part.offsets - (GRAM - 1) * np.arange(len(part.offsets))


def places(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each n-gram."""
    hashed = mix(packed)
    return (hashed % np.uint64(SLOTS)).astype(np.int64), (hashed >> np.uint64(40)).astype(np.int64) % SLOTS


def draw(labelled: DataFrame) -> tuple[list[str], DataFrame]:
    """All languages, and about ``SAMPLE_BYTES`` of distinct whole texts picked by hash.

    However many copies a text has, one of them is drawn.
    """
    labelled = labelled.select("text", "lang", F.xxhash64("text").alias("key")).where("lang is not null and length(text) > 0")
    texts = labelled.select("lang", "key", F.octet_length("text").alias("size")).distinct()
    sizes = {r["lang"]: r["size"] for r in texts.groupBy("lang").agg(F.sum("size").alias("size")).collect()}
    names = sorted(sizes)
    if not names:
        return names, labelled.select("text", "lang")
    rates = F.create_map(*(F.lit(x) for name in names for x in (name, min(1.0, SAMPLE_BYTES / len(names) / sizes[name]))))
    drawn = F.pmod("key", F.lit(1_000_000)) < F.element_at(rates, F.col("lang")) * 1_000_000
    return names, labelled.where(drawn).select("text", "lang").distinct()


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs in each language, slice by slice."""
    for batch in batches:
        for rows, part in slices(batch, "text"):
            packed, bounds = grams(part.texts)
            langs = rows["lang"].dictionary_encode()
            owner = np.repeat(np.asarray(langs.indices).astype(np.uint64), np.diff(bounds))
            keys, n = np.unique(owner << np.uint64(8 * GRAM) | packed, return_counts=True)
            lang = langs.dictionary.take(pa.array(keys >> np.uint64(8 * GRAM)))
            found = (keys & np.uint64((1 << 8 * GRAM) - 1)).view(np.int64)
            yield pa.RecordBatch.from_arrays([lang, pa.array(found), pa.array(n.astype(np.int64))], names=["lang", "gram", "n"])


def learn(labelled: DataFrame) -> LanguageFilters:
    """Fill the filters from rows of ``text`` and ``lang``.

    At most about ``SAMPLE_BYTES`` of distinct texts are used; each language
    adds its most frequent n-grams. Rows without a text or a language are
    ignored.
    """
    names, drawn = draw(labelled)
    masks = np.zeros((len(names) // 64 + 1, SLOTS), np.uint64)
    false_rate = np.zeros(len(names))
    if not names:
        return LanguageFilters(names, masks, false_rate)
    counts = drawn.mapInArrow(count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", order).where(F.col("place") <= GRAMS_PER_LANGUAGE).select("lang", "gram").toArrow()
    for i, name in enumerate(names):
        bit = np.uint64(1 << i % 64)
        for slot in places(top.filter(pc.equal(top["lang"], name))["gram"].to_numpy().view(np.uint64)):
            masks[i // 64, slot] |= bit
        false_rate[i] = np.mean(masks[i // 64] & bit != 0) ** 2
    return LanguageFilters(names, masks, false_rate)


def has_letter(part: Slice) -> np.ndarray:
    """Which texts have a letter of any script."""
    data = fold_case(part.data)
    found = per_text((data >= 0x61) & (data <= 0x7A), part.offsets) > 0
    for i in np.flatnonzero(~found & (per_text(data >= 0x80, part.offsets) > 0)):
        found[i] = any(map(str.isalpha, part.texts[i].as_py()))
    return found


def predict(part: Slice, filters: LanguageFilters) -> tuple[pa.Array, np.ndarray]:
    if not filters.names:
        return pa.array([UNDETERMINED] * len(part)), np.zeros(len(part))
    packed, bounds = grams(part.texts)
    first, second = places(packed)
    total = np.maximum(np.diff(bounds), 1)
    shares = np.zeros((len(filters.names), len(part)))
    for word, masks in enumerate(filters.masks):
        found = masks[first] & masks[second]
        for i in range(word * 64, min(word * 64 + 64, len(filters.names))):
            hits = per_text(found >> np.uint64(i % 64) & np.uint64(1), bounds)
            shares[i] = (hits / total - filters.false_rate[i]) / (1 - filters.false_rate[i])
    best = shares.argmax(0)
    known = has_letter(part)
    names = pa.array([*filters.names, UNDETERMINED]).take(pa.array(np.where(known, best, len(filters.names))))
    return names, np.where(known, np.clip(shares[best, np.arange(len(part))], 0, 1), 0.0)


def identify(docs: DataFrame, filters: LanguageFilters, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (share of n-grams it explains).

    Texts that are null or have no letter, and all texts if nothing was
    learned, get ``und`` and 0. Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    return annotate(docs, "lang_pred string, lang_score double", lambda part: predict(part, shared.value), keep)
