"""Runs: stretches of a text whose words repeat with a period.

For every dyadic block size, each block of words is compared with all places
of the window that follows it. The sums of squared differences of word codes
come from one exact convolution, a number-theoretic transform modulo 65537; a
zero sum is a match, and its distance a possible period. A match is then
extended in both directions as far as the true words repeat.

A run whose words agree over ``m`` places with those one period later holds a
whole aligned block of every size up to ``(m + 1) / 2`` among these places, so
none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.text import SPACED, Slice, Words, annotate, mix, whole_windows, window_hashes

PRIME = 65537
DENSE = 128
"""Transforms up to this size are one matrix product, exact in double precision."""
LARGEST_BLOCK = 1 << 12
CELLS = 1 << 15
"""Numbers transformed at a time."""
SHORTEST = 12
_BASE = np.uint64(0xD6E8FEB86659FD93)


def reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime; a multiple of it may come out as the prime itself."""
    whole = x * (1 / PRIME)
    np.floor(whole, out=whole)
    whole *= -PRIME
    whole += x
    return whole


@cache
def powers(size: int, rows: int, columns: int, inverse: bool = False, factor: int = 1) -> np.ndarray:
    """``factor * root ** (i * j)`` for a root of unity of order ``size``."""
    root = pow(3, (PRIME - 1) // size, PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    table = [factor % PRIME]
    for _ in range(size - 1):
        table.append(table[-1] * root % PRIME)
    return np.array(table, float)[np.outer(np.arange(rows), np.arange(columns)) % size]


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row; the inverse comes without its factor."""
    rows, size = x.shape
    if size <= DENSE:
        return reduced(x @ powers(size, size, size, inverse))
    rest = size // DENSE
    outer = reduced(powers(DENSE, DENSE, DENSE, inverse) @ x.reshape(rows, DENSE, rest))
    outer *= powers(size, DENSE, rest, inverse)
    inner = transform(reduced(outer).reshape(-1, rest), inverse)
    return inner.reshape(rows, DENSE, rest).transpose(0, 2, 1).reshape(rows, size)


def products(blocks: np.ndarray, windows: np.ndarray, shifts: int) -> np.ndarray:
    """Minus twice the inner product of each block and each place of its window, modulo the prime."""
    (rows, block), width = blocks.shape, windows.shape[1]
    size = 4 * block
    factor = -2 * pow(size, -1, PRIME)
    if size <= DENSE:
        both = reduced(blocks @ powers(size, block, size, True, factor))
        both *= windows @ powers(size, width, size)
        return reduced(both) @ powers(size, size, shifts, True)
    a, b = np.zeros((rows, size)), np.zeros((rows, size))
    a[:, :block], b[:, :width] = blocks, windows
    both = transform(a, inverse=True)
    both *= transform(b)
    return transform(reduced(both), inverse=True)[:, :shifts] * (factor % PRIME)


def matches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Where in its window each block occurs."""
    (rows, block), width = blocks.shape, windows.shape[1]
    shifts = width - block + 1
    squares = np.zeros((rows, width + 1))
    np.cumsum(windows * windows, axis=1, out=squares[:, 1:])
    sums = products(blocks, windows, shifts)
    sums += squares[:, block:]
    sums -= squares[:, :shifts]
    sums += np.einsum("ij,ij->i", blocks, blocks)[:, None]
    sums = reduced(sums)
    return (sums == 0) | (sums == PRIME)


def repeats(sequences: Sequences, owner: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and distances at which a block of words occurs again in its text.

    ``owner`` and ``lengths`` give for each word its text and the words of that.
    Of blocks in a row that repeat at one distance only the first is listed.
    """
    block, low, high, n = 2, 1, 6, len(owner)
    while 2 * low <= lengths.max(initial=0):
        used = min(block, LARGEST_BLOCK)
        codes = np.zeros(n + high + 4 * used)
        codes[:n] = (sequences.words >> np.uint64(11)) % np.uint64(isqrt((PRIME - 1) // used) + 1)
        starts = np.arange(0, n - used + 1, block)
        starts = starts[lengths[starts] >= 2 * low]
        found, step, some = [np.zeros(0, np.int64)], max(6, 2 * used), max(1, CELLS // (4 * used))
        for near in range(low, high + 1, step):
            width = min(step, high + 1 - near) + used - 1
            blocks, windows = (np.lib.stride_tricks.sliding_window_view(codes, size) for size in (used, width))
            for i in range(0, len(starts), some):
                row, shift = np.nonzero(matches(blocks[starts[i : i + some]], windows[starts[i : i + some] + near]))
                found.append(((near + shift) << 40) + starts[i + row])
        keys = np.sort(np.concatenate(found))
        place, period = keys & ((1 << 40) - 1), keys >> 40
        inside = place + period + used <= n
        keys, place, period = keys[inside], place[inside], period[inside]
        inside = (owner[place] == owner[place + period + used - 1]) & (sequences.hashes(place, place + used) == sequences.hashes(place + period, place + period + used))
        keys = keys[inside]
        if used == block:
            keys = keys[~np.isin(keys - block, keys, assume_unique=True)]
        yield keys & ((1 << 40) - 1), keys >> 40
        block *= 2
        low, high = 2 * block - 1, 4 * block - 2


class Sequences:
    """Compares stretches of words by hash."""

    def __init__(self, hashes: np.ndarray) -> None:
        up = np.full(len(hashes) + 1, _BASE)
        down = np.full(len(hashes) + 1, np.uint64(pow(int(_BASE), -1, 1 << 64)))
        up[0] = down[0] = 1
        self.words, self.down = hashes, np.multiply.accumulate(down)
        self.sums = np.append(np.uint64(0), np.cumsum(hashes * np.multiply.accumulate(up)[:-1]))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def agree(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """For how many words, up to ``most``, the texts from ``a`` and ``b`` agree in a direction."""
        low, high = np.zeros_like(a), most.copy()
        while (low < high).any():
            n = (low + high + 1) // 2
            same = self.hashes(a, a + n) == self.hashes(b, b + n) if step > 0 else self.hashes(a - n, a) == self.hashes(b - n, b)
            low, high = np.where(same, n, low), np.where(same, high, n - 1)
        return low


def may_repeat(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Texts in which some six words in a row occur twice, as they do in every run."""
    size = SHORTEST // 2
    starts = whole_windows(words, size)
    owner = words.owner[starts]
    keys = window_hashes(hashes, size)[starts] + mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    found = np.zeros(len(words.counts), bool)
    found[owner[order[1:]][keys[order[1:]] == keys[order[:-1]]]] = True
    return found


def find(words: Words) -> np.ndarray:
    """Rows of (first word, end, period) of all runs of a slice, by text, start and period."""
    hashes = mix(words.hashes())
    places = np.flatnonzero(may_repeat(words, hashes)[words.owner])
    owner = words.owner[places]
    sequences, found = Sequences(hashes[places]), [np.zeros((0, 3), np.int64)]
    for place, period in repeats(sequences, owner, words.counts[owner]):
        first, end = np.searchsorted(owner, owner[place]), np.searchsorted(owner, owner[place], "right")
        start = place - sequences.agree(place, place + period, place - first, -1)
        stop = place + period + sequences.agree(place, place + period, end - place - period, 1)
        long = stop - start >= np.maximum(SHORTEST, 2 * period)
        found.append(np.stack([places[start], places[stop - 1] + 1, period], 1)[long])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with a blank between them."""
    starts, ends, owner = words.starts[kept], words.ends[kept], words.owner[kept]
    last = np.append(owner[1:] != owner[:-1], True)[: len(owner)]
    sizes = ends - starts + ~last
    bounds = np.append(0, np.cumsum(sizes))
    data = np.append(words.data, np.uint8(0x20))[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)]
    data[bounds[1:][~last] - 1] = 0x20
    texts = bounds[np.searchsorted(owner, np.arange(len(words.counts) + 1))]
    return pa.LargeStringArray.from_buffers(len(words.counts), pa.py_buffer(texts), pa.py_buffer(data)).cast(pa.string())


def describe(part: Slice) -> tuple:
    words = part.words(SPACED)
    runs = find(words)
    again = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(again, runs[:, 0] + runs[:, 2], 1)
    np.add.at(again, runs[:, 1], -1)
    owner = words.owner[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
    start = runs[:, 0] - words.bounds[owner]
    fields = pa.StructArray.from_arrays([pa.array(c) for c in (start, runs[:, 1] - runs[:, 0], runs[:, 2])], ["start", "length", "period"])
    bounds = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), fields), joined(words, np.cumsum(again[:-1]) == 0)


def find_runs(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to each document.

    Words are separated by ASCII white space. A run is a longest stretch with a
    smallest period, at least twelve words and two periods long; ``runs`` lists
    (start, length, period) in words, by start and period. ``collapsed`` is the
    text with one period left of each run and single blanks between its words.
    Null texts and texts without words have no runs and collapse to an empty
    text. Repeated rows stay as they are; columns that ``runs`` or ``collapsed``
    clash with give way.
    """
    return annotate(docs, "runs array<struct<start: long, length: long, period: long>>, collapsed string", describe, keep)
