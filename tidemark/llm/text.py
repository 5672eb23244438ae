"""Vectorised work on whole texts inside Arrow batches.

A batch of texts is one byte buffer plus offsets. Words, their 64-bit hashes
and hashes of word windows come from array operations over that buffer, so no
Python object is made per word. Hashes are stable across tasks and runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES, SLICE_ROWS = 1 << 18, 1 << 16
"""Most text and rows handled at a time; a longer text forms a slice of its own."""

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_set(*spans: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in spans:
        table[low : high + 1] = True
    return table


SPACED = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
"""Word bytes when words are runs between ASCII white space."""
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
"""Word bytes when words are runs of ASCII letters, digits and non-ASCII characters."""


def fold_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 0x41) & (data <= 0x5A), data | 0x20, data)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * _ODD
    return values ^ (values >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up, self.down = _powers(_BASE, size), _powers(_INVERSE, size)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


class Words:
    """Where the words of a slice start and end, and whose they are."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> None:
        word = inside[data]
        before, after = np.zeros(len(word), bool), np.zeros(len(word), bool)
        before[1:], after[:-1] = word[:-1], word[1:]
        edges = offsets[1:-1]
        before[edges[edges < len(word)]] = False
        after[edges[edges > 0] - 1] = False
        self.data = data
        self.starts = np.flatnonzero(word & ~before)
        self.ends = np.flatnonzero(word & ~after) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span."""
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def byte_window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` bytes."""
    n = max(len(data) - size + 1, 0)
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:-1], out=sums[1:])
    found = sums[size : size + n] - sums[:n]
    found *= down[:n]
    return mix(found)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, whoever owns them."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for j in range(1, size):
        total *= _ODD
        total += hashes[j : j + n]
    return mix(total)


def whole_windows(words: Words, size: int) -> np.ndarray:
    """First words of the windows of ``size`` that stay within one text."""
    n = len(words.owner) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    return np.flatnonzero(words.owner[:n] == words.owner[size - 1 :])


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` starting at ``starts``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.subtract.at(steps, starts + size, 1)
    return np.cumsum(steps[:-1]) > 0


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[bounds])


class Slice:
    """Some texts of a batch; null texts count as empty."""

    def __init__(self, texts: pa.Array) -> None:
        self.null = np.asarray(texts.is_null())
        self.texts = texts.fill_null("") if self.null.any() else texts
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, offsets, data = self.texts.buffers()
        n = len(texts)
        raw = np.frombuffer(offsets, kind, n + 1, self.texts.offset * kind().itemsize).astype(np.int64)
        self.data = np.frombuffer(data, np.uint8)[raw[0] : raw[-1]] if data else np.zeros(0, np.uint8)
        self.offsets = raw - raw[0]

    def __len__(self) -> int:
        return len(self.null)

    def words(self, inside: np.ndarray, lower: bool = False) -> Words:
        return Words(fold_case(self.data) if lower else self.data, self.offsets, inside)


def slices(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, Slice]]:
    """Cut a batch into runs of about ``SLICE_BYTES`` of text."""
    column = batch.column(batch.schema.get_field_index(text))
    sizes = np.cumsum(np.asarray(pc.binary_length(column).fill_null(0), dtype=np.int64))
    start = 0
    while start < len(sizes):
        done = sizes[start - 1] if start else 0
        stop = min(max(start + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right"))), start + SLICE_ROWS)
        yield batch.slice(start, stop - start), Slice(column.slice(start, stop - start))
        start = stop


def annotate(
    docs: DataFrame,
    fields: str,
    compute: Callable[[Slice], Sequence],
    keep: Sequence[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Add columns computed from whole texts, one output row per input row.

    ``fields`` names the new columns as DDL; ``compute`` returns their values
    for a slice. ``keep`` lists the columns to carry along (default: all). A
    carried column with the name of a new one gives way to it. Nothing is
    shuffled.
    """
    new = StructType.fromDDL(fields)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    schema = StructType([docs.schema[c] for c in kept] + new.fields)
    arrow = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, part in slices(batch, text):
                values = [v if isinstance(v, pa.Array) else pa.array(v, f.type) for v, f in zip(compute(part), arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([*(rows.column(rows.schema.get_field_index(c)) for c in kept), *values], names=[*kept, *new.names])

    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)
