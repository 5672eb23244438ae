"""Counting quotient filters: exact, compact, mergeable counts of number pairs.

A pair of 64-bit numbers is permuted invertibly, so that its first half is
spread evenly. The leading bits of that half, the quotient, are stored as runs
in a bit vector and everything else, the remainder, in full: nothing is lost,
and the pair can be restored. Filters are kept in order of their keys, so
those of many tasks merge like sorted lists.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tidemark.llm.text import mix

_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_MIX_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_ESCAPE = 255
"""Counts from here on take eight more bytes."""


def permute(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The key of each pair; with ``second`` it determines ``first``."""
    return mix(first + second * _STEP)


def restore(keys: np.ndarray, second: np.ndarray) -> np.ndarray:
    """``first`` of each pair."""
    values = keys ^ (keys >> np.uint64(29)) ^ (keys >> np.uint64(58))
    values = values * _MIX_INVERSE
    return (values ^ (values >> np.uint64(31)) ^ (values >> np.uint64(62))) - second * _STEP


class Counts(NamedTuple):
    """Distinct pairs in order of (key, second), and how often each occurs."""

    keys: np.ndarray
    second: np.ndarray
    n: np.ndarray


def merge(parts: list[Counts]) -> Counts:
    """Add up counts of equal pairs; the inputs may be in any order."""
    keys, second, n = (np.concatenate(arrays) for arrays in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, second, n = keys[order], second[order], n[order]
    same = keys[1:] == keys[:-1]
    if (same & (second[1:] != second[:-1])).any():
        order = np.lexsort((second, keys))
        keys, second, n = keys[order], second[order], n[order]
        same &= second[1:] == second[:-1]
    first = np.flatnonzero(np.append(True, ~same))[: len(keys)]
    return Counts(keys[first], second[first], np.add.reduceat(n, first) if len(first) else n)


def pack(counts: Counts, shared: int) -> bytes:
    """A filter of pairs whose keys agree in their first ``shared`` bits."""
    size = len(counts.keys)
    quotient_bits = size.bit_length()
    rest = 64 - shared - quotient_bits
    low = np.uint64((1 << rest) - 1)
    quotients = (counts.keys << np.uint64(shared) >> np.uint64(shared + rest)).astype(np.int64)
    runs = np.zeros(size + (1 << quotient_bits), bool)
    runs[quotients + np.arange(size)] = True
    remainders = (counts.keys & low).view(np.uint8).reshape(size, 8)[:, : (rest + 7) // 8]
    small, large = np.minimum(counts.n, _ESCAPE).astype(np.uint8), counts.n[counts.n >= _ESCAPE]
    fields = np.array([size], np.int64), np.packbits(runs), remainders, counts.second, small, large
    return b"".join(f.tobytes() for f in fields)


def unpack(data: bytes, shared: int, prefix: int) -> Counts:
    """The counts of a filter whose keys begin with ``prefix``."""
    size = int(np.frombuffer(data, np.int64, 1)[0])
    quotient_bits = size.bit_length()
    rest = 64 - shared - quotient_bits
    at = 8

    def take(kind: type, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, n, at)
        at += found.nbytes
        return found

    runs = np.unpackbits(take(np.uint8, (size + (1 << quotient_bits) + 7) // 8))
    quotients = (np.flatnonzero(runs) - np.arange(size)).astype(np.uint64)
    width = (rest + 7) // 8
    low = np.zeros((size, 8), np.uint8)
    low[:, :width] = take(np.uint8, size * width).reshape(size, width)
    keys = quotients << np.uint64(rest) | low.view(np.uint64)[:, 0]
    if shared:
        keys |= np.uint64(prefix << (64 - shared))
    second, n = take(np.uint64, size), take(np.uint8, size).astype(np.int64)
    large = np.flatnonzero(n == _ESCAPE)
    n[large] = take(np.int64, len(large))
    return Counts(keys, second, n)
