"""Suffix order of short texts, and the longest earlier match of each place."""

from __future__ import annotations

import numpy as np

WORD = 8


def ranked(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the distinct ones, from 1."""
    order = np.argsort(keys)
    ordered = keys[order]
    steps = np.ones(len(keys), np.uint32)
    steps[1:] = ordered[1:] != ordered[:-1]
    ranks = np.empty(len(keys), np.uint32)
    ranks[order] = np.cumsum(steps, dtype=np.uint32)
    return ranks


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in order of the ``length`` bytes that follow, equal ones by place.

    Also returns how many bytes each has in common with the one before it, at
    most ``length`` (itself at least eight). Ranks of prefixes are doubled
    until they cover the length.
    """
    padded = np.append(data, np.zeros(WORD, np.uint8))
    keys = np.zeros(len(data), np.uint64)
    for i in range(WORD):
        keys = keys << np.uint64(8) | padded[i : i + len(data)]
    size, levels = WORD, [ranked(keys)]

    def pair(ranks: np.ndarray, step: int) -> np.ndarray:
        keys = ranks.astype(np.uint64) << np.uint64(32)
        keys[: len(ranks) - step] |= ranks[step:]
        return keys

    while size * 2 <= length:
        levels.append(ranked(pair(levels[-1], size)))
        size *= 2
    last = pair(levels[-1], length - size)[starts]
    order = np.lexsort((starts, last))
    ordered, last = starts[order], last[order]
    a, b, common = ordered[:-1].copy(), ordered[1:].copy(), np.zeros(len(order), np.int64)
    for ranks in reversed(levels):
        same = np.flatnonzero(ranks[np.minimum(a, len(ranks) - 1)] == ranks[np.minimum(b, len(ranks) - 1)])
        a[same] += size
        b[same] += size
        common[same + 1] += size
        size //= 2
    for _ in range(WORD - 1):
        same = np.flatnonzero((common[1:] < length) & (padded[np.minimum(a, len(data))] == padded[np.minimum(b, len(data))]))
        a[same] += 1
        b[same] += 1
        common[same + 1] += 1
    common[1:][last[1:] == last[:-1]] = length
    return ordered, np.minimum(common, length)


def nearest_smaller(places: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item the last one before it with a smaller place (or -1), and the bytes they share.

    ``common`` gives the bytes that each item shares with the one before it.
    """
    near, shared = np.arange(len(places)) - 1, common.copy()
    shared[:1] = 0
    rest = np.arange(1, len(places))
    while len(rest := rest[(near[rest] >= 0) & (places[near[rest]] > places[rest])]):
        step = near[rest]
        shared[rest], near[rest] = np.minimum(shared[rest], shared[step]), near[step]
    shared[near < 0] = 0
    return near, shared


def previous_factors(places: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place in suffix order: its longest match with an earlier place, and which item that is.

    The nearest smaller places on both sides in suffix order are the only candidates.
    """
    before, left = nearest_smaller(places, common)
    after, right = nearest_smaller(places[::-1], np.append(0, common[:0:-1])[: len(places)])
    after, right = len(places) - 1 - after[::-1], right[::-1]
    return np.maximum(left, right), np.where(left >= right, before, after)
