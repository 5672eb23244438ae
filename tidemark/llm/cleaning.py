"""Line-first cleaning: drop bad lines, then documents that lose too much.

Rules look at one line at a time (punctuation, navigation, boilerplate and
repetition). A document is kept when its base statistics are sound and most of
its words stand on lines that stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.text import SPACED, Slice, annotate, covered, fold_case, per_text, span_hashes, whole_windows, window_hashes

BOILERPLATE = (
    "accept cookies", "cookie policy", "privacy policy", "terms of use", "terms of service", "all rights reserved",
    "click here", "enable javascript", "sign up for", "subscribe to our", "share on facebook", "skip to content",
)
"""Phrases of page furniture, in lower case."""

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED = 0.2
MAX_LOST = 0.5
"""Share of its words that a kept document may lose with its lines."""

SHORT_LINE = 5
LONG_LINE = 40
"""Words from which a line with a boilerplate phrase is taken for prose."""


def repeated(owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once for their owner, and which are not its first."""
    order = np.lexsort((keys, owner))
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    often[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return often, later


def count_between(positions: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.searchsorted(positions, ends) - np.searchsorted(positions, starts)


def phrase_positions(data: np.ndarray) -> np.ndarray:
    text, found = fold_case(data).tobytes(), []
    for phrase in BOILERPLATE:
        wanted, at = phrase.encode(), -1
        while (at := text.find(wanted, at + 1)) >= 0:
            found.append(at)
    return np.sort(np.array(found, np.int64))


def clean_slice(part: Slice) -> tuple:
    data, offsets = part.data, part.offsets
    words = part.words(SPACED)
    marks = lambda chars: np.isin(data, np.frombuffer(chars, np.uint8))
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([offsets[1:], breaks]))
    owner = np.repeat(np.arange(len(part)), count_between(breaks, offsets[:-1], offsets[1:]) + 1)

    n = count_between(words.starts, starts, ends)
    filled = np.flatnonzero(n)
    later = np.zeros(len(starts), bool)
    later[filled] = repeated(owner[filled], span_hashes(data, starts, ends)[filled])[1]

    last = np.zeros(len(starts), np.uint8)
    last[filled] = data[words.ends[np.searchsorted(words.starts, ends[filled]) - 1] - 1]
    unfinished = np.isin(last, np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789,;:-|>/", np.uint8))
    lone = words.starts[(words.ends - words.starts == 1) & marks(b"|>/")[words.starts]]
    furniture = count_between(phrase_positions(data), starts, ends) > 0
    failed = (n > 0) & (
        later
        | unfinished & (n < SHORT_LINE)
        | (count_between(np.flatnonzero(marks(b"!?")), starts, ends) > n)
        | (5 * count_between(lone, starts, ends) > n)
        | furniture & (n < LONG_LINE)
    )

    windows = whole_windows(words, REPEAT_WINDOW)
    often, _ = repeated(words.owner[windows], window_hashes(words.hashes(), REPEAT_WINDOW)[windows])
    n_repeat = per_text(covered(windows[often], REPEAT_WINDOW, len(words.starts)), words.bounds)
    base_failed = (words.counts < MIN_WORDS) | (n_repeat > MAX_REPEATED * words.counts)
    lost = np.bincount(owner, n * failed, len(part))

    stays = np.repeat(~failed, np.append(starts[1:], len(data)) - starts)
    text = pa.StringArray.from_buffers(
        len(part), pa.py_buffer(np.append(0, np.cumsum(stays))[offsets].astype(np.int32)), pa.py_buffer(data[stays].tobytes())
    )
    return (
        pc.if_else(pa.array(part.null), pa.scalar(None, pa.string()), text),
        words.counts,
        per_text(SPACED[data] & (data & 0xC0 != 0x80), offsets),
        per_text(marks(SYMBOLS), offsets),
        np.bincount(owner[later], minlength=len(part)),
        n_repeat,
        lost.astype(np.int64),
        base_failed,
        ~base_failed & (lost <= MAX_LOST * words.counts),
    )


def clean_lines(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Remove failing lines from ``text`` and say which documents to keep.

    A line fails when it repeats an earlier one, is a short fragment without an
    end mark, shouts, is mostly separators, or holds page furniture. New
    columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` (of the text as it came), ``n_lost_words``,
    ``base_failed`` and ``kept``. Null and empty texts have no words and are
    not kept; ``text`` stays null. Repeated rows are judged one by one.
    """
    return annotate(
        docs,
        "text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "n_lost_words long, base_failed boolean, kept boolean",
        clean_slice,
        keep,
    )
