"""Exact token counts at every prefix of a text.

A byte-level tokenizer works on one chunk of a text at a time: a run of
non-blank characters with the blank before it, or the white space between
runs. The count of a prefix is the count of the prefix one chunk shorter plus
that chunk's own, so one pass fills a table of running counts. Truncation and
budget questions are then lookups; nothing is encoded again. Counts of chunks
seen before are remembered, so frequent words cost the tokenizer nothing.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame

from tidemark.llm.text import Slice, annotate

BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(rf" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]")
TRAILING = re.compile(rf"[{BLANK}]*\Z")
MARKS = ".,!?:;"
"""Marks that tokenizers split from the word before."""
BYTE_LETTERS = dict(zip([*range(33), *range(127, 161), 173], map(chr, range(256, 324)), strict=True))
"""Letters that byte-level vocabularies write for bytes that do not print; others stand for themselves."""
REMEMBERED = 1_000_000
"""Chunks whose tokens a task remembers; later ones are encoded each time they occur."""


def byte_letters(word: str) -> str:
    """A Latin word, maybe after a blank, as byte-level vocabularies write it."""
    if word.isascii():
        return word.replace(" ", BYTE_LETTERS[0x20])
    return word.encode().decode("latin-1").translate(BYTE_LETTERS)


@lru_cache(maxsize=4)
def load(path: str) -> Any:
    """The tokenizer of a file; one thread, since Spark runs a task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class ChunkMemory(dict):
    """What the tokenizer makes of each chunk, as told by ``digest(ids)``.

    Digests of adjoining parts must add up. A plain word is handed straight to
    the merge rules, since a byte-level tokenizer never splits it otherwise.
    """

    def __init__(self, path: str, digest: Callable[[list[int]], Any]) -> None:
        self.tokenizer, self.digest = load(path), digest
        self.merge, normalizer = self.tokenizer.model.tokenize, self.tokenizer.normalizer
        self.lower = bool(normalizer) and normalizer.normalize_str("É") == "é"

    def __missing__(self, chunk: str) -> Any:
        word = chunk.rstrip(MARKS)
        if not (word[1:] if word[:1] == " " else word).isalpha() or max(word) > "ÿ":
            found = self.digest(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        elif len(word) < len(chunk):
            found = self[word] + self[chunk[len(word) :]]
        else:
            found = self.digest([t.id for t in self.merge(byte_letters(word.lower() if self.lower else word))])
        if len(self) < REMEMBERED:
            self[chunk] = found
        return found

    def look_up(self, chunks: Iterable[str]) -> list:
        return list(map(self.__getitem__, chunks))


@lru_cache(maxsize=4)
def chunk_counts(path: str) -> ChunkMemory:
    return ChunkMemory(path, len)


@lru_cache(maxsize=4)
def special_strings(path: str) -> tuple[str, ...]:
    return tuple(t.content for t in load(path).get_added_tokens_decoder().values())


class PrefixCounts:
    """Running token counts of one text, answering for any of its prefixes."""

    def __init__(self, text: str, path: str) -> None:
        self.text, self.path, self.memory = text, path, chunk_counts(path)
        self.special = any(s in text for s in special_strings(path))
        if self.special:
            # Special strings are cut out before chunks are, so the library tells where each token ends.
            encoded = load(path).encode(text, add_special_tokens=False)
            at_end = {end: i + 1 for i, (_, end) in enumerate(encoded.offsets)}
            self.ends, self.totals = list(at_end), list(at_end.values())
        else:
            chunks = CHUNK.findall(text)
            self.ends = list(accumulate(map(len, chunks)))
            self.totals = list(accumulate(self.memory.look_up(chunks)))

    def whole(self) -> int:
        """Tokens of the whole text."""
        return self.totals[-1] if self.totals else 0

    def upto(self, chars: int) -> int:
        """Tokens of the first ``chars`` characters, encoded on their own."""
        prefix = self.text[:chars]
        if self.special:
            return len(load(self.path).encode(prefix, add_special_tokens=False).ids)
        body = TRAILING.search(prefix).start()
        whole = bisect_right(self.ends, body)
        start = self.ends[whole - 1] if whole else 0
        rest = [part for part in (prefix[start:body], prefix[body:]) if part]
        return (self.totals[whole - 1] if whole else 0) + sum(self.memory.look_up(rest))

    def fit(self, budget: int) -> int:
        """Characters of the longest run of whole words from the start within ``budget`` tokens."""
        return fitting(self.text, self.ends, self.totals, budget)


def fitting(text: str, ends: list[int], totals: list[int], budget: int) -> int:
    """Characters up to the last word end whose running count is within the budget."""
    whole = bisect_right(totals, budget)
    if whole == len(totals):
        return len(text)
    end = ends[whole - 1] if whole else 0
    return TRAILING.search(text, 0, end).start()


def count_slice(part: Slice, path: str, budget: int) -> tuple[list[int], list[int]]:
    """Tokens of each text, and the characters that fit the budget, both read from its running counts."""
    counted = [PrefixCounts(text, path) for text in part.texts.to_pylist()]
    return [c.whole() for c in counted], [c.fit(budget) for c in counted]


def count_tokens(docs: DataFrame, tokenizer: str, budget: int, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``fit_chars``, the characters that fit a budget.

    ``tokenizer`` is the path of a byte-level tokenizer file that every worker
    can read. Counts equal the library's for the whole text, without added
    begin or end tokens; strings of special tokens inside a text count as the
    library reads them. ``fit_chars`` ends with a whole word. Null texts count
    as empty: no tokens, no characters.
    """
    return annotate(docs, "n_tokens long, fit_chars long", lambda part: count_slice(part, tokenizer, budget), keep)
