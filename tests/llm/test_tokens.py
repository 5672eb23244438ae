"""Token counts and token files against the tokenizer library itself."""

import os
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import token_files, tokens

PIECES = ["the", "Über", "straße,", "naïve!?", " ", "  ", "\n", "\n\n", "\t", "It's", "don't", "É", "é", "é", "日本語", " ", "　", "\x85", "\x1c", "12", "3.5", "<|endoftext|>", "!!", "_", "ﬁ", "İ", "ΑΣ", "👩‍💻", "<|", "'ll", "\r\n", "​"]


def made_up(n=300):
    rng = random.Random(8)
    return ["".join(rng.choices(PIECES, k=rng.randrange(12))) for _ in range(n)] + [None, "", " ", "x" * 50_000]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids(name, text):
    return tokens.load(path(name)).encode(text or "", add_special_tokens=False).ids


def test_counts_equal_library(spark, docs):
    texts = made_up()
    got = {r["doc_id"]: r for r in tokens.count_tokens(docs(*enumerate(texts)), path("byte_bpe_50k.json"), budget=5).collect()}
    assert {i: got[i]["n_tokens"] for i in got} == {i: len(ids("byte_bpe_50k.json", t)) for i, t in enumerate(texts)}
    for i, text in enumerate(texts[:300]):
        fit = got[i]["fit_chars"]
        assert fit == len(text) or len(ids("byte_bpe_50k.json", text[:fit])) <= 5


def test_every_prefix():
    for text in made_up(60)[:-1]:
        if text and "<|" not in text:
            counts = tokens.PrefixCounts(text, path("byte_bpe_50k.json"))
            assert [counts.upto(i) for i in range(len(text) + 1)] == [len(ids("byte_bpe_50k.json", text[:i])) for i in range(len(text) + 1)]


def test_every_prefix_with_special_strings():
    text = "the <|endoftext|> end<|endoftext|>"
    counts = tokens.PrefixCounts(text, path("byte_bpe_50k.json"))
    assert [counts.upto(i) for i in range(len(text) + 1)] == [len(ids("byte_bpe_50k.json", text[:i])) for i in range(len(text) + 1)]


def test_counts_come_from_running_counts(monkeypatch):
    asked = []
    fit = tokens.PrefixCounts.fit
    monkeypatch.setattr(tokens.PrefixCounts, "fit", lambda counts, budget: asked.append(budget) or fit(counts, budget))
    part = SimpleNamespace(texts=pa.array(["one two three", ""]))
    assert tokens.count_slice(part, path("byte_bpe_50k.json"), 2)[0] == [len(ids("byte_bpe_50k.json", t)) for t in ("one two three", "")]
    assert asked == [2, 2]


def test_memory_limit_changes_nothing(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 2)
    memory = tokens.ChunkMemory(path("byte_bpe_50k.json"), len)
    words = [" able", " about.", "!", " able"]
    assert memory.look_up(words) == [len(ids("byte_bpe_50k.json", w)) for w in words]
    assert len(memory) == 2


@pytest.mark.parametrize("values", [[0], [0, 0], [0, 1, 1, 900, 901], list(range(0, 90_000, 7)), [0] * 200 + [10**6], []])
def test_elias_fano(values):
    code = token_files.EliasFano.encode(np.array(values, np.int64))
    assert code.decode().tolist() == values
    assert [code.select(i) for i in range(len(values))] == values


def test_files_round_trip(spark, docs, tmp_path, monkeypatch):
    texts = made_up()
    rows = [*enumerate(texts), (7, "again"), (None, "no id")]
    random.Random(1).shuffle(rows)
    monkeypatch.setattr(token_files, "BLOCK_IDS", 300)
    token_files.write_tokens(docs(*rows).repartition(5), str(tmp_path / "ids"), path("word_bpe_49k.json"), end_id=2)
    got = token_files.read_index(spark, str(tmp_path / "ids")).orderBy("start").collect()
    start, expected = 0, []
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        own = [*ids("word_bpe_49k.json", text), 2]
        expected.append((doc, start, len(own), zlib.crc32(np.array(own, "<u4").tobytes())))
        start += len(own)
    assert [tuple(r) for r in got] == expected


def test_no_documents(spark, docs, tmp_path):
    token_files.write_tokens(docs(), str(tmp_path / "ids"), path("word_bpe_49k.json"), end_id=2)
    assert token_files.read_index(spark, str(tmp_path / "ids")).count() == 0
