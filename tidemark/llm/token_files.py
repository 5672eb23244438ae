"""Token ids of a corpus as blocks of packed ids with Elias-Fano boundaries.

A block holds the ids of consecutive documents back to back, two bytes each
where the vocabulary allows it. Where each document begins is kept as an
Elias-Fano code: about two bits plus log2(mean length) per document instead of
a 64-bit offset, with samples for random access. Blocks are rows of a Parquet
folder, so writing is atomic per task and any storage Spark reaches will do.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import slices
from tidemark.llm.tokens import ChunkMemory, load

BLOCK_IDS = 1 << 20
"""Ids after which a block is closed; a longer document has a block of its own."""
SAMPLE = 64
WORD = re.compile(r"[^\t-\r ]+")
SEPARATORS = "\x1c\x1d\x1e\x1f"
"""Characters that ``str.split`` takes for white space and tokenizers do not."""

BLOCKS = (
    "part int, part_start bigint, doc_ids array<bigint>, ids binary, id_bytes int, "
    "n_ids bigint, low_bits int, low binary, high binary, samples binary"
)


class EliasFano(NamedTuple):
    """A non-decreasing sequence: packed low bits, unary high parts, and the
    position of every ``SAMPLE``-th one in them."""

    n: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max((top // max(n, 1)).bit_length() - 1, 0)
        low = (values[:, None] >> np.arange(low_bits) & 1).astype(np.uint8)
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        pack = lambda bits: np.packbits(bits, bitorder="little").tobytes()
        return cls(n, low_bits, pack(low.ravel()), pack(high), ones[::SAMPLE].astype("<u4").tobytes())

    def _low(self, first: int, stop: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(stop - first, np.int64)
        start, end = first * self.low_bits, stop * self.low_bits
        packed = np.frombuffer(self.low, np.uint8, -(-end // 8) - start // 8, start // 8)
        bits = np.unpackbits(packed, bitorder="little")[start % 8 :][: end - start]
        return bits.reshape(-1, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))

    def select(self, i: int) -> int:
        """Value ``i``, reading only from its sample on."""
        at = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE])
        left, step = i % SAMPLE, 64
        while True:
            bits = np.unpackbits(np.frombuffer(self.high, np.uint8, min(step, len(self.high) - at // 8), at // 8), bitorder="little")
            ones = np.flatnonzero(bits[at % 8 :])
            if len(ones) > left:
                return (at + int(ones[left]) - i << self.low_bits) + int(self._low(i, i + 1)[0])
            step *= 4

    def decode(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return (ones - np.arange(self.n) << self.low_bits) + self._low(0, self.n)


def words_of(text: str) -> list[str]:
    """Parts of a text that are tokenized alone; ASCII in lower case, so that more of them repeat."""
    if any(s in text for s in SEPARATORS):
        return WORD.findall(text)
    return text.lower().split() if text.isascii() and "<|" not in text else text.split()


@lru_cache(maxsize=4)
def word_ids(path: str, kind: str) -> ChunkMemory:
    return ChunkMemory(path, lambda ids: np.array(ids, kind).tobytes())


def close_block(part: int, start: int, docs: list[tuple[int | None, bytes]], width: int) -> pa.RecordBatch:
    bounds = EliasFano.encode(np.cumsum([0, *(len(ids) // width for _, ids in docs)]))
    ids = b"".join(ids for _, ids in docs)
    row = [part, start, [doc for doc, _ in docs], ids, width, len(ids) // width, *bounds[1:]]
    types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.int32(), pa.int64(), pa.int32(), *[pa.binary()] * 3]
    names = [field.split()[0] for field in BLOCKS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=names)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode all texts and write them to ``path`` in ascending ``doc_id`` order.

    The tokenizer must ignore white space and case, so that words can be encoded
    one by one; its file must be readable by every worker. Each document ends with
    ``end_id``; null and empty texts have only that. Rows without an id come
    first; rows with the same id are ordered by text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 2 if max(load(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        memory, end = word_ids(tokenizer, f"<u{width}"), end_id.to_bytes(width, "little")
        part, start, size, open_docs = 0, 0, 0, []
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                part = rows["part"][0].as_py()
                for doc, text in zip(rows["doc_id"].to_pylist(), texts.texts.to_pylist(), strict=True):
                    open_docs.append((doc, b"".join(memory.look_up(words_of(text))) + end))
                    size += len(open_docs[-1][1])
                    if size >= BLOCK_IDS * width:
                        yield close_block(part, start, open_docs, width)
                        start, size, open_docs = start + size // width, 0, []
        if open_docs:
            yield close_block(part, start, open_docs, width)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = ordered.withColumn("part", F.spark_partition_id()).mapInArrow(encode, BLOCKS)
    blocks.write.option("compression", "zstd").parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``, the number of ids in all blocks before.

    The driver holds one number per task that wrote.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    before = np.cumsum([0, *(r["n"] for r in sizes)]).tolist()
    parts = spark.createDataFrame([(r["part"], b) for r, b in zip(sizes, before, strict=False)], "part int, earlier bigint")
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("earlier") + F.col("part_start"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document its place in the corpus, length and checksum, from the files."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                docs = row["doc_ids"]
                bounds = EliasFano(len(docs) + 1, row["low_bits"], row["low"], row["high"], row["samples"]).decode()
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                columns = [pa.array(docs, pa.int64()), pa.array(bounds[:-1] + row["start"]), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_blocks(spark, path).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
