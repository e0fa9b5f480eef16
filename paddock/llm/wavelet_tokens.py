"""Token ids of a corpus as wavelet matrices: compressed files that answer token queries.

Documents are tokenized in id order and written in blocks of whole documents. A block holds
its ids as one wavelet matrix: bit plane ``l`` has bit ``l`` (from the top) of every id, and
each next plane lists the ids with a 0 in the previous plane before those with a 1. The planes
take as many bits as the ids themselves and give the id at a place, the number of times an id
occurs, and the place of each occurrence, without decoding the block.

Spark reads and writes the files as Parquet, so they may lie in any store that Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.text_units import ending_with, slices_by_bytes, token_coder

#: A block is closed at the first document end after so many ids; small enough for a core's cache.
BLOCK_TOKENS = 1 << 16

_BLOCKS = (
    "part int, block int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, zeros array<long>, planes binary"
)


class WaveletMatrix:
    """One sequence of ids below ``2 ** len(zeros)``; ``planes`` has one row of packed bits each."""

    def __init__(self, planes: np.ndarray, zeros: np.ndarray, length: int):
        self.planes, self.zeros, self.length = planes, zeros, length
        self._ranks: np.ndarray | None = None

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, zeros = np.empty((bits, (len(ids) + 7) // 8), np.uint8), np.empty(bits, np.int64)
        for level in range(bits):
            bit = (ids & ids.dtype.type(1 << (bits - 1 - level))) != 0
            planes[level] = np.packbits(bit)
            first = np.flatnonzero(~bit)
            zeros[level] = len(first)
            ids = np.concatenate([ids.take(first), ids.take(np.flatnonzero(bit))])
        return cls(planes, zeros, len(ids))

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        bits = len(self.zeros)
        kind = np.uint16 if bits <= 16 else np.uint32
        ids = np.zeros(self.length, kind)
        for level in reversed(range(bits)):
            bit = np.unpackbits(self.planes[level], count=self.length).view(bool)
            above = np.empty_like(ids)
            above[np.flatnonzero(~bit)] = ids[: self.zeros[level]]
            above[np.flatnonzero(bit)] = ids[self.zeros[level] :] | kind(1 << (bits - 1 - level))
            ids = above
        return ids

    def _ones(self, level: int, at: int) -> int:
        """Ones of a plane before ``at``."""
        if self._ranks is None:
            sums = np.cumsum(np.bitwise_count(self.planes), axis=1, dtype=np.int64)
            self._ranks = np.concatenate([np.zeros((len(self.zeros), 1), np.int64), sums], axis=1)
        byte, bit = divmod(at, 8)
        rest = int(self.planes[level, byte]) >> (8 - bit) if bit else 0
        return int(self._ranks[level, byte]) + rest.bit_count()

    def access(self, at: int) -> int:
        """The id at place ``at``."""
        value = 0
        for level in range(len(self.zeros)):
            bit = int(self.planes[level, at >> 3]) >> (7 - at % 8) & 1
            ones = self._ones(level, at)
            at = int(self.zeros[level]) + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` stand below the last plane."""
        low, high, bits = 0, end, len(self.zeros)
        if value >> bits:
            return 0, 0
        for level in range(bits):
            a, b = self._ones(level, low), self._ones(level, high)
            if value >> (bits - 1 - level) & 1:
                low, high = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                low, high = low - a, high - b
        return low, high

    def rank(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before place ``end``, or at all."""
        low, high = self._range(value, self.length if end is None else end)
        return high - low

    def places(self, value: int) -> np.ndarray:
        """All places of ``value``, ascending (select for each occurrence)."""
        low, high = self._range(value, self.length)
        at = np.arange(low, high)
        for level in reversed(range(len(self.zeros))):
            if not len(at):
                break
            bit = np.unpackbits(self.planes[level], count=self.length).view(bool)
            one = value >> (len(self.zeros) - 1 - level) & 1
            at = np.flatnonzero(bit if one else ~bit)[at - (int(self.zeros[level]) if one else 0)]
        return at


def write_token_blocks(
    docs: DataFrame, tokenizer_path: str, end_id: int, path: str, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenize every document, append ``end_id`` to each, and write the blocks to ``path``.

    One range shuffle puts the documents in ascending id order; rows that share an id are
    ordered by their text's hash, which also spreads an id that very many rows share. A null text
    counts as empty, null ids come first, other columns are ignored, and an empty table gives
    an empty dataset.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, block = token_coder(tokenizer_path), TaskContext.get().partitionId(), 0
        bits = max(int(coder.vocabulary_size - 1).bit_length(), int(end_id).bit_length())
        for batch in batches:
            for some in slices_by_bytes(batch, 1):
                ids, before = ending_with(*coder.ids(some.column(1)), end_id)
                names, rows, first = some.column(0), [], 0
                while first < len(some):
                    last = int(np.searchsorted(before, before[first] + BLOCK_TOKENS))
                    last = min(max(last, first + 1), len(some))
                    matrix = WaveletMatrix.build(ids[before[first] : before[last]], bits)
                    rows.append(
                        {
                            "part": part,
                            "block": block,
                            "n_tokens": matrix.length,
                            "doc_ids": names.slice(first, last - first).to_pylist(),
                            "doc_tokens": np.diff(before[first : last + 1]),
                            "zeros": matrix.zeros,
                            "planes": matrix.planes.tobytes(),
                        }
                    )
                    first, block = last, block + 1
                yield pa.RecordBatch.from_pylist(rows, _ARROW_BLOCKS)

    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    blocks = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(build, _BLOCKS)
    blocks.write.option("compression", "zstd").parquet(path)


_ARROW_BLOCKS = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("zeros", pa.list_(pa.int64())),
        ("planes", pa.binary()),
    ]
)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, WaveletMatrix]]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            planes = np.frombuffer(row["planes"], np.uint8).reshape(len(row["zeros"]), -1)
            yield row, WaveletMatrix(planes, np.array(row["zeros"]), row["n_tokens"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per written document, from the files: ``doc_id``, ``start`` (ids before it in the
    whole corpus), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian 32-bit integers)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            ids, ends = matrix.ids().astype("<u4"), np.cumsum(row["doc_tokens"])
            starts = ends - row["doc_tokens"]
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_pydict(
                {
                    "part": np.full(len(ends), row["part"], np.int32),
                    "block": np.full(len(ends), row["block"], np.int32),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start_in_block": starts,
                    "n_tokens": pa.array(row["doc_tokens"], pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
            )

    stored = spark.read.parquet(path)
    found = stored.mapInArrow(
        decode, "part int, block int, doc_id long, start_in_block long, n_tokens long, ids_crc32 long"
    )
    return found.join(_block_starts(stored), ["part", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("start_in_block")).alias("start"), "n_tokens", "ids_crc32"
    )


def _block_starts(stored: DataFrame) -> DataFrame:
    """Ids before each block. Only one row per written part meets in a single task."""
    earlier = Window.unboundedPreceding, -1
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before_part = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0))
    before_block = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block").rowsBetween(*earlier))
    return (
        stored.select("part", "block", F.coalesce(before_block, F.lit(0)).alias("in_part"))
        .join(parts.select("part", before_part.alias("before_part")), "part")
        .select("part", "block", (F.col("before_part") + F.col("in_part")).alias("block_start"))
    )


def find_token(spark: SparkSession, path: str, token_id: int) -> DataFrame:
    """Every occurrence of an id in the files: ``doc_id`` and ``place`` in the document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            places, ends = matrix.places(token_id), np.cumsum(row["doc_tokens"])
            docs = np.searchsorted(ends, places, side="right")
            inside = places - (ends - row["doc_tokens"])[docs]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": pa.array(row["doc_ids"], pa.int64()).take(pa.array(docs)), "place": inside.astype(np.int64)}
            )

    return spark.read.parquet(path).mapInArrow(find, "doc_id long, place long")
