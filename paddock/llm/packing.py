"""Packing of tokenized documents into training sequences of several context sizes.

Documents go to the tier of the largest context size that they fill. Each tier cuts its
documents into full sequences; what is left of them, and the documents shorter than every
tier, fill the gaps of the longest sequences, longest remainder first. Only the last sequence of
a task may need padding. Sequences are then dealt to step groups that each hold the same
number of tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.text_units import ending_with, slices_by_bytes, token_coder

_PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, context_size int, step_group long"
)


class TierPacker:
    """Deals documents, given by their lengths, to sequences of ``tiers`` (ascending sizes).

    A row that ``pack`` returns is (document, start, length, sequence, offset, tier). A sequence of
    the longest tier may stay open between calls; the next documents go on filling it.
    """

    def __init__(self, tiers: tuple[int, ...]):
        self.tiers = tiers
        self.sequences = 0
        self.open_sequence, self._filled = -1, 0

    def pack(self, lengths: np.ndarray) -> np.ndarray:
        longest = self.tiers[-1]
        tier = np.searchsorted(self.tiers, lengths, side="right") - 1
        size = np.where(tier >= 0, np.array(self.tiers)[tier], longest)
        # Full sequences: as many as a document of the longest tier fills, one of a shorter tier.
        full = np.where(tier < 0, 0, lengths // size)
        docs = np.repeat(np.arange(len(lengths)), full)
        nth = np.arange(len(docs)) - np.repeat(np.cumsum(full) - full, full)
        whole = np.stack(
            [docs, nth * size[docs], size[docs], self.sequences + np.arange(len(docs)), 0 * docs, size[docs]], axis=1
        )
        self.sequences += len(docs)
        # Remainders close the gaps of the longest sequences.
        start, rest = full * size, lengths - full * size
        order = np.argsort(-rest, kind="stable")
        order = order[rest[order] > 0]
        return np.concatenate([whole, self._fill(order, start[order], rest[order])])

    def _fill(self, docs: np.ndarray, start: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """Long remainders open sequences, the shortest ones close them; the last is cut to fit."""
        longest, rows = self.tiers[-1], []
        start, rest = start.tolist(), rest.tolist()
        docs, low, high = docs.tolist(), 0, len(docs) - 1
        while low <= high:
            if self.open_sequence < 0:
                self.open_sequence, self._filled = self.sequences, 0
                self.sequences += 1
            gap = longest - self._filled
            # The longest remainder if it fits, else the shortest, cut where it must be.
            at = low if rest[low] <= gap else high
            taken = min(gap, rest[at])
            rows.append((docs[at], start[at], taken, self.open_sequence, self._filled, longest))
            self._filled += taken
            start[at] += taken
            rest[at] -= taken
            if not rest[at]:
                low, high = (low + 1, high) if at == low else (low, high - 1)
            if self._filled == longest:
                self.open_sequence = -1
        return np.array(rows, np.int64).reshape(-1, 6)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: tuple[int, ...] = (256, 512, 1024),
    group_tokens: int = 1 << 19,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: its place in the document and in its sequence.

    ``sequence_id`` is unique in the result, ``context_size`` its sequence's tier and
    ``step_group`` the group of sequences, ``group_tokens`` long, to train on together. ``ids_crc32``
    covers the piece's ids as little-endian 32-bit integers. Tasks pack their own documents, so nothing is
    shuffled and a lost task gives the same pieces again. A null text is an empty document, which still has
    its ``end_id``; repeated rows are packed each; other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, packer = token_coder(tokenizer_path), TierPacker(tiers)
        first_id = TaskContext.get().partitionId() << 33
        tokens_before = open_at = 0
        for batch in batches:
            for part in slices_by_bytes(batch, 1):
                ids, before = ending_with(*coder.ids(part.column(1)), end_id)
                lengths, ids = np.diff(before), ids.astype("<u4")
                known = packer.sequences
                doc, start, length, sequence, offset, size = packer.pack(lengths).T
                at = before[doc] + start
                # Sequences in turn fill groups of equal length; an open one keeps its group.
                sizes = np.zeros(packer.sequences - known, np.int64)
                new = sequence >= known
                sizes[sequence[new] - known] = size[new]
                reach = tokens_before + np.cumsum(sizes) - sizes
                groups = np.concatenate([[open_at], reach])[np.maximum(sequence - known + 1, 0)]
                tokens_before += int(sizes.sum())
                if packer.open_sequence >= known:
                    open_at = int(reach[packer.open_sequence - known])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(doc)),
                        pa.array(start),
                        pa.array(length),
                        pa.array([zlib.crc32(ids[a : a + n]) for a, n in zip(at.tolist(), length.tolist())], pa.int64()),
                        pa.array(lengths[doc]),
                        pa.array(first_id + sequence),
                        pa.array(offset),
                        pa.array(size.astype(np.int32)),
                        pa.array(first_id + groups // group_tokens),
                    ],
                    [c.split()[0] for c in _PIECES.split(", ")],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(pack, _PIECES)
