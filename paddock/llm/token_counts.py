"""Token counts of whole texts, without keeping any token."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.text_units import slices_by_bytes, text_buffers, token_coder


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit`` (more than ``max_tokens``).

    Arrow batches are re-cut into slices of equal bytes, and texts inside them at places that no
    token spans, so one long text costs no more memory than many short ones. Nothing is
    shuffled. A null text counts as empty; repeated rows and null ids each keep their row;
    other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = token_coder(tokenizer_path)
        for batch in batches:
            for part in slices_by_bytes(batch, 1):
                offsets, _ = text_buffers(part.column(1))
                tokens = coder.counts(part.column(1))
                columns = [part.column(0), np.diff(offsets), tokens, tokens > max_tokens]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
