"""Hashed word shingles of texts, computed for a whole Arrow column at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from paddock.llm.text_units import text_buffers

#: Bytes of text that are hashed at a time; about 40 bytes of memory are needed for each.
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole hash (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def _word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and the number of words before each text's beginning."""
    start, end = int(offsets[0]), int(offsets[-1])
    data, offsets = data[start:end], offsets - start
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=solid[1:-1])
    begins = solid[1:] & ~solid[:-1]
    ends = solid[:-1] & ~solid[1:]
    joints = offsets[(offsets > 0) & (offsets < len(data))]
    joints = joints[solid[joints] & solid[joints + 1]]  # a text ends and the next begins without space
    begins[joints] = ends[joints] = True
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * inverse[begins]), np.searchsorted(begins, offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles of ``words`` words as sorted 64-bit hashes.

    A text with fewer words has one shingle, its whole sequence; a null text or one without words has none.
    """
    offsets, data = text_buffers(texts)
    if data is None:
        yield from (np.empty(0, np.uint64) for _ in range(len(texts)))
        return
    hashes, before = _word_hashes(offsets, data)

    def joined(n: int) -> np.ndarray:
        total = np.full(max(len(hashes) - n + 1, 0), n, np.uint64)
        for i in range(n):
            total = mix(total + hashes[i : len(hashes) - n + 1 + i])
        return total

    full, short = joined(words), {}
    for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
        if b - a >= words:
            yield np.unique(full[a : b - words + 1])
        elif b == a:
            yield np.empty(0, np.uint64)
        else:
            if b - a not in short:
                short[b - a] = joined(b - a)
            yield short[b - a][a : a + 1]
