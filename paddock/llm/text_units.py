"""Exact tokenization of large text columns through a table of distinct text units.

A text is cut into units at places where neither supported split pattern can form a match
across the cut: before the white space that follows a solid character, and between an
ASCII letter and closing punctuation, and after a single line break. Tokenizing the units one by one therefore gives the
ids of the whole text. Words repeat, so each task tokenizes a distinct unit once, keeps the
result in a bounded table, and looks all other occurrences up with array operations.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are cut, looked up and assembled at a time; bounds a task's memory.
SEGMENT_BYTES = 2 << 20
#: Memory for the distinct units that a task remembers before it starts afresh.
REMEMBERED_BYTES = 192 << 20
#: What a remembered unit takes beside its own bytes: its string, its entry and what was returned for it.
_UNIT_BYTES = 200
#: Units that are coded at a time.
UNITS_PER_CALL = 100_000

_SPACE, _LETTER, _CLOSING = 1, 2, 3
_KIND = np.zeros(256, np.uint8)
_KIND[[32, 9, 10, 11, 12, 13]] = _SPACE
_KIND[65:91] = _KIND[97:123] = _LETTER
_KIND[list(b",.;:!?")] = _CLOSING


def _cuts(data: np.ndarray) -> np.ndarray:
    """Positions inside UTF-8 ``data`` where a unit may begin."""
    kind = _KIND[data]
    solid = (data < 128) & (kind != _SPACE)
    # Two-byte characters from U+00C0 on are never white space; others may be.
    solid[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    before_space = (kind[1:] == _SPACE) & solid[:-1]
    before_closing = (kind[1:] == _CLOSING) & (kind[:-1] == _LETTER)
    cuts = before_space | before_closing
    # A line's first word, after a single line break.
    cuts[1:] |= solid[:-2] & (data[1:-1] == 10) & (kind[2:] == _LETTER)
    return np.flatnonzero(cuts) + 1


def _segments(
    offsets: np.ndarray, data: np.ndarray, cuts: Callable[[np.ndarray], np.ndarray] = _cuts
) -> Iterator[np.ndarray]:
    """Unit boundaries, at most about SEGMENT_BYTES at a time; text ends are boundaries too."""
    start, end = int(offsets[0]), int(offsets[-1])
    size = SEGMENT_BYTES
    while start < end:
        stop = min(start + size, end)
        marked = np.zeros(stop - start + 1, bool)
        marked[cuts(data[start:stop])] = True
        first, last = np.searchsorted(offsets, [start, stop + 1])
        marked[offsets[first:last] - start] = True
        marked[0] = True
        bounds = np.flatnonzero(marked) + start
        if len(bounds) == 1:  # one unit longer than the segment: look further
            size *= 2
            continue
        yield bounds
        start, size = int(bounds[-1]), SEGMENT_BYTES


class UnitTable:
    """Remembers what ``code`` returned for each distinct unit.

    ``code`` takes a list of units and returns one value array per result field; row ``i``
    of each belongs to unit ``i``. ``cuts`` gives the places in UTF-8 data where a unit may begin.
    """

    def __init__(
        self,
        code: Callable[[list[str]], tuple[np.ndarray, ...]],
        limit: int = REMEMBERED_BYTES,
        cuts: Callable[[np.ndarray], np.ndarray] = _cuts,
    ):
        self._code, self._limit, self._cuts = code, limit, cuts
        self._forget()

    #: The table in use. A worker runs one task at a time and goes on to other stages, whose tables would add up.
    _current: UnitTable | None = None

    def _take_over(self) -> None:
        if UnitTable._current is not self:
            if UnitTable._current:
                UnitTable._current._forget()
            UnitTable._current = self

    def _forget(self) -> None:
        self._rows: dict[str, int] = {}
        self._bytes = 0
        self._fields: list[np.ndarray] | None = None
        self._used = 0

    def _add(self, units: list[str]) -> None:
        values = self._code(units)
        used, need = self._used, self._used + len(units)
        if self._fields is None:
            self._fields = [np.empty(max(1024, need), v.dtype) for v in values]
        if need > len(self._fields[0]):
            self._fields = [np.concatenate([f[:used], np.empty(need, f.dtype)]) for f in self._fields]
        for field, value in zip(self._fields, values):
            field[used:need] = value
        self._rows.update(zip(units, range(used, need)))
        self._used = need

    def rows(self, units: pa.Array) -> np.ndarray:
        """Row numbers of distinct ``units``; they hold until the next call."""
        names = units.to_numpy(zero_copy_only=False).tolist()
        known = self._rows
        new = [u for u in names if u not in known]
        size = lambda texts: _UNIT_BYTES * len(texts) + sum(map(len, texts))
        if new and known and self._bytes + size(new) > self._limit:
            self._forget()
            known, new = self._rows, names
        self._bytes += size(new)
        for first in range(0, len(new), UNITS_PER_CALL):
            self._add(new[first : first + UNITS_PER_CALL])
        return np.fromiter(map(known.__getitem__, names), np.int64, len(names))

    def field(self, index: int) -> np.ndarray:
        return self._fields[index]

    def read(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each segment of ``texts``: unit rows, the texts that end or begin inside it
        (their positions in the offsets), and how many of its units lie before each."""
        offsets, data = text_buffers(texts)
        if data is None:
            return
        self._take_over()
        for bounds in _segments(offsets, data, self._cuts):
            units = pa.LargeStringArray.from_buffers(
                len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)
            ).dictionary_encode()
            rows = self.rows(units.dictionary)[units.indices.to_numpy()]
            first, last = np.searchsorted(offsets, [bounds[0], bounds[-1] + 1])
            yield rows, np.arange(first, last), np.searchsorted(bounds, offsets[first:last])


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray | None]:
    """Offsets and UTF-8 bytes of a string array; a null counts as an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return offsets, (np.frombuffer(data, np.uint8) if data is not None and offsets[-1] > offsets[0] else None)


def _spelling() -> dict[int, int]:
    """Byte-level vocabularies write bytes without a printable Latin-1 character as U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in printable)}


_SPELLING = _spelling()


class TokenCoder:
    """Token ids of string arrays by a ``tokenizers`` file, without added special tokens."""

    #: A plain word. Normalizing and splitting leave it whole, so it goes straight to the
    #: vocabulary's merges, which halves the time.
    _WORD = r"^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self.vocabulary_size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self._suffix = bool(self._tokenizer.model.end_of_word_suffix)
        self._flat, self._flat_used = np.empty(1 << 20, np.int32), 0
        self.table = UnitTable(self._code)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _code(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not self.table._rows:
            self._flat_used = 0
        plain = pc.match_substring_regex(pa.array(units, pa.large_string()), self._WORD).to_numpy(zero_copy_only=False)
        words, others = np.flatnonzero(plain).tolist(), np.flatnonzero(~plain).tolist()
        ids, ends = array("i"), array("q", [0])
        merge = self._tokenizer.model.tokenize
        for k in words:
            ids.extend([t.id for t in merge(self._as_bytes(units[k]))])
            ends.append(len(ids))
        for i in range(0, len(others), 1000):
            for found in self._encode([units[k] for k in others[i : i + 1000]]):
                ids.extend(found)
                ends.append(len(ids))
        bounds = self._keep(np.frombuffer(ids, np.int32) if ids else np.empty(0, np.int32)) + np.frombuffer(ends, np.int64)
        starts, counts = np.empty(len(units), np.int64), np.empty(len(units), np.int64)
        order = words + others
        starts[order], counts[order] = bounds[:-1], np.diff(bounds)
        return starts, counts

    def _as_bytes(self, word: str) -> str:
        """``word`` in the vocabularies' spelling, which has one printable character a byte."""
        if self._suffix:
            word = word.lstrip(" ").lower()
        elif word.isascii():
            return word.replace(" ", "Ġ")
        return word if word.isascii() else word.encode().decode("latin-1").translate(_SPELLING)

    def _keep(self, ids: np.ndarray) -> int:
        at, end = self._flat_used, self._flat_used + len(ids)
        if end > len(self._flat):
            self._flat = np.concatenate([self._flat[:at], np.empty(end, np.int32)])
        self._flat[at:end] = ids
        self._flat_used = end
        return at

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        before, total = np.zeros(len(texts) + 1, np.int64), 0
        for rows, ends, units_before in self.table.read(texts):
            sums = np.concatenate([[0], np.cumsum(self.table.field(1)[rows])])
            before[ends] = total + sums[units_before]
            total += int(sums[-1])
        return np.diff(before)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one after the other, and where each text begins (one more entry
        than texts)."""
        before, total, parts = np.zeros(len(texts) + 1, np.int64), 0, []
        for rows, ends, units_before in self.table.read(texts):
            counts = self.table.field(1)[rows]
            sums = np.concatenate([[0], np.cumsum(counts)])
            before[ends] = total + sums[units_before]
            total += int(sums[-1])
            shift = np.repeat(self.table.field(0)[rows] - sums[:-1], counts)
            parts.append(self._flat[shift + np.arange(len(shift))])
        return (np.concatenate(parts) if parts else np.empty(0, np.int32)), before


_coders: dict[str, TokenCoder] = {}


def token_coder(tokenizer_path: str) -> TokenCoder:
    """The coder of this Python worker for ``tokenizer_path``, kept between its tasks until it takes up another file."""
    if tokenizer_path not in _coders:
        _coders.clear()
        _coders[tokenizer_path] = TokenCoder(tokenizer_path)
    return _coders[tokenizer_path]


def ending_with(ids: np.ndarray, before: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text, and the new beginnings."""
    return np.insert(ids, before[1:], end_id), before + np.arange(len(before))


def slices_by_bytes(batch: pa.RecordBatch, column: int, limit: int = SEGMENT_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``limit`` bytes of text; one longer text stands alone."""
    offsets, _ = text_buffers(batch.column(column))
    start = 0
    while start < len(batch):
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), len(batch))
        yield batch.slice(start, stop - start)
        start = stop
