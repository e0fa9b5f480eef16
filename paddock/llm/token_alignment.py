"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both read a space and the text. Where tokens of both end at one byte, they are cut into groups. A text is read in parts, and what is known of a
part is a ``Fragment``: the open group at its beginning, closed groups, and the open group at its end. Fragments of neighbouring parts join
to one, in whatever order pairs are joined, so the parts of a very long text are worked on by many tasks and joined as a tree.

Tokens are linked where their bytes overlap. To count links over the corpus without a table of all counts in each task, texts are kept in
blocks. A block asks once for each pair of ids in it, and the answers come back to that block only.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.rows import ROW, numbered, saved
from paddock.llm.text_units import _CLOSING, _KIND, _LETTER, _SPACE, UnitTable, slices_by_bytes

#: Longer texts are read in parts of about this many characters.
PART_CHARS = 1 << 16
#: Fragments that are joined at a time, a level of the tree.
BRANCHES = 8
#: Text of a block; its list of pairs is held in memory with it.
BLOCK_BYTES = 4 << 20
#: Memory for distinct units of text, by their own bytes and a fixed part each; their groups and links take about as much again.
_TABLE_BYTES = 96 << 20
#: A pair of ids as one number.
_SHIFT = 32


class Fragment(NamedTuple):
    """Tokens of a range of bytes. A group is written ``a1,a2|b1``, groups are joined by ``;``.

    ``head`` runs to the first byte at which tokens of both end, ``tail`` begins after the last one. Without any such byte (``cut`` is
    false), all tokens are in ``head``.
    """

    head: str = "|"
    groups: str = ""
    tail: str = "|"
    cut: bool = False

    def join(self, after: Fragment) -> Fragment:
        """This fragment and the one that follows it. Joining is associative, and ``Fragment()`` changes nothing."""
        if not self.cut:
            return Fragment(_together(self.head, after.head), *after[1:])
        if not after.cut:
            return self._replace(tail=_together(self.tail, after.head))
        middle = _together(self.tail, after.head)
        return Fragment(self.head, ";".join(filter(None, (self.groups, middle, after.groups))), after.tail, True)

    def closed(self) -> str:
        """All groups of a whole text."""
        return ";".join(group for group in (self.head, self.groups, self.tail) if group not in ("", "|"))


def _together(a: str, b: str) -> str:
    """An open group and what follows of it."""
    return "|".join(",".join(filter(None, ids)) for ids in zip(a.split("|"), b.split("|")))


def _unit_starts(data: np.ndarray) -> np.ndarray:
    """Places of a space after something else, and of closing punctuation after a letter: no token of either kind reaches across."""
    kind = _KIND[data]
    solid = (data[:-1] < 128) & (kind[:-1] != _SPACE)
    solid[1:] |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)  # two-byte characters from U+00C0 on are no white space
    return np.flatnonzero((solid & (data[1:] == 32)) | ((kind[:-1] == _LETTER) & (kind[1:] == _CLOSING))) + 1


class Aligner:
    """Groups and links of texts by a byte-level BPE file of ``tokenizers`` (A) and a ``sentencepiece`` model (B)."""

    def __init__(self, a_path: str, b_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        import sentencepiece
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(a_path)
        self._a.encode_special_tokens = True  # their strings in a text are ordinary text
        self._b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        count = self._a.get_vocab_size(with_added_tokens=True)
        self._a_sizes = [len(self._a.id_to_token(i) or "") for i in range(count)]  # spelled with a character for each byte
        piece = lambda i: bytes([int(self._b.id_to_piece(i)[3:5], 16)]) if self._b.is_byte(i) else self._b.id_to_piece(i).replace("▁", " ").encode()
        self._b_bytes = [piece(i) for i in range(self._b.vocab_size())]
        self._b_sizes = [len(raw) for raw in self._b_bytes]
        self._names = [*map(str, range(max(count, len(self._b_bytes))))]
        self.table = UnitTable(self._code, _TABLE_BYTES, _unit_starts)
        self._groups: list[str] = []
        self._links, self._used = np.empty(1 << 20, np.int64), 0

    def _align(self, a: list[int], b: list[int]) -> tuple[str, list[int]]:
        """Groups of tokens that cover the same bytes, and the linked pairs. Both lists cover the same number of bytes."""
        a_sizes, b_sizes, name = self._a_sizes, self._b_sizes, self._names.__getitem__
        groups, links, i, j = [], [], 0, 0
        while i < len(a):
            a_end, b_end, first_a, first_b = a_sizes[a[i]], b_sizes[b[j]], i, j
            links.append(a[i] << _SHIFT | b[j])
            while a_end != b_end:
                if a_end < b_end:
                    i += 1
                    a_end += a_sizes[a[i]]
                else:
                    j += 1
                    b_end += b_sizes[b[j]]
                # A token that ends here isn't linked with the one that begins: the other side's token reaches on.
                links.append(a[i] << _SHIFT | b[j])
            i, j = i + 1, j + 1
            groups.append(",".join(map(name, a[first_a:i])) + "|" + ",".join(map(name, b[first_b:j])))
        return ";".join(groups), links

    def _pieces(self, units: list[str]) -> list[list[int]]:
        """The model adds a space to what it reads. Units that have none follow a letter, so they are read after one."""
        spaced = [unit[0] == " " for unit in units]
        found = self._b.encode([unit[1:] if own else f"a{unit}" for unit, own in zip(units, spaced)], num_threads=1)
        # It adds none to nothing, which is left of the space at the end of a text.
        return [(ids or [self._b.piece_to_id("▁")]) if own else ids[1:] for ids, own in zip(found, spaced)]

    def _code(self, units: list[str]) -> tuple[np.ndarray, ...]:
        if not self.table._rows:
            self._groups, self._used = [], 0
        first, starts, numbers = len(self._groups), [], []
        for at in range(0, len(units), 2000):
            some, found, counts = units[at : at + 2000], [], []
            a = [e.ids for e in self._a.encode_batch_fast(some, add_special_tokens=False)]
            b = self._pieces(some)
            for unit, a_ids, b_ids in zip(some, a, b):
                # Only characters outside ASCII can be changed on the way.
                same = unit.isascii() or b"".join([self._b_bytes[i] for i in b_ids]) == unit.encode()
                groups, links = self._align(a_ids, b_ids) if same else ("", [])
                self._groups.append(groups)
                found += links
                counts.append((len(a_ids), len(b_ids), groups.count("|"), len(links), not same))
            counts = np.array(counts, np.int64)
            starts.append(self._keep(np.array(found, np.int64)) + np.cumsum(counts[:, 3]) - counts[:, 3])
            numbers.append(counts)
        return first + np.arange(len(units)), np.concatenate(starts), *np.concatenate(numbers).T

    def _keep(self, links: np.ndarray) -> int:
        at, end = self._used, self._used + len(links)
        if end > len(self._links):
            self._links = np.concatenate([self._links[:at], np.empty(end, np.int64)])
        self._links[at:end], self._used = links, end
        return at

    def read(self, texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
        """For texts that begin with a space: numbers (A tokens, B tokens, groups, links, units that don't keep their bytes; a
        column for each text), groups as text, and all links one after the other."""
        totals, parts = np.zeros((5, len(texts) + 1), np.int64), [np.empty(0, np.int64)]
        texts_groups: list[list[str]] = [[] for _ in range(len(texts) + 1)]
        before, text = np.zeros((5, 1), np.int64), 0
        for rows, ends, units_before in self.table.read(texts):
            numbers = np.stack([self.table.field(k)[rows] for k in range(2, 7)])
            sums = np.concatenate([np.zeros((5, 1), np.int64), np.cumsum(numbers, axis=1)], axis=1)
            totals[:, ends] = before + sums[:, units_before]
            before = before + sums[:, -1:]
            counts = numbers[3]
            shift = np.repeat(self.table.field(1)[rows] - np.cumsum(counts) + counts, counts)
            parts.append(self._links[shift + np.arange(len(shift))])
            names, at = self.table.field(0)[rows].tolist(), 0
            for end, stop in [*zip(ends.tolist(), units_before.tolist()), (None, len(names))]:
                texts_groups[text] += [self._groups[n] for n in names[at:stop]]
                at, text = stop, text if end is None else end
        return np.diff(totals, axis=1), [";".join(g) for g in texts_groups[:-1]], np.concatenate(parts)

    def links(self, groups: str) -> np.ndarray:
        """The links in groups that are given as text."""
        return np.array([link for g in groups.split(";") if g for link in self._align(*[[*map(int, ids.split(","))] for ids in g.split("|")])[1]], np.int64)


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(*paths: str) -> Aligner:
    if paths not in _aligners:
        _aligners.clear()
        _aligners[paths] = Aligner(*paths)
    return _aligners[paths]


_ALIGNED = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, "
    "places binary, pairs array<long>, counts array<long>"
)
_NAMES = [c.split()[0] for c in _ALIGNED.split(", ")]


def _block(block: int, ids: pa.Array, numbers: np.ndarray, groups: list[str], links: np.ndarray, keep: bool) -> pa.RecordBatch:
    """A block's texts, with their links as places in its list of pairs, and a last row with that list and its counts."""
    pairs, places, counts = np.unique(links, return_inverse=True, return_counts=True)
    ends = np.concatenate([[0], np.cumsum(numbers[3])])
    places = places.astype(np.int32)
    packed = [places[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
    n = len(ids)
    columns = [
        pa.array(np.full(n + 1, block)),
        pa.array(ids.to_pylist() + [None], pa.int64()),
        *[pa.array(k.tolist() + [None], pa.int64()) for k in numbers[:4]],
        pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups] + [None], pa.string()),
        pa.array([g if keep else None for g in groups] + [None], pa.string()),
        pa.array(packed + [None], pa.binary()),
        pa.array([None] * n + [pairs], pa.list_(pa.int64())),
        pa.array([None] * n + [counts], pa.list_(pa.int64())),
    ]
    return pa.RecordBatch.from_arrays(columns, _NAMES)


def _joined_parts(long_texts: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """``row, groups`` of texts read in parts: fragments of the parts are joined, ``BRANCHES`` at a time, until one is left."""
    # Parts end before a space after an ASCII letter or digit, like units of text.
    part = f"(?s).{{1,{PART_CHARS}}}(?:.*?[A-Za-z0-9](?= )|.*)"
    parts = long_texts.select(ROW, F.posexplode(F.regexp_extract_all("text", F.lit(part), F.lit(0))).alias("part", "text"))
    schema = f"{ROW} long, part int, head string, groups string, tail string, cut boolean, broken boolean"
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices_by_bytes(batch, 2):
                numbers, groups, _ = _aligner(*paths).read(some.column(2))
                # What comes before a part is not known to it, so its first group stays open.
                first = [g.partition(";") for g in groups]
                columns = [[f[0] or "|" for f in first], [f[2] for f in first], ["|"] * len(first), [bool(g) for g in groups], (numbers[4] > 0).tolist()]
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), *map(pa.array, columns)], names)

    def join(batches: pa.Table) -> pa.Table:
        rows = sorted(batches.to_pylist(), key=lambda r: r["part"])
        whole = Fragment()
        for r in rows:
            whole = whole.join(Fragment(r["head"], r["groups"], r["tail"], r["cut"]))
        out = [rows[0][ROW], rows[0]["part"] // BRANCHES, *whole, any(r["broken"] for r in rows)]
        return pa.table([pa.array([v], t) for v, t in zip(out, batches.schema.types)], names)

    # Spread the parts: a very long text would stay in one task otherwise.
    fragments = saved(parts.repartition(F.col(ROW), "part").mapInArrow(read, schema), "fragments")
    while (fragments.agg(F.max("part")).first()[0] or 0) > 0:
        level = fragments.groupBy(ROW, F.expr(f"part div {BRANCHES}").alias("branch"))
        fragments = saved(level.applyInArrow(join, schema), "fragments")
    whole = F.concat_ws(";", *[F.when(~F.col(c).isin("", "|"), F.col(c)) for c in ("head", "groups", "tail")])
    return fragments.select(ROW, F.when(~F.col("broken"), whole).otherwise("").alias("groups"))


def align(
    docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text", with_groups: bool = False
) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    ``n_a`` and ``n_b`` count tokens, ``n_links`` pairs of tokens whose bytes overlap. A pair of ids counts as often as it is linked in all
    documents; ``count_sum`` adds these counts over a document's links, and ``n_best`` counts the links that are the most frequent
    one of their B id. Groups are written ``a1,a2|b1;a3|b2,b3``; ``with_groups`` adds them as ``groups``. A null or empty text, and one
    whose tokens don't give back its bytes, has no tokens. Repeated rows and null ids each keep their row; other columns are ignored.
    """
    paths = (a_path, b_path)
    text = F.when(F.length(text_col) > 0, F.concat(F.lit(" "), text_col)).otherwise("").alias("text")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for some in slices_by_bytes(batch, 1, BLOCK_BYTES):
                numbers, groups, links = _aligner(*paths).read(some.column(1))
                broken = numbers[4] > 0
                links = links[~np.repeat(broken, numbers[3])]
                numbers[:, broken] = 0
                groups = ["" if b else g for g, b in zip(groups, broken.tolist())]
                yield _block(block, some.column(0), numbers, groups, links, with_groups)
                block += 1

    def reread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = -1 - (TaskContext.get().partitionId() << 32)
        for batch in batches:
            for some in slices_by_bytes(batch, 1, BLOCK_BYTES):
                groups = some.column(1).to_pylist()
                links = [_aligner(*paths).links(g) for g in groups]
                sides = [[g.replace("|", ";").split(";")[k::2] if g else [] for k in (0, 1)] for g in groups]
                numbers = [[sum(ids.count(",") + 1 for ids in side) for side in both] + [len(both[0]), len(found)] for both, found in zip(sides, links)]
                yield _block(block, some.column(0), np.array(numbers, np.int64).reshape(-1, 4).T, groups, np.concatenate(links), with_groups)
                block -= 1

    long_text = F.length("text") > PART_CHARS
    long_rows = numbered(rows.where(long_text))
    joined = _joined_parts(long_rows, paths).join(long_rows.select(ROW, "doc_id"), ROW).select("doc_id", "groups")
    aligned = saved(rows.where(~long_text).mapInArrow(read, _ALIGNED).union(joined.mapInArrow(reread, _ALIGNED)), "aligned-texts")

    asked = aligned.where("pairs is not null").select("block", F.inline(F.arrays_zip("pairs", "counts"))).withColumnRenamed("pairs", "pair")
    counts = saved(asked.groupBy("pair").agg(F.sum("counts").alias("n")), "pair-counts")
    b_id = F.col("pair").bitwiseAND((1 << _SHIFT) - 1)
    best = counts.groupBy(b_id.alias("b")).agg(F.max("n").alias("most"))
    answers = counts.withColumn("b", b_id).join(best, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    answers = asked.select(F.col("block").alias("asker"), "pair").join(answers, "pair")
    result = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    result += ", groups string" * with_groups
    names = [c.split()[0] for c in result.split(", ")]

    def add(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("pair")
        n, best = answers["n"].to_numpy(), answers["best"].to_numpy().astype(np.int64)
        places = [np.frombuffer(p, np.int32) for p in texts["places"].to_pylist()]
        sums = {name: pa.array([int(values[p].sum()) for p in places], pa.int64()) for name, values in (("n_best", best), ("count_sum", n))}
        return pa.table([sums[name] if name in sums else texts[name] for name in names], names)

    linked = aligned.where("places is not null").drop("pairs", "counts", *["groups"] * (not with_groups)).groupBy("block")
    return linked.cogroup(answers.groupBy("asker")).applyInArrow(add, result)
