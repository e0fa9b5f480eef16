"""Graded quality by ordinal regression on hashed words.

A cumulative-link model gives each text one latent value, the sum of shared weights of its distinct hashed features, and places
it between ordered thresholds. That yields the expected grade and the chance to reach the top grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.shingles import mix
from paddock.llm.text_units import UnitTable, slices_by_bytes

#: Features are hashed to 2 ** 18 weights.
FEATURE_BITS = 18
#: Rated texts that the model is fitted on, about.
RATED_TEXTS = 8000
#: Scripts that put no spaces between words.
_UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
#: A run in such a script, another word with its accents and vowel signs, or the signs between words.
_PARTS = regex.compile(rf"([{_UNSPACED}]++)|((?:(?![{_UNSPACED}])[\p{{L}}\p{{M}}\p{{N}}\u200c\u200d])++)|([^\p{{L}}\p{{M}}\p{{N}}\s\u200c\u200d]++)")
_REPEATED = regex.compile(r"(.)\1{3,}")


def _words(unit: str) -> list[tuple[str, str]]:
    """Each word of ``unit`` with the signs after it; the first also has those before it.

    Runs without spaces give all their sequences of two and of three characters.
    """
    plain = unit.strip()
    if plain.isascii() and plain.isalnum():
        return [(plain, "")]
    words, signs = [], [""]
    for run, word, marks in _PARTS.findall(unit):
        if marks:
            signs[-1] += marks
            continue
        found = [word] if word else [run[i : i + n] for n in (2, 3) for i in range(len(run) - n + 1)] or [run]
        signs += [""] * (len(found) - (not words))
        words += found
    return [*zip(words or [""], signs)]


class _WordTable:
    """Two hashed features for each word: the word, and the signs around it with its case."""

    def __init__(self):
        self._table = UnitTable(self._code)
        self._flat, self._used = np.empty((2, 1 << 16), np.int32), 0

    def _code(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not self._table._rows:
            self._used = 0
        names, counts = [], []
        for unit in units:
            found = _words(unit)
            counts.append(len(found))
            for word, marks in found:
                case = "A" if len(word) > 1 and word.isupper() else "a"
                marks = _REPEATED.sub(r"\1\1\1", marks) if len(marks) > 3 else marks
                names.append((hash_name(word.lower()), hash_name(f"{marks} {case}")))
        start, end = self._used, self._used + len(names)
        if end > self._flat.shape[1]:
            self._flat = np.concatenate([self._flat[:, :start], np.empty((2, end), np.int32)], axis=1)
        self._flat[:, start:end] = (mix(np.array(names, np.uint64).ravel()) >> np.uint64(64 - FEATURE_BITS)).reshape(-1, 2).T
        self._used = end
        counts = np.array(counts, np.int64)
        return start + np.cumsum(counts) - counts, counts

    def read(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each segment of ``texts``: features of its words, the texts that end or begin inside it, and how many of its
        words lie before each."""
        for rows, ends, units_before in self._table.read(texts):
            counts = self._table.field(1)[rows]
            sums = np.concatenate([[0], np.cumsum(counts)])
            places = np.repeat(self._table.field(0)[rows] - sums[:-1], counts) + np.arange(sums[-1])
            yield self._flat[:, places], ends, sums[units_before]


def hash_name(name: str) -> int:
    return int.from_bytes(name.encode(), "little") % 0xFFFFFFFFFFFFFFC5


_word_table = _WordTable()


def text_features(texts: pa.Array) -> list[np.ndarray]:
    """Distinct feature numbers of each text. One says how much the text repeats its words."""
    parts: list[list[np.ndarray]] = [[] for _ in range(len(texts) + 1)]
    doc = 0
    for features, ends, words_before in _word_table.read(texts):
        at = 0
        for end, stop in [*zip(ends.tolist(), words_before.tolist()), (None, features.shape[1])]:
            if stop > at:
                parts[doc].append(features[:, at:stop])
                at = stop
            doc = doc if end is None else min(end, len(texts))
    out = []
    for found in parts[:-1]:
        if not found:
            out.append(np.zeros(1, np.int64))
            continue
        words, signs = np.concatenate(found, axis=1)
        distinct, n = np.unique(words), len(words)
        again = int(10 * np.count_nonzero(words[1:] == words[:-1]) / n)
        out.append(np.unique(np.concatenate([distinct, signs, [1 + again, 20 + min(n, 100) // 10]])))
    return out


@dataclass
class OrdinalModel:
    """``P(grade <= k) = 1 / (1 + exp(value - thresholds[k]))``."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, features: list[np.ndarray]) -> np.ndarray:
        """Per text, the chance of each grade from 1 on to be reached."""
        value = np.array([self.weights[f].sum() for f in features])
        return 1 / (1 + np.exp(np.clip(self.thresholds[None] - value[:, None], -50, 50)))


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, steps: int = 300, ridge: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood by Adam over all texts at once, with a small ridge penalty."""
    size = np.array([len(f) for f in features])
    flat, docs = np.concatenate(features), np.repeat(np.arange(len(features)), size)
    top = int(grades.max(initial=1))
    shares = np.array([np.mean(grades <= k) for k in range(top)]).clip(0.001, 0.999)
    # Thresholds stay in order: a first one and positive steps between them.
    start = np.log(shares / (1 - shares))
    free = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 0.1))])
    state = np.concatenate([np.zeros(1 << FEATURE_BITS), free])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    each = np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, free = state[: 1 << FEATURE_BITS], state[1 << FEATURE_BITS :]
        cuts = np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
        value = np.bincount(docs, weights[flat], len(features))
        under = 1 / (1 + np.exp(np.clip(value[:, None] - cuts[None], -50, 50)))
        under = np.concatenate([np.zeros((len(value), 1)), under, np.ones((len(value), 1))], axis=1)
        slope = under * (1 - under)
        chance = np.maximum(under[each, grades + 1] - under[each, grades], 1e-9)
        upper, lower = slope[each, grades + 1] / chance, slope[each, grades] / chance
        by_cut = np.bincount(grades + 1, upper, top + 2)[1:-1] - np.bincount(grades, lower, top + 2)[1:-1]
        by_free = np.cumsum(by_cut[::-1])[::-1] * np.concatenate([[1.0], np.exp(free[1:])])
        by_weight = np.bincount(flat, (lower - upper)[docs], 1 << FEATURE_BITS)
        gradient = -np.concatenate([by_weight, by_free]) / len(grades)
        gradient[: 1 << FEATURE_BITS] += ridge * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        state = state - 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    free = state[1 << FEATURE_BITS :]
    cuts = np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
    return OrdinalModel(state[: 1 << FEATURE_BITS].astype(np.float32), cuts)


def drawn(ratings: DataFrame, rated_texts: int = RATED_TEXTS, id_col: str = "doc_id") -> DataFrame:
    """About ``rated_texts`` of the rated ids, each once. A hash of the id chooses them, so every run draws the same ones."""
    share = min(1.0, rated_texts / max(ratings.count(), 1))
    place = F.pmod(F.xxhash64(id_col, F.lit(11)), F.lit(1 << 30))
    return ratings.where(place < int(share * (1 << 30))).dropDuplicates([id_col])


def fit(rated: DataFrame, text_col: str = "text", grade_col: str = "grade") -> OrdinalModel:
    """Fit to all rows with a text and a grade (0, 1, ...). They are held in memory, so ``drawn`` should choose them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, 1):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(text_features(part.column(1)), pa.list_(pa.int64()))], ["grade", "features"]
                )

    known = rated.select(F.col(grade_col).cast("int").alias("grade"), F.col(text_col).alias("text")).dropna()
    rows = known.mapInArrow(read, "grade int, features array<long>").toArrow()
    if not len(rows):
        return OrdinalModel(np.zeros(1 << FEATURE_BITS, np.float32), np.zeros(1))
    features = [np.array(f, np.int64) for f in rows["features"].to_pylist()]
    return fit_ordinal(features, rows["grade"].to_numpy().astype(np.int64))


def grade(docs: DataFrame, model: OrdinalModel, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, expected_grade, top_probability, kept`` (at least ``least``).

    A null or empty text has the features of an empty one. Nothing is shuffled; repeated rows keep their rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, 1):
                reached = shared.value.at_least(text_features(part.column(1)))
                columns = [pa.array(reached.sum(axis=1)), pa.array(reached[:, -1]), pa.array(reached[:, -1] >= least)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "expected_grade", "top_probability", "kept"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, "doc_id long, expected_grade double, top_probability double, kept boolean")
