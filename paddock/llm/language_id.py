"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model of the characters of its words. The models share one sorted array of
hashed character sequences per order, with a column of probabilities for each language. A text is given the language whose
model needs the least information per character, and is rejected when even that is far more than the language's own texts need.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.shingles import mix
from paddock.llm.text_units import UnitTable, slices_by_bytes

ORDER = 4
UNDETERMINED = "und"
#: Texts of each language that a model is fitted on, about; a fifth of them set the rejection limits.
TEXTS_PER_LANGUAGE = 1500
_DISCOUNT = 0.75
_EDGE = "\x02"


def _letters(unit: str) -> str:
    return "".join([c for c in unit.lower() if c.isalpha()])


def _hashed(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` characters that end at each place from ``order - 1`` on."""
    total = np.full(len(codes) - order + 1, order, np.uint64)
    for i in range(order):
        total = mix(total + codes[i : len(codes) - order + 1 + i])
    return total


def _hash_text(grams: list[str], order: int) -> np.ndarray:
    codes = np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32).astype(np.uint64)
    return _hashed(codes, order)[::order] if order else np.full(len(grams), mix(np.zeros(1, np.uint64))[0])


class LanguageModels:
    """Models of several languages, from the counts of their character sequences of length ``ORDER``."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        self.languages = sorted(counts)
        self.limits = np.full(len(self.languages), np.inf)
        self._grams: list[tuple[np.ndarray, np.ndarray]] = []
        self._backoff: list[tuple[np.ndarray, np.ndarray]] = []
        levels = {lang: {ORDER: dict(c)} for lang, c in counts.items()}
        for lang in self.languages:  # lower orders count the characters that a sequence follows
            for order in range(ORDER - 1, 0, -1):
                lower: dict[str, int] = defaultdict(int)
                for gram in levels[lang][order + 1]:
                    lower[gram[1:]] += 1
                levels[lang][order] = lower
        alphabet = {g for lang in self.languages for g in levels[lang][1]}
        self._unseen = 1.0 / (len(alphabet) + 1000)
        below: dict[str, np.ndarray] = {}
        for order in range(1, ORDER + 1):
            grams = sorted({g for lang in self.languages for g in levels[lang][order]})
            contexts = sorted({g[:-1] for g in grams})
            row = {c: i for i, c in enumerate(contexts)}
            totals, kinds = np.zeros((2, len(contexts), len(self.languages)))
            found = np.zeros((len(grams), len(self.languages)))
            for k, lang in enumerate(self.languages):
                seen = levels[lang][order]
                for i, gram in enumerate(grams):
                    if n := seen.get(gram, 0):
                        found[i, k] = n
                        totals[row[gram[:-1]], k] += n
                        kinds[row[gram[:-1]], k] += 1
            weights = np.where(totals > 0, _DISCOUNT * kinds / np.maximum(totals, 1), 1.0)
            at = np.array([row[g[:-1]] for g in grams])
            lower = np.array([below[g[1:]] for g in grams]) if order > 1 else self._unseen
            chance = np.maximum(found - _DISCOUNT, 0) / np.maximum(totals[at], 1) + weights[at] * lower
            below = dict(zip(grams, chance))
            self._grams.append(self._sorted(_hash_text(grams, order), chance))
            self._backoff.append(self._sorted(_hash_text(contexts, order - 1), weights))
        self._words: UnitTable | None = None

    @staticmethod
    def _sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        return keys[order], values[order].astype(np.float32)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_words": None}

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
        return at, table[0][at] == keys

    def _bits(self, units: list[str]) -> tuple[np.ndarray, ...]:
        """Letters of each unit, and the information each language needs for its letters and its end."""
        words = [_letters(u) for u in units]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        steps = np.where(sizes > 0, sizes + 1, 0)
        edge = _EDGE * (ORDER - 1)
        text = "".join([f"{edge}{w}{_EDGE}" for w in words if w])
        bits = np.zeros((len(words) + 1, len(self.languages)))
        if text:
            codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
            spans = steps[steps > 0] + ORDER - 1
            begins = np.cumsum(spans) - spans + ORDER - 1
            places = np.repeat(begins - (np.cumsum(spans - ORDER + 1) - (spans - ORDER + 1)), spans - ORDER + 1)
            places = places + np.arange(len(places))
            chance = np.full((len(places), len(self.languages)), self._unseen, np.float32)
            for order in range(1, ORDER + 1):
                at, known = self._find(self._grams[order - 1], _hashed(codes, order)[places - order + 1])
                if order > 1:
                    context = _hashed(codes, order - 1)[places - order + 1]
                    where, seen = self._find(self._backoff[order - 1], context)
                    chance *= np.where(seen[:, None], self._backoff[order - 1][1][where], 1)
                else:
                    chance *= self._backoff[0][1][0]
                chance = np.where(known[:, None], self._grams[order - 1][1][at], chance)
            sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(-np.log2(chance), axis=0, dtype=np.float64)])
            ends = np.cumsum(steps)
            bits[:-1] = sums[ends] - sums[ends - steps]
        return (steps, *bits[:-1].T)

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Characters of each text that count, and the bits per character that each language needs."""
        if self._words is None:
            self._words = UnitTable(self._bits)
        size, n = np.zeros(len(texts) + 1), len(self.languages)
        before, total = np.zeros((len(texts) + 1, n + 1)), np.zeros(n + 1)
        for rows, ends, units_before in self._words.read(texts):
            for k in range(n + 1):
                sums = np.concatenate([[0], np.cumsum(self._words.field(k)[rows], dtype=np.float64)])
                before[ends, k] = total[k] + sums[units_before]
                total[k] += sums[-1]
        size, bits = np.diff(before[:, 0]), np.diff(before[:, 1:], axis=0)
        return size, bits / np.maximum(size, 1)[:, None]


def fit(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, text_col: str = "text", lang_col: str = "lang") -> LanguageModels:
    """Fit the models to a random sample of ``labelled`` with about ``texts_per_language`` texts of each language."""
    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    known = known.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModels({UNDETERMINED: {_EDGE * ORDER: 1}})
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, texts_per_language / n))) for k, n in sizes.items()])
    sample = known.where(F.rand(7) < share).withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(5)))
    words = sample.where("draw > 0").select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    counted = words.where("word <> ''").groupBy("lang", "word").count()
    edge = _EDGE * (ORDER - 1)
    padded = F.concat(F.lit(edge), "word", F.lit(_EDGE))
    places = F.sequence(F.lit(1), F.length("word") + 1)
    grams = counted.select("lang", "count", F.explode(F.transform(places, lambda i: F.substring(padded, i, F.lit(ORDER)))).alias("gram"))
    counts: dict[str, dict[str, int]] = {lang: {_EDGE * ORDER: 1} for lang in sizes}
    for r in grams.groupBy("lang", "gram").agg(F.sum("count").alias("n")).toLocalIterator():
        counts[r.lang][r.gram] = r.n
    models = LanguageModels(counts)
    _set_limits(models, sample.where("draw = 0"))
    return models


def _set_limits(models: LanguageModels, sample: DataFrame) -> None:
    """Accept what is within the spread of each language's own texts that the models haven't seen."""

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, bits = models.measure(batch.column(1))
            own = np.array([models.languages.index(lang) for lang in batch.column(0).to_pylist()], np.int64)
            values = bits[np.arange(len(own)), own]
            yield pa.RecordBatch.from_pydict({"lang": batch.column(0), "size": size, "bits": values})

    rows = sample.select("lang", "text").mapInArrow(needed, "lang string, size double, bits double").where("size >= 50")
    for r in rows.groupBy("lang").agg(F.avg("bits").alias("mean"), F.stddev_pop("bits").alias("spread")).collect():
        models.limits[models.languages.index(r.lang)] = r["mean"] + max(8 * r.spread, r["mean"])


def identify(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score, accepted, bits`` (per character).

    ``score`` is the chosen language's share of belief, from 0 to 1. A text that is null or has no letter is ``und`` with score 0
    and not accepted. Short texts may stray further from their language before they are rejected. Nothing is shuffled;
    repeated rows keep their rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, 1):
                best, score, accepted, bits = judge(shared.value, part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(best, pa.string()), pa.array(score), pa.array(accepted), pa.array(bits)],
                    ["doc_id", "lang_pred", "score", "accepted", "bits"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean, bits double")


def accepted_documents(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that no language accepts; columns stay as they are."""
    shared, column = docs.sparkSession.sparkContext.broadcast(models), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, column):
                yield part.filter(pa.array(judge(shared.value, part.column(column))[2]))

    return docs.mapInArrow(keep, docs.schema)


def judge(models: LanguageModels, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Language, score, acceptance and bits per character of each text."""
    size, bits = models.measure(texts)
    best = bits.argmin(axis=1) if len(bits) else np.empty(0, np.int64)
    least = bits[np.arange(len(bits)), best]
    odds = np.exp2(-(bits - least[:, None]) * np.minimum(size, 60)[:, None])
    slack = np.sqrt(np.maximum(400 / np.maximum(size, 1), 1))
    some = size > 0
    names = [models.languages[k] if ok else UNDETERMINED for k, ok in zip(best.tolist(), some.tolist())]
    return names, np.where(some, 1 / odds.sum(axis=1), 0.0), some & (least <= models.limits[best] * slack), least
