"""Byte-level BPE by recursive queries, and back.

Each task keeps a DuckDB connection in memory that holds the merge table. New words of its texts
become token-position rows, one byte each. A recursive query joins neighbouring tokens with the
merge table and contracts the leftmost pair of lowest rank in every word, until no pair is left
to merge; ordered aggregation then gives the ids and, from the ids, the bytes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.text_units import UnitTable, slices_by_bytes

#: How texts are split before merging, as the vocabulary's description gives it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words that go through one recursive query; bounds its rows.
WORDS_PER_QUERY = 50_000
#: The recursion takes one pass for each merge of the longest word, so a longer word (none is found in
#: prose) is encoded by the tiktoken library by the same rule.
LONGEST_WORD = 256

_MERGED_WORDS = """
WITH RECURSIVE state(pass, word, place, token) AS (
    SELECT 0, word, place, token FROM letters
    UNION ALL
    (WITH neighbours AS (
        SELECT pass, word, place, token,
               lag(place) OVER in_word AS place_before,
               lead(token) OVER in_word AS token_after
        FROM state WINDOW in_word AS (PARTITION BY word ORDER BY place)
    ), lowest AS (
        SELECT word, min(merged * 512 + place) AS pair
        FROM neighbours JOIN merges ON token = left_token AND token_after = right_token
        GROUP BY word
    )
    SELECT pass + 1, word, place, CASE WHEN place = pair % 512 THEN pair // 512 ELSE token END
    FROM neighbours JOIN lowest USING (word)
    WHERE place_before IS NULL OR place_before <> pair % 512)
), finished AS (
    SELECT word, place, token FROM state JOIN (SELECT word, max(pass) AS pass FROM state GROUP BY word) USING (word, pass)
)
SELECT word, count(*) AS tokens, string_agg(token, ',' ORDER BY place) AS ids
FROM finished GROUP BY word ORDER BY word
"""

_DECODED_WORDS = """
SELECT word, string_agg(hex, '' ORDER BY place) AS hex
FROM (SELECT word, unnest(ids) AS token, generate_subscripts(ids, 1) AS place FROM coded)
JOIN vocabulary USING (token) GROUP BY word ORDER BY word
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file; a token's rank is its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RecursiveBpe:
    """Encodes and decodes texts with one rank file."""

    def __init__(self, ranks_path: str, split_pattern: str = SPLIT_PATTERN):
        import duckdb
        import regex

        ranks = read_ranks(ranks_path)
        self._ranks, self._pattern, self._split = ranks, split_pattern, regex.compile(split_pattern)
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self._db = duckdb.connect(":memory:", config={"threads": 1, "memory_limit": "400MB"})
        pairs = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self._table("merges", dict(zip(("left_token", "right_token", "merged"), np.array(pairs, np.int64).T)))
        self._table("vocabulary", {"token": list(ranks.values()), "hex": [t.hex() for t in ranks]})
        self._words: dict[str, tuple[int, str, bytes]] = {}
        self._texts: list[str] = []
        self._bytes: list[bytes] = []
        self.table = UnitTable(self._code)

    def _table(self, name: str, columns: dict) -> None:
        incoming = pa.table(columns)
        self._db.register("incoming", incoming)
        self._db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM incoming")
        self._db.unregister("incoming")

    def encode_words(self, words: list[bytes]) -> list[str]:
        """The ids of each word, joined by commas."""
        out: list[str] = [""] * len(words)
        merged = []
        for i, word in enumerate(words):
            if word in self._ranks:
                out[i] = str(self._ranks[word])
            elif len(word) > LONGEST_WORD:
                out[i] = ",".join(map(str, self._library().encode_ordinary(word.decode())))
            else:
                merged.append(i)
        for first in range(0, len(merged), WORDS_PER_QUERY):
            some = merged[first : first + WORDS_PER_QUERY]
            sizes = np.array([len(words[i]) for i in some])
            letters = np.frombuffer(b"".join([words[i] for i in some]), np.uint8)
            places = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            self._table(
                "letters", {"word": np.repeat(np.arange(len(some)), sizes), "place": places, "token": self._byte_ids[letters]}
            )
            for i, ids in zip(some, self._db.sql(_MERGED_WORDS).to_arrow_table()["ids"].to_pylist()):
                out[i] = ids
        return out

    @lru_cache(maxsize=1)
    def _library(self):
        import tiktoken

        return tiktoken.Encoding("ranks", pat_str=self._pattern, mergeable_ranks=self._ranks, special_tokens={})

    def decode_words(self, ids: list[str]) -> list[bytes]:
        """The bytes that each comma-joined list of ids stands for."""
        out: list[bytes] = []
        for first in range(0, len(ids), WORDS_PER_QUERY):
            some = ids[first : first + WORDS_PER_QUERY]
            self._table("coded_text", {"word": np.arange(len(some)), "ids": some})
            self._db.execute(
                "CREATE OR REPLACE TEMP TABLE coded AS SELECT word, string_split(ids, ',')::BIGINT[] AS ids FROM coded_text"
            )
            out += [bytes.fromhex(h) for h in self._db.sql(_DECODED_WORDS).to_arrow_table()["hex"].to_pylist()]
        return out

    def _code(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes units of text: the words inside each, split by the pattern."""
        if not self.table._rows:
            self._texts, self._bytes = [], []
        split = [self._split.findall(u) for u in units]
        words = list(dict.fromkeys([w for ws in split for w in ws]))
        ids = self.encode_words([w.encode() for w in words])
        coded = dict(zip(words, zip(ids, self.decode_words(ids))))
        first = len(self._texts)
        for ws in split:
            self._texts.append(",".join([coded[w][0] for w in ws]))
            self._bytes.append(b"".join([coded[w][1] for w in ws]))
        counts = np.array([t.count(",") + 1 for t in self._texts[first:]], np.int64)
        return first + np.arange(len(units)), counts

    def digests(self, texts: pa.Array) -> tuple[np.ndarray, list[str], list[str]]:
        """For each text: its number of tokens, the SHA-256 of its ids (decimal, joined by commas)
        and the SHA-256 of the bytes that the ids decode to."""
        counts = np.zeros(len(texts), np.int64)
        hashes = [(hashlib.sha256(), hashlib.sha256()) for _ in range(len(texts))]
        doc = 0  # the text that the next unit belongs to
        for rows, ends, units_before in self.table.read(texts):
            tokens = np.concatenate([[0], np.cumsum(self.table.field(1)[rows])])
            rows, at = self.table.field(0)[rows].tolist(), 0
            for end, stop in [*zip(ends.tolist(), units_before.tolist()), (len(texts), len(rows))]:
                if stop > at:
                    ids, raw = hashes[doc]
                    some = rows[at:stop]
                    ids.update(("," * bool(counts[doc]) + ",".join([self._texts[r] for r in some])).encode())
                    raw.update(b"".join([self._bytes[r] for r in some]))
                    counts[doc] += tokens[stop] - tokens[at]
                    at = stop
                doc = min(end, len(texts) - 1) if end < len(texts) else doc
        return counts, [a.hexdigest() for a, _ in hashes], [b.hexdigest() for _, b in hashes]


_open: dict[str, RecursiveBpe] = {}


def encode_and_decode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The second digest equals that of the text itself, which proves the round trip. Nothing is
    shuffled. A null text counts as empty; repeated rows keep their rows; other columns are ignored.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if ranks_path not in _open:
            _open[ranks_path] = RecursiveBpe(ranks_path)
        for batch in batches:
            for part in slices_by_bytes(batch, 1):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, _open[ranks_path].digests(part.column(1)))],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(code, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
