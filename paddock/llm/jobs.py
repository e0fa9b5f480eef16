"""Jobs over the delivered tables: functions of (spark, tables_dir) with production settings.

Tokenizer files are taken from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    duckdb_bpe,
    exact_dedup,
    host_rules,
    jaccard_join,
    language_id,
    ordinal_quality,
    packing,
    token_alignment,
    token_counts,
    wavelet_tokens,
)
from paddock.llm import personal_data as pii
from paddock.llm.rows import ROW, numbered_in_files
from paddock.session import fresh_path
from paddock.sources.delivered import load


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as wavelet-matrix files and read each document's place and checksum back."""
    path = fresh_path(spark, "token-files")
    docs = load(spark, tables_dir, "documents")
    wavelet_tokens.write_token_blocks(docs, tokenizer_file("word_bpe_49k.json"), 1, path)
    return wavelet_tokens.read_documents(spark, path)


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure all documents and keep those that pass the rules for documents and hosts."""
    return host_rules.judge(load(spark, tables_dir, "documents")).drop("failing_host_rules")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of up to 1,024 tokens."""
    return packing.pack_documents(load(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 0)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share at least 90 % of their three-word shingles."""
    found = jaccard_join.similar_groups(numbered_in_files(load(spark, tables_dir, "documents")), words=3, percent=90, row_col=ROW)
    return found.select("doc_id", "n_shingles", "component_id")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find documents with equal texts and the one of each group that stays."""
    found = exact_dedup.find_copies(load(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every document's tokens and mark those over 2,048."""
    return token_counts.count_tokens(load(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2048)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode it again, with digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return duckdb_bpe.encode_and_decode(load(spark, tables_dir, "documents"), ranks)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in all documents.

    Span lists are written ``kind:start:end``, joined by commas.
    """
    found = pii.find_personal_data(load(spark, tables_dir, "documents"))
    kinds = F.array(*map(F.lit, pii.KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{pii.KINDS[kind]}")

    counts = [number(kind) for kind in range(len(pii.KINDS))]
    return found.select("doc_id", *counts, F.sha2(listed("sure"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def _held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def language_models(docs: DataFrame) -> language_id.LanguageModels:
    """Models of the languages in ``docs``, fitted without the documents that are held out."""
    return language_id.fit(docs.where(~F.coalesce(_held_out(), F.lit(False))))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language by models of the documents that aren't held out."""
    docs = load(spark, tables_dir, "documents")
    found = language_id.identify(docs, language_models(docs))
    held_out = F.coalesce(_held_out(), F.lit(False)).alias("held_out")
    return found.select("doc_id", held_out, "lang_pred", "score", "accepted")


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade every document: 0 is toxic, 1 poor and 2 good, as rated in the labels."""
    docs, labels = load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels")
    rated = labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2).alias("grade"))
    # The drawn ratings are few whatever the size of the tables, so the documents stay where they are.
    model = ordinal_quality.fit(docs.select("doc_id", "text").join(F.broadcast(ordinal_quality.drawn(rated)), "doc_id"))
    return ordinal_quality.grade(docs, model)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align a byte-level and a piece vocabulary on every document."""
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return token_alignment.align(load(spark, tables_dir, "documents"), *paths)
