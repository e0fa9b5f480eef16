"""From collected documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns them with the same columns; the last one returns the
pieces of documents in their sequences. Between stages the documents are written to shared storage, so a lost executor
costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import exact_dedup, jaccard_join, language_id, packing, personal_data
from paddock.llm.jobs import tokenizer_file
from paddock.llm.rows import ROW, numbered_in_files, without_rows
from paddock.session import fresh_path
from paddock.sources.delivered import load


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages that the labelled ones have."""
    return language_id.accepted_documents(docs, language_id.fit(docs))


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all documents whose texts differ at most in the case of A-Z."""
    rows = numbered_in_files(docs)
    return without_rows(rows, exact_dedup.find_copies(rows, row_col=ROW).where(~F.col("kept")))


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    rows = numbered_in_files(docs)
    groups = jaccard_join.similar_groups(rows, words=5, percent=80, row_col=ROW)
    return without_rows(rows, groups.where(F.col(ROW) != F.col("component")))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return personal_data.redact(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences of up to 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 0)


STAGES = [
    ("language", known_language),
    ("equal texts", one_of_equal_texts),
    ("similar texts", one_of_similar_texts),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from the delivered documents to packed sequences."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
