"""Exact copies of texts by an extendible-hash index on shared files.

An index entry stands for one distinct text. Its bucket follows from the leading bits of the text's hash: the
directory starts with one bucket and doubles while a bucket holds more entries than its capacity, so that
buckets stay even however the corpus grows. Tasks own ranges of keys; entries whose hashes collide are chained
and told apart by their bytes.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.rows import ROW, saved
from paddock.session import fresh_path

#: Most leading hash bits that the directory looks at; it has at most 2 ** 12 entries.
DIRECTORY_BITS = 12
BUCKET_ENTRIES = 1 << 16


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else unchanged.

    ``lower`` does this for texts whose other characters have no lower case of their own, and is much
    faster than ``translate``.
    """
    others = F.regexp_replace(text, r"[\x00-\x7F]+", "")
    return F.when(
        (F.octet_length(text) == F.length(text)) | (F.lower(others) == others), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def bucket_directory(counts: dict[int, int], capacity: int, bits: int = DIRECTORY_BITS) -> list[int]:
    """Bucket number for each value of the leading ``bits`` of a key, from the entries per value.

    Overfull buckets are split in two by their next bit. One that no bit can split stays; its entries are chained.
    """
    directory, buckets, ready = [0] * (1 << bits), [(0, 0)], 0
    while buckets:
        prefix, depth = buckets.pop()
        first, size = prefix << (bits - depth), 1 << (bits - depth)
        if depth < bits and sum(counts.get(v, 0) for v in range(first, first + size)) > capacity:
            buckets += [(prefix * 2 + 1, depth + 1), (prefix * 2, depth + 1)]
            continue
        directory[first : first + size] = [ready] * size
        ready += 1
    return directory


def _prefix(key: str) -> Column:
    """The leading bits of ``key``, by which the directory names its bucket."""
    return F.shiftrightunsigned(key, 64 - DIRECTORY_BITS).cast("int").alias("prefix")


def build_index(docs: DataFrame, path: str, capacity: int = BUCKET_ENTRIES) -> None:
    """Write the index of ``docs`` (``doc_id, text``) to ``path``.

    The folder ``directory`` has the ``bucket`` of each ``prefix`` of a key. Those in ``entries`` have
    ``bucket, key, text_sha256, keep_id, group_size``. Copies are combined inside each task before
    texts are shuffled, so a text that a third of all rows share costs no more than others.
    """
    spark = docs.sparkSession
    text = docs.select("doc_id", lower_ascii(F.col("text")).alias("text"))
    distinct = text.groupBy(F.xxhash64("text").alias("key"), "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    entries = saved(
        distinct.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "index-entries"
    )
    counts = {r.prefix: r["count"] for r in entries.groupBy(_prefix("key")).count().collect()}
    buckets = F.split(F.lit(",".join(map(str, bucket_directory(counts, capacity)))), ",")
    directory = spark.range(1).select(F.posexplode(buckets.cast("array<int>")).alias("prefix", "bucket"))
    directory.coalesce(1).write.parquet(f"{path}/directory")
    (
        _with_buckets(entries, path)
        .repartitionByRange("bucket", "key")
        .sortWithinPartitions("bucket", "key")
        .write.parquet(f"{path}/entries")
    )


def _with_buckets(keyed: DataFrame, path: str) -> DataFrame:
    """``keyed`` with the ``bucket`` that the directory of the index in ``path`` gives for each key."""
    directory = keyed.sparkSession.read.parquet(f"{path}/directory")
    return keyed.select("*", _prefix("key")).join(F.broadcast(directory), "prefix").drop("prefix")


def find_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None
) -> DataFrame:
    """One row per document: ``_row_number, doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z. The row with the largest id of a group stays;
    of repeated rows with that id, the first. A null text counts as empty; a null id is less than any other.
    ``row_col`` names stored row numbers; without it, rows are numbered here.
    """
    spark = docs.sparkSession
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    rows = docs.select(
        row.alias(ROW), F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    path = fresh_path(spark, "text-index")
    build_index(rows.drop(ROW), path)
    text = lower_ascii(F.col("text"))
    keyed = saved(
        rows.select(ROW, "doc_id", text.alias("text")).select(
            ROW, "doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256")
        ),
        "keyed-rows",
    )
    return look_up(spark, keyed, path)


def look_up(spark: SparkSession, keyed: DataFrame, path: str) -> DataFrame:
    """Groups of the rows of ``keyed`` by the index in ``path``: its directory names the bucket that has a row's entry."""
    found = _with_buckets(keyed, path).join(spark.read.parquet(f"{path}/entries"), ["bucket", "key", "text_sha256"])
    largest = keyed.groupBy("key", "text_sha256", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id")).agg(
        F.min(ROW).alias("first"), F.count("*").alias("n")
    )
    repeated = largest.where("n > 1").select("first", F.lit(True).alias("is_first"), "key", "text_sha256", "id")
    again = F.coalesce("doc_id", F.lit(-(1 << 63)))
    same = (
        (found["key"] == repeated["key"])
        & (found["text_sha256"] == repeated["text_sha256"])
        & (again == repeated["id"])
    )
    return found.join(repeated, same, "left").select(
        ROW,
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("first").isNull() | (F.col("first") == F.col(ROW)))).alias(
            "kept"
        ),
        found["text_sha256"],
    )
