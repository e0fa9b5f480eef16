"""Row identity for operators that decide about documents apart from their texts.

Ids of documents may repeat, so decisions are kept by row. How files are dealt to tasks can change from one scan to
the next, and with it a row's place in the scan. Rows are therefore numbered once and stored with their numbers, or, if they
come straight from Parquet files, by their file and their place in it, which no scan changes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import fresh_path

ROW = "_row_number"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` written to shared storage with the number of each row as ``_row_number``."""
    return saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-rows")


def numbered_in_files(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of each row as ``_row_number``, made of its file and its place there, so nothing is copied.

    ``docs`` has to be as it was read: a join or an explosion would repeat numbers. Rows that aren't from Parquet files are
    stored by ``numbered``.
    """
    path, place = F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place")
    try:
        placed = docs.select("*", path, place)
    except AnalysisException:
        return numbered(docs)
    # One row a file, however many rows there are.
    files = docs.select(path).distinct().select("_file", (F.row_number().over(Window.orderBy("_file")) - 1).cast("long").alias("_nth"))
    number = F.shiftleft("_nth", 36) + F.col("_place")
    rows = placed.join(F.broadcast(saved(files, "files")), "_file")
    return rows.select(*docs.columns, number.alias(ROW))


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows``, as they were numbered here, without those numbered in ``dropped`` and without the numbers."""
    return rows.join(dropped.select(ROW), ROW, "left_anti").drop(ROW)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to shared storage and read back, which cuts its lineage."""
    path = fresh_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
