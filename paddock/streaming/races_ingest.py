"""Incremental ingest of delivered races CSV files into the bronze races table.

Structured Streaming's file source notes every file it has taken in the checkpoint, and
the Parquet file sink commits each micro-batch in the table folder's ``_spark_metadata``
log, so every file is appended exactly once, also across stops and restarts. A resent
file is a new file and is appended again. ``current_timestamp()`` in a streaming query is
the instant of the micro-batch, so ``ingestion_date`` tells which batch took a row.

The table and its checkpoint belong together. A table that was written otherwise has no commit
log, and one begun by the stream would hide its rows; such a table is refused.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from paddock.plans.racing.layers import bronze_races
from paddock.schemas import BRONZE_RACES_COLUMNS, CSV_OPTIONS, RACES_CSV
from paddock.sources.tables import ensure_schema, namespace_of, quote, read_table

# Bronze race rows as the stream writes them, for an ingest that has taken no file yet.
BRONZE_RACES_SCHEMA = (
    "race_id int, race_year int, round int, circuit_id int, name string, ingestion_date timestamp"
)


def race_file_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Bronze race rows of the CSV files under ``landing``, as they arrive.

    Files are parsed as the batch ingest parses them: header skipped, fields by position,
    bad fields null. With ``files_per_batch`` a micro-batch takes at most that many new
    files; by default it takes all that have arrived.
    """
    reader = (
        spark.readStream.schema(RACES_CSV)
        .option("header", True)
        .options(**CSV_OPTIONS)
        .option("recursiveFileLookup", True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return bronze_races(reader.csv(landing)).select(*BRONZE_RACES_COLUMNS)


def _refuse_foreign_table(spark: SparkSession, table: str) -> None:
    """Raise an error if ``table`` exists without the commit log of a stream."""
    if not spark.catalog.tableExists(table):
        return
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").where("col_name = 'Location'").first()
    log = spark._jvm.org.apache.hadoop.fs.Path(f"{details.data_type}/_spark_metadata")
    if not log.getFileSystem(spark._jsc.hadoopConfiguration()).exists(log):
        raise ValueError(f"{table} was not written by this stream, which would hide its rows; drop it or name another table")


def ingest_new_race_files(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    location_root: str | None = None,
) -> DataFrame:
    """Append the race files not yet taken to ``table`` (laid out by season), then stop.

    Runs until every file present at the start has been taken, in batches of at most
    ``files_per_batch`` files when given; rerun it when new files arrive. Returns the table. A table
    that a batch job wrote is refused with a ValueError.
    """
    ensure_schema(spark, namespace_of(table), location_root)
    _refuse_foreign_table(spark, table)
    try:
        query = (
            race_file_stream(spark, landing, files_per_batch)
            .writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .partitionBy("race_year")
            .trigger(availableNow=True)
            .toTable(table)
        )
    except AnalysisException as err:
        # A landing folder that does not exist yet means that nothing has arrived.
        if "PATH_NOT_FOUND" not in str(err):
            raise
    else:
        query.awaitTermination()
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], BRONZE_RACES_SCHEMA)
    # The stream appended files from its own session; drop any cached listing.
    spark.catalog.refreshTable(table)
    return read_table(spark, table, BRONZE_RACES_COLUMNS)
