"""Incremental silver: race rows appended to bronze flow on to silver as they arrive.

The bronze race table written by ``races_ingest`` is read as a stream (its file-sink log
lists exactly the committed files), each micro-batch is joined to the bronze circuits
(a stream-static join) and given the silver labels, and the rows are appended to a
silver table through the Parquet file sink, exactly once across restarts. The circuits
are taken as they are when the stream starts, so start it again (each call to
``update_silver`` does) after the circuits table is replaced. A correction to a circuit
reaches only races that arrive after it; the full refresh rebuilds silver as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paddock.plans.racing.layers import silver
from paddock.schemas import BRONZE_CIRCUITS_COLUMNS, SILVER_COLUMNS
from paddock.sources.tables import ensure_schema, namespace_of, read_table


def silver_stream(
    spark: SparkSession, races_table: str, circuits_table: str, as_of: dt.date | None = None
) -> DataFrame:
    """Silver rows of the race rows appended to ``races_table`` from now on."""
    races = spark.readStream.table(races_table)
    circuits = read_table(spark, circuits_table, BRONZE_CIRCUITS_COLUMNS)
    return silver(races, circuits, as_of)


def update_silver(
    spark: SparkSession,
    races_table: str,
    circuits_table: str,
    silver_table: str,
    checkpoint: str,
    as_of: dt.date | None = None,
    location_root: str | None = None,
) -> DataFrame:
    """Append silver rows for the bronze race rows not yet taken, then stop; returns silver."""
    ensure_schema(spark, namespace_of(silver_table), location_root)
    query = (
        silver_stream(spark, races_table, circuits_table, as_of)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .toTable(silver_table)
    )
    query.awaitTermination()
    # The stream appended files from its own session; drop any cached listing.
    spark.catalog.refreshTable(silver_table)
    return read_table(spark, silver_table, SILVER_COLUMNS)
