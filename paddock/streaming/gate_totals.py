"""Running totals of the severity gate over scan documents that arrive over time.

Each document's results are exploded and marked kept or not; the totals are one global
streaming aggregation whose state (two numbers) lives in the checkpoint, so a
document taken once is never counted again after a restart and none is skipped. After
every micro-batch the full totals row replaces the status table, which makes a replayed
batch harmless.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paddock.functions.severity import DEFAULT_THRESHOLD
from paddock.operators import findings
from paddock.sources.tables import overwrite_table, read_table


def gate_totals_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    threshold: str | None = DEFAULT_THRESHOLD,
    files_per_batch: int | None = None,
    source_col: str = "path",
    document_key: str | None = None,
) -> DataFrame:
    """Streaming totals (files_scanned, findings, failed) over Parquet documents in ``landing``.

    With ``files_per_batch`` a micro-batch takes at most that many new files. With
    ``document_key`` a document delivered again under the same key is counted once; the
    keys seen are kept in the stream's state, which grows with the number of documents.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    docs = reader.parquet(landing)
    if document_key:
        docs = docs.dropDuplicates([document_key])
    return findings.gate_totals(findings.document_results(docs, threshold, (source_col,)))


def update_gate_totals(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    status_table: str,
    checkpoint: str,
    threshold: str | None = DEFAULT_THRESHOLD,
    files_per_batch: int | None = None,
    location_root: str | None = None,
    document_key: str | None = None,
) -> DataFrame:
    """Take the documents not yet counted, publish the totals after each batch, then stop.

    Rerun it when new documents arrive; the checkpoint carries the totals across runs.
    Returns the status table.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        overwrite_table(batch, status_table, location_root=location_root)

    try:
        query = (
            gate_totals_stream(spark, landing, schema, threshold, files_per_batch, document_key=document_key)
            .writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(publish)
            .trigger(availableNow=True)
            .start()
        )
    except AnalysisException as err:
        # A landing folder that does not exist yet means that nothing has arrived.
        if "PATH_NOT_FOUND" not in str(err):
            raise
    else:
        query.awaitTermination()
    if not spark.catalog.tableExists(status_table):
        # No document has arrived yet: the gate has scanned nothing and passes.
        empty = spark.createDataFrame([(0, 0, False)], "files_scanned long, findings long, failed boolean")
        overwrite_table(empty, status_table, location_root=location_root)
    # Batches replace the table from the stream's own session; drop any cached listing.
    spark.catalog.refreshTable(status_table)
    return read_table(spark, status_table, ["files_scanned", "findings", "failed"])
