"""Stored tables that hold the latest version of each key while deliveries arrive in any order.

A table is laid out in shards of neighbouring keys. New records have new keys and come in key order, so a batch touches few
shards beside those in which its corrections lie. Only these are read, merged and written, to a new folder; then the
catalog lets their partitions read it. A stop at any point leaves every shard whole. The batch is then taken again, which changes
nothing that was merged before: the latest version of the latest versions is the same row. So neither the split into
batches nor their order matters, nor whether a delivery comes twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators.versions import NUMBER, latest_versions
from paddock.sources.tables import ensure_schema, namespace_of, point_partitions, quote, read_table

SHARD = "shard"


@dataclass(frozen=True)
class CurrentTable:
    """The table ``name`` with the latest delivery of each ``key``, its files below ``folder``.

    ``keys_per_shard`` bounds what a late correction makes a batch rewrite. Folders that no partition reads any more stay until the
    owner of ``folder`` clears them, since queries that began earlier may still read them.
    """

    name: str
    key: str
    folder: str
    keys_per_shard: int = 1_000_000

    def create(self, spark: SparkSession, schema: T.StructType, location_root: str | None = None) -> None:
        """Create the empty table unless it exists. ``schema`` is that of the deliveries."""
        ensure_schema(spark, namespace_of(self.name), location_root)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        place = self.folder.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quote(self.name)} ({columns}, {SHARD} string) USING parquet "
            f"PARTITIONED BY ({SHARD}) LOCATION '{place}'"
        )

    def merge(self, batch: DataFrame) -> list[str]:
        """Take deliveries into the table; returns the shards that were written anew.

        Deliveries with a null key replace nothing and are all kept, each under its own number.
        """
        spark, size = batch.sparkSession, self.keys_per_shard
        by_key, by_number = F.expr(f"`{self.key}` div {size}"), F.expr(f"`{NUMBER}` div {size}")
        shard = F.coalesce(F.concat(F.lit("keys"), by_key), F.concat(F.lit("rows"), by_number))
        new = batch.withColumn(SHARD, shard)
        touched = [r[SHARD] for r in new.select(SHARD).distinct().collect()]  # names of shards, not rows
        if touched:
            held = spark.table(self.name).where(F.col(SHARD).isin(touched))
            rows = latest_versions(held.unionByName(new), self.key)
            folder = f"{self.folder}/{uuid4().hex}"
            rows.hint("rebalance", SHARD).write.partitionBy(SHARD).parquet(folder)
            point_partitions(spark, self.name, SHARD, touched, folder)
        return touched

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows, in the columns of the deliveries."""
        spark.catalog.refreshTable(self.name)  # batches change it from the stream's own session
        return read_table(spark, self.name).drop(SHARD)


def take_deliveries(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    table: CurrentTable,
    checkpoint: str,
    files_per_batch: int | None = None,
    location_root: str | None = None,
    after_batch: Callable[[SparkSession, list[str]], None] | None = None,
) -> None:
    """Take the delivered Parquet files not yet taken into ``table``, batch by batch, then stop.

    ``checkpoint`` holds what was taken, so the next call goes on from there, also after a failure. ``after_batch`` is called with the
    shards that a batch changed; a batch counts as taken only once it returns.
    """
    table.create(spark, schema, location_root)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def take(batch: DataFrame, batch_id: int) -> None:
        touched = table.merge(batch)
        if after_batch:
            after_batch(batch.sparkSession, touched)

    query = reader.parquet(landing).writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)
    query.trigger(availableNow=True).start().awaitTermination()
