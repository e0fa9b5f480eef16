"""The gold season summary kept current while deliveries of races and circuits arrive.

A correction can take a race back from a season or a circuit, and then a greatest or least value may have to give way to the next one,
which no running maximum remembers. So the races are counted for each season and circuit, shard by shard of the current
races. A batch counts its own shards anew; the summary is made of these counts and the current circuits, both of which are
small beside the races.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions import labels
from paddock.operators.cleanse import after_year
from paddock.operators.join import join_on_key
from paddock.operators.summaries import season_summary
from paddock.plans.racing.layers import CIRCUIT_RENAMES, FIRST_EXCLUDED_SEASON
from paddock.schemas import GOLD_COLUMNS
from paddock.sources.tables import ensure_schema, namespace_of, overwrite_table, point_partitions, quote, read_table
from paddock.streaming.current_rows import SHARD, CurrentTable, take_deliveries


@dataclass(frozen=True)
class SeasonFigures:
    """Keeps ``gold_table`` current from two tables of current records; ``raced_table`` holds the counts between them."""

    races: CurrentTable
    circuits: CurrentTable
    raced_table: str
    gold_table: str
    folder: str
    location_root: str | None = None

    def take_races(self, spark: SparkSession, landing: str, schema: T.StructType, checkpoint: str, files_per_batch: int | None = None) -> None:
        """Take new race deliveries; the summary is current after each batch."""
        self._create(spark)
        take_deliveries(
            spark, landing, schema, self.races, checkpoint, files_per_batch, self.location_root, self._after_races
        )

    def take_circuits(self, spark: SparkSession, landing: str, schema: T.StructType, checkpoint: str, files_per_batch: int | None = None) -> None:
        """Take new circuit deliveries; the summary is current after each batch."""
        self._create(spark)
        take_deliveries(
            spark, landing, schema, self.circuits, checkpoint, files_per_batch, self.location_root, lambda s, _: self._publish(s)
        )

    def _create(self, spark: SparkSession) -> None:
        ensure_schema(spark, namespace_of(self.raced_table), self.location_root)
        place = self.folder.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quote(self.raced_table)} (race_year int, circuit_id bigint, races bigint, {SHARD} string) "
            f"USING parquet PARTITIONED BY ({SHARD}) LOCATION '{place}'"
        )

    def _after_races(self, spark: SparkSession, touched: list[str]) -> None:
        if touched:
            rows = spark.table(self.races.name).where(F.col(SHARD).isin(touched))
            counts = rows.groupBy(SHARD, F.col("year").alias("race_year"), F.col("circuitId").alias("circuit_id"))
            folder = f"{self.folder}/{uuid4().hex}"
            counts.agg(F.count("*").alias("races")).hint("rebalance", SHARD).write.partitionBy(SHARD).parquet(folder)
            point_partitions(spark, self.raced_table, SHARD, touched, folder)
        self._publish(spark)

    def _publish(self, spark: SparkSession) -> None:
        if spark.catalog.tableExists(self.circuits.name):
            figures = self.figures(spark.table(self.raced_table), self.circuits.read(spark))
            overwrite_table(figures, self.gold_table, location_root=self.location_root)

    @staticmethod
    def figures(raced: DataFrame, circuits: DataFrame) -> DataFrame:
        """The season summary over counted races and the current circuits, by the rules of silver and gold."""
        seasons = after_year(raced, "race_year", FIRST_EXCLUDED_SEASON).groupBy("race_year", "circuit_id")
        places = circuits.withColumnsRenamed(CIRCUIT_RENAMES).select(
            "circuit_id", "location", "country", "altitude",
            labels.race_type("circuit_ref").alias("race_type"), labels.near_equator("latitude").alias("near_equator"),
        )
        rows = join_on_key(seasons.agg(F.sum("races").alias("races")), places, "circuit_id")
        return season_summary(rows, "races").select(*GOLD_COLUMNS)

    def read(self, spark: SparkSession) -> DataFrame:
        """The summary as it was published last."""
        spark.catalog.refreshTable(self.gold_table)
        return read_table(spark, self.gold_table, GOLD_COLUMNS)
