"""The racing medallion: bronze, silver and gold transformations and their tables.

The transformations are pure functions of DataFrames; reading and writing stay in
``write_*`` functions and in ``refresh``. Table names come from ``Layers``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import labels
from paddock.operators.cleanse import after_year, cleanse
from paddock.operators.join import join_on_key
from paddock.operators.summaries import season_summary
from paddock.schemas import (
    BRONZE_CIRCUITS_COLUMNS,
    BRONZE_RACES_COLUMNS,
    CIRCUITS_CSV,
    GOLD_COLUMNS,
    RACES_CSV,
    SILVER_COLUMNS,
)
from paddock.session import shared_dir
from paddock.sources.csv import files_named, parse_lines, read_csv
from paddock.sources.tables import overwrite_table, read_table

# Seasons after this year reach silver.
FIRST_EXCLUDED_SEASON = 1978

CIRCUIT_RENAMES = {
    "circuitId": "circuit_id",
    "circuitRef": "circuit_ref",
    "lat": "latitude",
    "lng": "longitude",
    "alt": "altitude",
}
RACE_ALIASES = {
    "raceId": "race_id",
    "year": "race_year",
    "round": "round",
    "circuitId": "circuit_id",
    "name": "name",
}


@dataclass(frozen=True)
class Layers:
    """Where the four tables live.

    ``location`` is a folder below which missing schemas are created; with ``None`` a new
    schema goes to the catalog's default location. Existing schemas are used as they are.
    """

    bronze: str = "bronze"
    silver: str = "silver"
    golden: str = "golden"
    location: str | None = None

    # Table names of the four layers, as stored.
    @property
    def circuits(self) -> str:
        return f"{self.bronze}.circuits"

    @property
    def races(self) -> str:
        return f"{self.bronze}.races"

    @property
    def silver_table(self) -> str:
        return f"{self.silver}.circuits_transformed"

    @property
    def gold_table(self) -> str:
        return f"{self.golden}.golden_raced_partitioned"

    @classmethod
    def in_session(cls, spark: SparkSession, **names: str) -> Layers:
        """Default names, with new schemas placed in the session's shared folder."""
        return cls(location=f"{shared_dir(spark).rstrip('/')}/warehouse", **names)


# Bronze --------------------------------------------------------------------------------


def bronze_circuits(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Delivered circuit rows as bronze: eight renamed columns, no url, one load instant."""
    kept = raw.select("circuitId", "circuitRef", "name", "location", "country", "lat", "lng", "alt")
    return kept.withColumnsRenamed(CIRCUIT_RENAMES).withColumn(
        "ingestion_date", labels.load_instant(at)
    )


def bronze_races(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Delivered race rows as bronze: five aliased columns and one load instant."""
    return raw.select(
        *[F.col(src).alias(dst) for src, dst in RACE_ALIASES.items()],
        labels.load_instant(at).alias("ingestion_date"),
    )


def delivered_circuits(drops: DataFrame) -> DataFrame:
    """Typed rows of every delivered circuits file (lines table: file_name, line_no, line)."""
    return parse_lines(files_named(drops, "circuits"), CIRCUITS_CSV)


def delivered_races(drops: DataFrame) -> DataFrame:
    """Typed rows of every delivered races file, resent and late files included."""
    return parse_lines(files_named(drops, "races"), RACES_CSV)


# Silver --------------------------------------------------------------------------------


def silver(
    races: DataFrame,
    circuits: DataFrame,
    as_of: dt.date | None = None,
    after: int = FIRST_EXCLUDED_SEASON,
    international: Sequence[str] = labels.INTERNATIONAL_REFS,
    sort: bool = False,
) -> DataFrame:
    """Cleansed races after ``after`` joined to their circuits, with the silver labels.

    ``races`` and ``circuits`` have the bronze columns. Circuits keep rows with a key or
    a reference, races rows with a race or circuit key; all-null rows go first. Every
    matching pair gives a row (repeats multiply). The race's ``circuit_id`` and
    ``ingestion_date`` are kept. ``lat_diff`` is the latitude minus itself, so it is 0,
    or null for a null or NaN latitude. Sorting by ``race_id`` is optional, since a table
    read back has no order; it costs a range shuffle.
    """
    circuit_side = cleanse(
        circuits.select(
            "circuit_id", "circuit_ref", "name", "location", "country",
            "latitude", "longitude", "altitude",
        ),
        ["circuit_id", "circuit_ref"],
    ).withColumn("altitude_category", labels.altitude_band("altitude"))
    race_side = after_year(
        cleanse(
            races.select(*BRONZE_RACES_COLUMNS).withColumnRenamed("name", "name_race"),
            ["race_id", "circuit_id"],
        ),
        "race_year",
        after,
    )
    joined = join_on_key(race_side, circuit_side, "circuit_id").withColumns(
        {
            "years_diferences": labels.years_since("race_year", as_of),
            "lat_diff": labels.abs_diff_int("latitude", "latitude"),
            "race_type": labels.race_type("circuit_ref", international),
            "near_equator": labels.near_equator("latitude"),
        }
    )
    out = joined.select(*SILVER_COLUMNS)
    return out.orderBy("race_id") if sort else out


# Gold ----------------------------------------------------------------------------------


def gold(silver_rows: DataFrame) -> DataFrame:
    """One row per season of silver, newest first (see ``season_summary``)."""
    return season_summary(silver_rows).select(*GOLD_COLUMNS)


# Tables --------------------------------------------------------------------------------


def write_bronze_circuits(bronze: DataFrame, layers: Layers) -> None:
    """Replace bronze circuits, unpartitioned."""
    overwrite_table(bronze.select(*BRONZE_CIRCUITS_COLUMNS), layers.circuits, location_root=layers.location)


def write_bronze_races(bronze: DataFrame, layers: Layers) -> None:
    """Replace bronze races, laid out by season (null season included).

    The rebalance hint lets adaptive execution split a season with many rows over several
    writer tasks instead of sending it to one, while keeping few files per season.
    """
    rows = bronze.select(*BRONZE_RACES_COLUMNS).hint("rebalance", "race_year")
    overwrite_table(rows, layers.races, partition_by=["race_year"], location_root=layers.location)


def read_bronze_circuits(spark: SparkSession, layers: Layers) -> DataFrame:
    """Bronze circuits in their logical column order."""
    return read_table(spark, layers.circuits, BRONZE_CIRCUITS_COLUMNS)


def read_bronze_races(spark: SparkSession, layers: Layers) -> DataFrame:
    """Bronze races in their logical column order (the season is stored last)."""
    return read_table(spark, layers.races, BRONZE_RACES_COLUMNS)


def write_silver(rows: DataFrame, layers: Layers) -> None:
    """Replace silver, unpartitioned; no stage writes silver while reading it."""
    overwrite_table(rows, layers.silver_table, location_root=layers.location)


def read_silver(spark: SparkSession, layers: Layers) -> DataFrame:
    """Silver in its logical column order."""
    return read_table(spark, layers.silver_table, SILVER_COLUMNS)


def write_gold(rows: DataFrame, layers: Layers) -> None:
    """Replace gold, unpartitioned, as one file sorted by season, newest first."""
    overwrite_table(rows, layers.gold_table, location_root=layers.location)


def read_gold(spark: SparkSession, layers: Layers) -> DataFrame:
    """Gold read back, newest season first; one row per season, so one partition holds it."""
    return (
        read_table(spark, layers.gold_table, GOLD_COLUMNS)
        .repartition(1)
        .sortWithinPartitions(F.col("race_year").desc())
    )


# Full refresh --------------------------------------------------------------------------

STAGES = ("bronze_circuits", "bronze_races", "silver", "gold")


class StageStopped(RuntimeError):
    """Raised to stop a refresh between stages."""


def run_stages(
    spark: SparkSession,
    raw_circuits: DataFrame,
    raw_races: DataFrame,
    layers: Layers,
    as_of: dt.date | None = None,
    at: dt.datetime | None = None,
    after_stage: Callable[[str], None] | None = None,
    before_write: Callable[[str, DataFrame], DataFrame] | None = None,
) -> None:
    """The four stages in order; each later stage reads the table saved by the one before.

    ``raw_circuits`` and ``raw_races`` are the delivered rows with the declared CSV
    columns. No stage replaces a table it reads. ``after_stage`` is called with each
    finished stage's name and may raise to stop the run there; ``before_write`` may
    replace the rows a stage is about to write, for instance with rows whose write fails
    part-way.
    """

    def rows(stage: str, df: DataFrame) -> DataFrame:
        return before_write(stage, df) if before_write is not None else df

    steps = {
        "bronze_circuits": lambda: write_bronze_circuits(
            rows("bronze_circuits", bronze_circuits(raw_circuits, at)), layers
        ),
        "bronze_races": lambda: write_bronze_races(rows("bronze_races", bronze_races(raw_races, at)), layers),
        "silver": lambda: write_silver(
            rows(
                "silver",
                silver(read_bronze_races(spark, layers), read_bronze_circuits(spark, layers), as_of),
            ),
            layers,
        ),
        "gold": lambda: write_gold(rows("gold", gold(read_silver(spark, layers))), layers),
    }
    for stage in STAGES:
        steps[stage]()
        if after_stage is not None:
            after_stage(stage)


def refresh(
    spark: SparkSession,
    raw_circuits: DataFrame,
    raw_races: DataFrame,
    layers: Layers,
    as_of: dt.date | None = None,
    at: dt.datetime | None = None,
    retries: int = 0,
    after_stage: Callable[[str], None] | None = None,
    before_write: Callable[[str, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Rebuild all four tables from delivered circuit and race rows and return gold.

    An attempt stops at its first failing stage. With ``retries`` the whole refresh is
    then run again from the first stage, up to that many more times; every stage replaces
    its table whole, so a rerun leaves nothing of the stopped attempt. The inputs are
    read again by every attempt.
    """
    for attempt in range(retries + 1):
        try:
            run_stages(spark, raw_circuits, raw_races, layers, as_of, at, after_stage, before_write)
            break
        except Exception:
            if attempt == retries:
                raise
    return read_gold(spark, layers)


def refresh_from_lines(spark: SparkSession, drops: DataFrame, layers: Layers, **options) -> DataFrame:
    """The refresh over delivered CSV lines (file_name, line_no, line); see ``refresh``."""
    return refresh(spark, delivered_circuits(drops), delivered_races(drops), layers, **options)


def refresh_from_files(
    spark: SparkSession, circuits_paths: str | list[str], races_paths: str | list[str], layers: Layers, **options
) -> DataFrame:
    """The refresh over delivered CSV files (paths or globs); see ``refresh``."""
    return refresh(
        spark,
        read_csv(spark, circuits_paths, CIRCUITS_CSV),
        read_csv(spark, races_paths, RACES_CSV),
        layers,
        **options,
    )
