"""Jobs over the log of deliveries, where records come again as corrections, each a function of (spark, tables_dir).

Delivered tables: ``race_deliveries`` and ``circuit_deliveries``, each row with its day of arrival (``delivered``) and a
unique ``delivery_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import versions
from paddock.plans.racing import layers as medallion
from paddock.plans.racing.layers import Layers
from paddock.schemas import BRONZE_CIRCUITS_COLUMNS, CIRCUITS_CSV, GOLD_COLUMNS, RACES_CSV
from paddock.sources.csv import files_named, lost_values
from paddock.sources.delivered import load


def race_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered race records with their day of arrival."""
    return load(spark, tables_dir, "race_deliveries")


def circuit_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered circuit records with their day of arrival."""
    return load(spark, tables_dir, "circuit_deliveries")


def current_silver(races: DataFrame, circuits: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Silver over the latest version of each delivered race and circuit."""
    return medallion.silver(
        medallion.bronze_races(versions.latest_versions(races, "raceId")),
        medallion.bronze_circuits(versions.latest_versions(circuits, "circuitId")),
        as_of,
    )


def silver_current(
    spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2026, 12, 31), layers: Layers | None = None
) -> DataFrame:
    """Silver from the latest versions, so that corrections replace rows; written to the silver table and read back."""
    layers = layers or Layers.in_session(spark)
    rows = current_silver(race_deliveries(spark, tables_dir), circuit_deliveries(spark, tables_dir), as_of)
    medallion.write_silver(rows, layers)
    return medallion.read_silver(spark, layers)


def season_restatements(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2025, 10, 1)) -> DataFrame:
    """Season figures that deliveries after ``cutoff`` changed, each with its value before and now."""
    races, circuits = race_deliveries(spark, tables_dir), circuit_deliveries(spark, tables_dir)
    known = F.col("delivered") <= F.lit(cutoff)
    before = medallion.gold(current_silver(races.where(known), circuits.where(known)))
    return versions.changed_figures(before, medallion.gold(current_silver(races, circuits)), "race_year", GOLD_COLUMNS[1:])


def late_race_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race rows delivered after rows of later seasons, with how late they came."""
    late = versions.late_rows(race_deliveries(spark, tables_dir).select("delivery_id", "delivered", "raceId", "year"))
    return late.select("delivery_id", "delivered", "raceId", "year", "latest_year", "seasons_late", "days_late")


def lost_field_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of delivered CSV lines that typed loading turns into null or leaves out."""
    drops = load(spark, tables_dir, "csv_drops")
    circuits = lost_values(files_named(drops, "circuits"), CIRCUITS_CSV)
    return circuits.unionByName(lost_values(files_named(drops, "races"), RACES_CSV))


def circuit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each circuit record's versions with the days on which they held."""
    values = ["circuitRef", "name", "location", "country", "lat", "lng", "alt"]
    history = versions.version_history(circuit_deliveries(spark, tables_dir), "circuitId", values)
    renamed = history.withColumnsRenamed(medallion.CIRCUIT_RENAMES)
    return renamed.select("circuit_id", "valid_from", "valid_to", *BRONZE_CIRCUITS_COLUMNS[1:-1])


def circuit_as_delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered race with the circuit record known on the day it was delivered."""
    races = race_deliveries(spark, tables_dir).select("delivery_id", "delivered", "raceId", "year", "circuitId")
    circuits = circuit_deliveries(spark, tables_dir).select(
        "delivery_id", "delivered", "circuitId", "circuitRef", "location", "country", "lat", "lng", "alt"
    )
    version = F.col("_version")
    return versions.with_version_known(races, circuits, "circuitId").select(
        *races.columns,
        version["delivery_id"].alias("circuit_delivery_id"),
        version["delivered"].alias("circuit_delivered"),
        *[version[c].alias(c) for c in circuits.columns[3:]],
    )
