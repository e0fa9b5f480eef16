"""Racing jobs, each a function of a SparkSession and the folder holding the delivered tables.

Delivered tables: ``circuit_rows`` and ``race_rows`` (typed records as delivered) and
``csv_drops`` (the delivered CSV files, one row per physical line). Jobs that write tables
take a ``Layers``; by default new schemas go to the session's shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import labels
from paddock.operators import cleanse, quality, summaries
from paddock.operators.join import join_keep_fact_columns
from paddock.operators.ordering import with_positions
from paddock.plans.racing import layers as medallion
from paddock.plans.racing.layers import Layers
from paddock.schemas import BRONZE_CIRCUITS_COLUMNS, CIRCUITS_CSV, RACES_CSV
from paddock.sources.csv import files_named
from paddock.sources.delivered import load
from paddock.sources.tables import overwrite_table, read_table, register_external

RACE_COLUMNS = ["raceId", "year", "round", "circuitId", "name", "date", "time", "url"]
CIRCUIT_COLUMNS = ["circuitId", "circuitRef", "name", "location", "country", "lat", "lng", "alt", "url"]


def race_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered race records, typed."""
    return load(spark, tables_dir, "race_rows")


def circuit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered circuit records, typed, url included."""
    return load(spark, tables_dir, "circuit_rows")


def csv_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV files, one row per physical line (file_name, line_no, line)."""
    return load(spark, tables_dir, "csv_drops")


def _layers(spark: SparkSession, layers: Layers | None) -> Layers:
    return layers if layers is not None else Layers.in_session(spark)


def silver_rows(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Silver computed from the delivered typed rows, without writing any table."""
    return medallion.silver(
        medallion.bronze_races(race_rows(spark, tables_dir)),
        medallion.bronze_circuits(circuit_rows(spark, tables_dir)),
        as_of,
    )


# Column labels --------------------------------------------------------------------------


def ingestion_timestamp(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Every race row with the same load instant: the query's start, or ``at``."""
    return race_rows(spark, tables_dir).withColumn("ingestion_date", labels.load_instant(at))


def years_since(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Years from each race's season to the calendar year of ``as_of`` (default today)."""
    return race_rows(spark, tables_dir).select(
        "raceId", "year", labels.years_since("year", as_of).alias("years_diferences")
    )


def abs_difference_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``|lat - lng|`` per circuit row, truncated to an integer."""
    return circuit_rows(spark, tables_dir).select(
        "circuitId", "lat", "lng", labels.abs_diff_int("lat", "lng").alias("abs_diff")
    )


def label_by_membership(
    spark: SparkSession, tables_dir: str, values: tuple[str, ...] = labels.INTERNATIONAL_REFS
) -> DataFrame:
    """Internacional when the circuit reference is one of ``values`` exactly, else Local."""
    return circuit_rows(spark, tables_dir).select(
        "circuitId", "circuitRef", labels.race_type("circuitRef", values).alias("race_type")
    )


def label_by_open_range(spark: SparkSession, tables_dir: str, low: float = -10.0, high: float = 10.0) -> DataFrame:
    """Near the equator when ``low < lat < high``, both strict."""
    return circuit_rows(spark, tables_dir).select(
        "circuitId", "lat", labels.near_equator("lat", low, high).alias("near_equator")
    )


def bucket_altitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baja, Media or Alta per circuit altitude; null when the altitude is unknown."""
    return circuit_rows(spark, tables_dir).select(
        "circuitId", "alt", labels.altitude_band("alt").alias("altitude_category")
    )


def add_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every circuit row with its four labels appended."""
    return circuit_rows(spark, tables_dir).withColumns(
        {
            "altitude_category": labels.altitude_band("alt"),
            "lat_diff": labels.abs_diff_int("lat", "lat"),
            "race_type": labels.race_type("circuitRef"),
            "near_equator": labels.near_equator("lat"),
        }
    )


# Projections and filters ---------------------------------------------------------------


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circuit rows without the url."""
    return circuit_rows(spark, tables_dir).select(*CIRCUIT_COLUMNS[:-1])


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circuit rows with the bronze column names."""
    return circuit_rows(spark, tables_dir).withColumnsRenamed(medallion.CIRCUIT_RENAMES)


def select_aliased(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race rows as five aliased columns; date, time and url dropped."""
    return race_rows(spark, tables_dir).select(
        *[F.col(src).alias(dst) for src, dst in medallion.RACE_ALIASES.items()]
    )


def drop_all_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race rows with at least one non-null value."""
    return cleanse.drop_all_null_rows(race_rows(spark, tables_dir))


def filter_any_key_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race rows with a race key or a circuit key."""
    return cleanse.any_key_present(race_rows(spark, tables_dir), ["raceId", "circuitId"])


def filter_any_key_present_circuits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circuit rows with a circuit key or a reference, as silver keeps them."""
    return cleanse.cleanse(circuit_rows(spark, tables_dir), ["circuitId", "circuitRef"])


def filter_after_year(spark: SparkSession, tables_dir: str, bound: int = medallion.FIRST_EXCLUDED_SEASON) -> DataFrame:
    """Race rows of seasons after ``bound``."""
    return cleanse.after_year(race_rows(spark, tables_dir), "year", bound)


# Joins ---------------------------------------------------------------------------------


def inner_equi_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each race row paired with every circuit row of the same circuit key."""
    races = race_rows(spark, tables_dir).select("raceId", "year", "circuitId")
    circuits = circuit_rows(spark, tables_dir).select("circuitId", "circuitRef", "alt")
    return races.join(circuits, on="circuitId").select("raceId", "year", "circuitId", "circuitRef", "alt")


def drop_join_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races joined to circuits, keeping the race's copy of the shared circuit key."""
    races = race_rows(spark, tables_dir).select(
        *[F.col(src).alias(dst) for src, dst in medallion.RACE_ALIASES.items()]
    ).withColumnRenamed("name", "name_race")
    circuits = medallion.bronze_circuits(circuit_rows(spark, tables_dir)).drop("ingestion_date")
    columns = ["race_id", "race_year", "round", "circuit_id", "name_race"] + BRONZE_CIRCUITS_COLUMNS[1:-1]
    return join_keep_fact_columns(races, circuits, "circuit_id", columns)


# Silver and gold -----------------------------------------------------------------------


def silver_races(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, layers: Layers | None = None
) -> DataFrame:
    """Silver from the delivered typed rows, written to the silver table and read back."""
    layers = _layers(spark, layers)
    medallion.write_silver(silver_rows(spark, tables_dir, as_of), layers)
    return medallion.read_silver(spark, layers)


def gold_year_summary(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, layers: Layers | None = None
) -> DataFrame:
    """Gold from the delivered typed rows, written to the gold table and read back, newest first."""
    layers = _layers(spark, layers)
    medallion.write_gold(medallion.gold(silver_rows(spark, tables_dir, as_of)), layers)
    return medallion.read_gold(spark, layers)


def season_summary(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Gold computed from the delivered typed rows without writing any table."""
    return medallion.gold(silver_rows(spark, tables_dir, as_of))


def group_count_multi_key(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Silver rows with a known race key per (country, circuit reference)."""
    return summaries.races_per_circuit(silver_rows(spark, tables_dir, as_of))


def group_count_non_null(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Silver rows with a non-null location per season."""
    return summaries.located_per_season(silver_rows(spark, tables_dir, as_of))


def group_min_max(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Highest and lowest circuit altitude raced per season."""
    return summaries.altitude_range(silver_rows(spark, tables_dir, as_of))


def group_string_max(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Greatest country, race type and equator label per season, each on its own."""
    return summaries.greatest_labels(silver_rows(spark, tables_dir, as_of))


def calendar_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each circuit's unbroken runs of seasons on the calendar, and how long it was absent before."""
    return summaries.season_runs(race_rows(spark, tables_dir))


# Ordering ------------------------------------------------------------------------------


def sort_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All race rows with their position by race key, null keys first."""
    return with_positions(race_rows(spark, tables_dir), [F.col("raceId").asc_nulls_first()])


def sort_descending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All race rows with their position by season, newest first, null seasons last."""
    return with_positions(race_rows(spark, tables_dir), [F.col("year").desc_nulls_last()])


# Data quality --------------------------------------------------------------------------


def silver_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race rows that reach no silver row, with the first silver rule that removes each."""
    races = race_rows(spark, tables_dir).select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), F.col("circuitId").alias("circuit_id")
    )
    circuits = circuit_rows(spark, tables_dir).select(
        F.col("circuitId").alias("circuit_id"), F.col("circuitRef").alias("circuit_ref")
    )
    return quality.silver_rejects(races, circuits).select(
        F.col("race_id").alias("raceId"), F.col("race_year").alias("year"), F.col("circuit_id").alias("circuitId"), "reason"
    )


def duplicate_circuit_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circuit keys delivered more than once, with row and distinct-row counts."""
    return quality.repeated_keys(circuit_rows(spark, tables_dir), "circuitId")


def circuit_versions_raced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circuit keys delivered in several versions, with the race rows of silver that they multiply."""
    races = race_rows(spark, tables_dir).where("year > 1978").select("circuitId")
    return quality.repeated_key_fanout(races, circuit_rows(spark, tables_dir), "circuitId").withColumnsRenamed(
        {"fact_rows": "race_rows"}
    )


def bronze_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV data lines whose declared non-null key is null after parsing."""
    drops = csv_drops(spark, tables_dir)
    circuits = quality.null_key_lines(files_named(drops, "circuits"), CIRCUITS_CSV, "circuitId")
    races = quality.null_key_lines(files_named(drops, "races"), RACES_CSV, "raceId")
    return circuits.unionByName(races)


def delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered CSV file: data lines, null keys and the seasons it covers."""
    drops = csv_drops(spark, tables_dir)
    return quality.delivery_summary(
        files_named(drops, "circuits"), files_named(drops, "races"), CIRCUITS_CSV, RACES_CSV
    )


def repeated_delivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV data lines found in more than one file, such as resent or late files."""
    return quality.repeated_lines(csv_drops(spark, tables_dir))


# CSV scans and bronze ------------------------------------------------------------------


def csv_scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered circuits files parsed with the declared nine-column schema."""
    return medallion.delivered_circuits(csv_drops(spark, tables_dir))


def csv_scan_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered races files parsed with the declared schema, ISO dates only."""
    return medallion.delivered_races(csv_drops(spark, tables_dir))


def bronze_circuits(
    spark: SparkSession, tables_dir: str, layers: Layers | None = None, at: dt.datetime | None = None
) -> DataFrame:
    """Bronze circuits from every delivered circuits file, written and read back."""
    layers = _layers(spark, layers)
    raw = medallion.delivered_circuits(csv_drops(spark, tables_dir))
    medallion.write_bronze_circuits(medallion.bronze_circuits(raw, at), layers)
    return medallion.read_bronze_circuits(spark, layers)


def bronze_races(
    spark: SparkSession, tables_dir: str, layers: Layers | None = None, at: dt.datetime | None = None
) -> DataFrame:
    """Bronze races from every delivered races file, written by season and read back."""
    layers = _layers(spark, layers)
    raw = medallion.delivered_races(csv_drops(spark, tables_dir))
    medallion.write_bronze_races(medallion.bronze_races(raw, at), layers)
    return medallion.read_bronze_races(spark, layers)


def bronze_circuits_typed_rows(
    spark: SparkSession, tables_dir: str, layers: Layers | None = None, at: dt.datetime | None = None
) -> DataFrame:
    """Bronze circuits from the delivered typed rows, written and read back."""
    layers = _layers(spark, layers)
    medallion.write_bronze_circuits(medallion.bronze_circuits(circuit_rows(spark, tables_dir), at), layers)
    return medallion.read_bronze_circuits(spark, layers)


def bronze_races_typed_rows(
    spark: SparkSession, tables_dir: str, layers: Layers | None = None, at: dt.datetime | None = None
) -> DataFrame:
    """Bronze races from the delivered typed rows, written by season and read back."""
    layers = _layers(spark, layers)
    medallion.write_bronze_races(medallion.bronze_races(race_rows(spark, tables_dir), at), layers)
    return medallion.read_bronze_races(spark, layers)


# Catalog tables ------------------------------------------------------------------------


def table_scan(spark: SparkSession, tables_dir: str, name: str = "raw.race_rows") -> DataFrame:
    """The delivered race rows registered as an external table and read by name."""
    register_external(spark, name, f"{tables_dir.rstrip('/')}/race_rows.parquet",
                      location_root=_layers(spark, None).location)
    return read_table(spark, name)


def table_overwrite(spark: SparkSession, tables_dir: str, name: str = "bronze.circuit_rows") -> DataFrame:
    """Circuit rows written twice to one table; the table holds them once."""
    rows = circuit_rows(spark, tables_dir)
    root = _layers(spark, None).location
    overwrite_table(rows, name, location_root=root)
    overwrite_table(rows, name, location_root=root)
    return read_table(spark, name, rows.columns)


def table_overwrite_partitioned(
    spark: SparkSession, tables_dir: str, name: str = "bronze.races_by_season", from_season: int = 2000
) -> DataFrame:
    """All renamed race rows written by season, then replaced by the seasons from ``from_season``.

    The table read back holds only the second set: earlier and null seasons are gone.
    """
    rows = select_aliased(spark, tables_dir)
    root = _layers(spark, None).location
    overwrite_table(rows, name, partition_by=["race_year"], location_root=root)
    overwrite_table(rows.where(F.col("race_year") >= from_season), name, partition_by=["race_year"], location_root=root)
    return read_table(spark, name, rows.columns)


# Full refresh --------------------------------------------------------------------------


def full_refresh(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, layers: Layers | None = None
) -> DataFrame:
    """Bronze, silver and gold rebuilt from the delivered CSV files; returns gold."""
    return medallion.refresh_from_lines(spark, csv_drops(spark, tables_dir), _layers(spark, layers), as_of=as_of)


def refresh_after_failure(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | None = None,
    layers: Layers | None = None,
    stop_at: str = "silver",
    during_write: bool = True,
    retries: int = 2,
) -> DataFrame:
    """A recovery drill: the refresh is stopped once at ``stop_at``, then rerun.

    With ``during_write`` the stage's write fails part-way, after some of its tasks have
    written their files; otherwise the run stops right after the stage. The rerun starts
    again from the first stage and replaces every table whole, so the gold returned
    equals that of one clean run.
    """
    stopped: list[str] = []

    def stop_after(stage: str) -> None:
        if not during_write and stage == stop_at and not stopped:
            stopped.append(stage)
            raise medallion.StageStopped(f"stopped after {stage}")

    def stop_during(stage: str, rows: DataFrame) -> DataFrame:
        if not during_write or stage != stop_at or stopped:
            return rows
        stopped.append(stage)
        # Tasks past the first fail, so the write stops after some files were written.
        failing = F.when(
            F.spark_partition_id() > 0, F.raise_error(F.lit(f"stopped during {stage} write"))
        ).otherwise(F.lit(True))
        return rows.repartition(4).where(failing)

    return medallion.refresh_from_lines(
        spark,
        csv_drops(spark, tables_dir),
        _layers(spark, layers),
        as_of=as_of,
        retries=retries,
        after_stage=stop_after,
        before_write=stop_during,
    )
