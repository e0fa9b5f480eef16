"""Grouped summaries of the silver table.

All are plain ``groupBy`` aggregations: Spark aggregates partially inside each task before
the shuffle, so a busy season or circuit sends one partial row per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def located_per_season(silver: DataFrame) -> DataFrame:
    """Rows with a non-null location per season (repeats count each time; not distinct)."""
    return silver.groupBy("race_year").agg(F.count("location").alias("conteo"))


def altitude_range(silver: DataFrame) -> DataFrame:
    """Highest and lowest altitude per season, ignoring nulls."""
    return silver.groupBy("race_year").agg(
        F.max("altitude").alias("max_altitude"), F.min("altitude").alias("min_altitude")
    )


# The string columns whose greatest value gold keeps per season.
_LABELS = ("country", "race_type", "near_equator")


def _per_label_combination(silver: DataFrame, races: str | None = None) -> DataFrame:
    """Season, label values and their location count and altitude range.

    ``races`` names a column with the number of races that a row stands for; without it, each row is one.

    A maximum of strings has no fixed-width buffer, so Spark would plan it as a sort
    aggregation, sorting every task's rows. Grouping by the label values first keeps the
    strings as grouping keys, which hash aggregation handles; its result has at most one
    row per season and label combination, and the string maxima are taken over that.
    """
    return silver.groupBy("race_year", *_LABELS).agg(
        F.sum(F.when(F.col("location").isNull(), 0).otherwise(F.col(races) if races else 1)).alias("_located"),
        F.max("altitude").alias("_highest"),
        F.min("altitude").alias("_lowest"),
    )


def greatest_labels(silver: DataFrame) -> DataFrame:
    """Greatest country, race type and equator label per season, each column on its own.

    Strings compare by code point, so one row can combine values of different races.
    """
    return _per_label_combination(silver).groupBy("race_year").agg(
        *[F.max(c).alias(c) for c in _LABELS]
    )


def season_summary(silver: DataFrame, races: str | None = None) -> DataFrame:
    """The gold table: the three season summaries above in one aggregation.

    ``races`` names a column with the number of races that a row stands for; without it, each row is one.

    The result has one row per season, so it is small whatever the input size. After the
    aggregations (which stay spread over tasks) it is moved into one partition and
    sorted there, newest season first, so it is written as one sorted file.
    """
    return (
        _per_label_combination(silver, races)
        .groupBy("race_year")
        .agg(
            F.sum("_located").alias("conteo"),
            F.max("_highest").alias("max_altitude"),
            F.min("_lowest").alias("min_altitude"),
            *[F.max(c).alias(c) for c in _LABELS],
        )
        .repartition(1)
        .sortWithinPartitions(F.col("race_year").desc())
    )


def races_per_circuit(silver: DataFrame) -> DataFrame:
    """Races with a known race key per (country, circuit reference); null is its own group."""
    return silver.groupBy("country", "circuit_ref").agg(F.count("race_id").alias("num_races_1978"))


def season_runs(races: DataFrame, key: str = "circuitId", season: str = "year", race: str = "raceId") -> DataFrame:
    """Each key's unbroken runs of seasons: ``first_year, last_year``, distinct ``races``, and ``years_absent`` before it.

    Rows without key or season are left out. Windows run over distinct seasons, so a busy key has no more rows there than others.
    """
    known = races.where(F.col(key).isNotNull() & F.col(season).isNotNull())
    seasons = known.select(key, season).distinct()
    # Seasons of one run are as far from each other as their places in the key's list.
    place = F.row_number().over(Window.partitionBy(key).orderBy(season))
    seasons = seasons.withColumn("_run", F.col(season) - place)
    counts = known.select(key, season, race).distinct().join(seasons, [key, season]).groupBy(key, "_run")
    runs = counts.agg(F.min(season).alias("first_year"), F.max(season).alias("last_year"), F.countDistinct(race).alias("races"))
    before = F.lag("last_year").over(Window.partitionBy(key).orderBy("first_year"))
    return runs.withColumn("years_absent", F.col("first_year") - before - 1).drop("_run")
