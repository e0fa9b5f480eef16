"""Data-quality checks on delivered rows: rows that miss silver, repeated keys, null keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.paths import last_segment
from paddock.operators.cleanse import cleanse
from paddock.sources.csv import parse_line, parse_lines

NO_KEY, NO_CIRCUIT, SEASON = "no_key", "no_circuit", "season"


def silver_rejects(races: DataFrame, circuits: DataFrame, after_year: int = 1978) -> DataFrame:
    """Race rows (bronze names) that yield no silver row, with the first rule that removes each.

    Rules, in order: ``no_key`` when race and circuit keys are both null; ``no_circuit``
    when the circuit key is null or matches no circuit kept by the silver cleansing;
    ``season`` when the season is null or not after ``after_year``. Every input column is
    kept, plus ``reason``.

    The kept circuit keys are made distinct first, so the left join cannot multiply race
    rows, and its build side is bounded by the number of circuits.
    """
    kept_keys = (
        cleanse(circuits.select("circuit_id", "circuit_ref"), ["circuit_id", "circuit_ref"])
        .select("circuit_id")
        .where(F.col("circuit_id").isNotNull())
        .distinct()
        .withColumn("_matched", F.lit(True))
    )
    reason = (
        F.when(F.col("race_id").isNull() & F.col("circuit_id").isNull(), F.lit(NO_KEY))
        .when(F.col("_matched").isNull(), F.lit(NO_CIRCUIT))
        .when(F.col("race_year").isNull() | (F.col("race_year") <= after_year), F.lit(SEASON))
    )
    return (
        races.join(kept_keys, on="circuit_id", how="left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*races.columns, "reason")
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys found in more than one row: ``copies`` rows and ``versions`` distinct rows.

    Rows are the same when every column is equal, nulls equal to nulls and NaN to NaN
    (grouping normalises both). Exact repeats collapse in the first aggregation, which
    also combines inside each task before its shuffle; the second counts per key, again
    partially per task, so a key with very many rows is never gathered in one place.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(key)
        .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )


def repeated_key_fanout(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """For each dimension key with more than one version: how many fact rows it joins.

    ``copies`` and ``versions`` are as in ``repeated_keys``; ``fact_rows`` counts the fact
    rows with that key and ``joined_rows`` the rows an inner join produces for it
    (fact rows times copies). Both sides are aggregated per key before they meet.
    """
    per_key = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("fact_rows"))
    fact_rows = F.coalesce(F.col("fact_rows"), F.lit(0).cast("long"))
    return repeated_keys(dimension, key).where(F.col("versions") > 1).join(per_key, on=key, how="left").select(
        key, "copies", "versions", fact_rows.alias("fact_rows"), (fact_rows * F.col("copies")).alias("joined_rows")
    )


def null_key_lines(
    lines: DataFrame,
    schema: T.StructType,
    key: str,
    keep: tuple[str, ...] = ("file_name", "line_no", "line"),
) -> DataFrame:
    """Data lines (not headers) whose ``key`` field is null after typed parsing.

    Only the fields up to the key are parsed; the key is null when empty, ``\\N``, not an
    integer or out of its type's range.
    """
    names = schema.fieldNames()
    prefix = T.StructType(schema.fields[: names.index(key) + 1])
    return parse_lines(lines, prefix, keep=keep).where(F.col(key).isNull()).select(*keep)


def repeated_lines(lines: DataFrame, kinds: tuple[str, ...] = ("circuits", "races")) -> DataFrame:
    """Data lines (not headers) whose exact text occurs in more than one delivered file.

    ``kind`` is the file-name prefix the line's files start with; ``files`` counts the
    distinct files holding the line and ``copies`` every occurrence. Bronze keeps every
    copy, so these lines enter the bronze tables more than once.
    """
    name = last_segment(F.col("file_name"))
    kind = None
    for prefix in kinds:
        kind = (F.when if kind is None else kind.when)(name.startswith(prefix), F.lit(prefix))
    return (
        lines.where(F.col("line_no") > 1)
        .select(kind.alias("kind"), "file_name", "line")
        .where(F.col("kind").isNotNull())
        .groupBy("kind", "line")
        .agg(F.countDistinct("file_name").alias("files"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("files") > 1)
    )


def delivery_summary(
    circuit_lines: DataFrame,
    race_lines: DataFrame,
    circuits_schema: T.StructType,
    races_schema: T.StructType,
    circuit_key: str = "circuitId",
    race_key: str = "raceId",
    season: str = "year",
) -> DataFrame:
    """Per delivered file: kind, data lines, lines whose key is null, first and last season.

    Only the leading fields needed (the key, and the season for races) are parsed. A
    file whose season range reaches back before the seasons of the files delivered
    before it holds late rows; a resent file repeats another file's range and counts. A file
    with nothing but its header has a row too.
    """

    data = F.col("line_no") > 1

    def typed(lines: DataFrame, kind: str, schema: T.StructType, key: str, last: str) -> DataFrame:
        leading = T.StructType(schema.fields[: schema.fieldNames().index(last) + 1])
        row = F.when(data, parse_line(F.col("line"), leading)).alias("_row")
        found = F.col("_row")[season] if last == season else F.lit(None).cast("int")
        lines = lines.select("file_name", data.alias("_data"), row)
        return lines.select("file_name", F.lit(kind).alias("kind"), "_data", F.col("_row")[key].alias("_key"), found.alias("_season"))

    circuits = typed(circuit_lines, "circuits", circuits_schema, circuit_key, circuit_key)
    races = typed(race_lines, "races", races_schema, race_key, season)
    return (
        circuits.unionByName(races)
        .groupBy("file_name", "kind")
        .agg(
            F.count(F.when(F.col("_data"), F.lit(1))).alias("data_lines"),
            F.count(F.when(F.col("_data") & F.col("_key").isNull(), F.lit(1))).alias("null_keys"),
            F.min("_season").alias("first_season"),
            F.max("_season").alias("last_season"),
        )
    )
