"""Catalog tables: reading by qualified name, full replacement and external registration.

Every write replaces the whole table; nothing is appended or merged. Replacement is not
atomic for Parquet tables, so a failed job is rerun as a whole, and a job never replaces a
table that it reads in the same step (Spark refuses that as well).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _parts(name: str) -> list[str]:
    return [p.strip("`") for p in name.split(".")]


def quote(name: str) -> str:
    """A qualified name with each part in backquotes."""
    return ".".join(f"`{p}`" for p in _parts(name))


def namespace_of(name: str) -> str:
    """The schema part of ``[catalog.]schema.table``."""
    parts = _parts(name)
    if len(parts) < 2:
        raise ValueError(f"table name needs a schema: {name}")
    return ".".join(parts[:-1])


def ensure_schema(spark: SparkSession, schema: str, location_root: str | None = None) -> None:
    """Create a schema when it is missing, optionally with its folder below ``location_root``.

    An existing schema is left exactly as it is.
    """
    if spark.catalog.databaseExists(schema):
        return
    location = ""
    if location_root:
        folder = f"{location_root.rstrip('/')}/{_parts(schema)[-1]}.db"
        location = " LOCATION '" + folder.replace("'", "\\'") + "'"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(schema)}{location}")


def _layout(spark: SparkSession, name: str) -> tuple[list[tuple[str, str]], list[str]] | None:
    """(columns with types, partition columns) of a stored table, or None when it is missing."""
    if not spark.catalog.tableExists(name):
        return None
    columns = spark.catalog.listColumns(name)
    return (
        [(c.name, c.dataType) for c in columns],
        [c.name for c in columns if c.isPartition],
    )


def overwrite_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    location_root: str | None = None,
) -> None:
    """Create or fully replace the managed Parquet table ``name`` with the rows of ``df``.

    With ``partition_by`` the table is laid out in one folder per value (null included),
    and the whole table is replaced: values absent from ``df`` disappear.

    The table's catalog entry is kept from one write to the next and its rows are
    replaced with an overwriting insert, so a write that stops part-way leaves a table
    that the next write simply overwrites. The table is created anew only when it is
    missing or its columns, types or partitioning differ from ``df``.
    """
    spark = df.sparkSession
    ensure_schema(spark, namespace_of(name), location_root)
    data_columns = [c for c in df.columns if c not in partition_by]
    rows = df.select(*data_columns, *partition_by)
    wanted = (
        [(f.name, f.dataType.simpleString()) for f in rows.schema.fields],
        list(partition_by),
    )
    if _layout(spark, name) != wanted:
        spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
        columns = ", ".join(f"`{c}` {t}" for c, t in wanted[0])
        partitioned = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {quote(name)} ({columns}) USING parquet{partitioned}")
    writer = rows.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static")
    writer.insertInto(name, overwrite=True)


def point_partitions(spark: SparkSession, name: str, column: str, values: Sequence[str], folder: str) -> None:
    """Let partitions of a stored table read ``<folder>/<column>=<value>``; partitions it lacks are added.

    Each partition changes over at once and no file is touched, so a stop part-way leaves every partition whole: some as they were,
    some new. ``values`` are plain names without characters that a path would encode.
    """
    specs = {v: f"PARTITION (`{column}` = '{v}')" for v in values}
    places = {v: "LOCATION '" + f"{folder}/{column}={v}".replace("'", "\\'") + "'" for v in values}
    if specs:
        added = " ".join(f"{specs[v]} {places[v]}" for v in values)
        spark.sql(f"ALTER TABLE {quote(name)} ADD IF NOT EXISTS {added}")
    for v in values:
        spark.sql(f"ALTER TABLE {quote(name)} {specs[v]} SET {places[v]}")


def read_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """All rows of a stored table, optionally with the columns put in a given order.

    Spark stores partition columns last, so a table read back can need its logical order
    restored.
    """
    df = spark.table(name)
    return df.select(*columns) if columns else df


def register_external(
    spark: SparkSession, name: str, path: str, fmt: str = "parquet", location_root: str | None = None
) -> None:
    """Register files as the external table ``name``, without copying them.

    A name already registered to other files is pointed at ``path``; dropping an external
    table removes only its catalog entry. A managed table of that name is never touched.
    """
    ensure_schema(spark, namespace_of(name), location_root)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        details = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").where("col_name = 'Location'").collect()
        if details and details[0]["data_type"].rstrip("/").endswith(path.rstrip("/")):
            return
        spark.sql(f"DROP TABLE {quote(name)}")
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {quote(name)} USING {fmt} LOCATION '{location}'")
