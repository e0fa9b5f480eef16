"""CSV input: delivered files read by path, or delivered lines held in a table.

Both routes use Spark's own CSV parser with the same options, so a line gives the same
row either way: fields split at commas outside double quotes, quotes removed, an empty,
quoted-empty or unparseable field null (the row is kept), ``\\N`` null in numeric and date
columns and literal text in string columns, missing fields null and extra fields ignored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.paths import last_segment
from paddock.schemas import CSV_OPTIONS


def ddl(schema: T.StructType) -> str:
    """A schema as a DDL column list, as ``from_csv`` accepts it."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def read_csv(
    spark: SparkSession,
    paths: str | Iterable[str],
    schema: T.StructType | None = None,
    infer: bool = False,
    **options: str,
) -> DataFrame:
    """Read headed CSV files: with a declared schema, by inference, or all as text.

    The declared schema is applied by position and the header's names are ignored.
    Inference costs an extra pass over the input.
    """
    reader = spark.read.option("header", True).options(**{**CSV_OPTIONS, **options})
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def files_named(lines: DataFrame, prefix: str, file_col: str = "file_name") -> DataFrame:
    """Lines of the files whose last path segment starts with ``prefix``."""
    return lines.filter(last_segment(F.col(file_col)).startswith(prefix))


def parse_line(line: Column, schema: T.StructType, options: dict | None = None) -> Column:
    """One CSV line parsed into a struct of ``schema``, by position."""
    return F.from_csv(line, ddl(schema), {**CSV_OPTIONS, **(options or {})})


def parse_lines(
    lines: DataFrame,
    schema: T.StructType,
    keep: Iterable[str] = (),
    line_col: str = "line",
    line_no_col: str = "line_no",
    options: dict | None = None,
) -> DataFrame:
    """Typed rows from a table of CSV lines, skipping each file's header (line 1).

    ``keep`` names input columns to carry next to the parsed fields, such as the file
    name and line number.
    """
    parsed = parse_line(F.col(line_col), schema, options).alias("_row")
    return (
        lines.filter(F.col(line_no_col) > 1)
        .select(*keep, parsed)
        .select(*keep, *[F.col("_row")[f.name].alias(f.name) for f in schema.fields])
    )


# A comma and the field after it: quoted (a doubled quote stands for one), quoted without an end, or bare.
_FIELD = r',(?:"(?:[^"]++|"")*+(?:"[^,]*+|$)|[^,]*+)'


def raw_fields(line: Column) -> Column:
    """The texts of a CSV line's fields in their order, without their enclosing quotes, whatever the schema expects."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(0))

    def text(field: Column) -> Column:
        bare = F.substring(field, 2, 1 << 30)
        quoted = F.regexp_extract(bare, r'^"((?:[^"]++|"")*+)(?:" *+)?$', 1)
        return F.when(bare.rlike(r'^"(?:[^"]++|"")*+(?:" *+)?$'), F.replace(quoted, F.lit('""'), F.lit('"'))).otherwise(bare)

    return F.transform(found, text)


def lost_values(lines: DataFrame, schema: T.StructType, keep: Iterable[str] = ("file_name", "line_no")) -> DataFrame:
    """Field values of data lines that typed parsing turns into null or leaves out.

    A row has ``position`` (from 1), ``column_name`` (null beyond the last column) and ``value``, the field's text. Whether a field
    is lost is decided by the same parse that ``parse_lines`` does. Empty fields and ``\\N`` hold no value.
    """
    parsed = parse_line(F.col("line"), schema)
    # Text columns lose nothing; they count as found.
    found = [F.lit(True) if isinstance(f.dataType, T.StringType) else F.col("_row")[f.name].isNotNull() for f in schema.fields]
    rows = lines.where(F.col("line_no") > 1).select(*keep, parsed.alias("_row"), raw_fields(F.col("line")).alias("_fields"))
    rows = rows.select(*keep, F.array(*found).alias("_found"), F.posexplode("_fields").alias("_at", "value"))
    names = F.array(*[F.lit(f.name) for f in schema.fields])
    lost = ~F.coalesce(F.get("_found", F.col("_at")), F.lit(False)) & ~F.col("value").isin("", r"\N")
    return rows.where(lost).select(*keep, (F.col("_at") + 1).alias("position"), F.get(names, F.col("_at")).alias("column_name"), "value")
