"""Row filters applied before the silver join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_all_null_rows(df: DataFrame) -> DataFrame:
    """Remove rows whose every column is null; NaN counts as null. Rows with some values stay."""
    return df.dropna(how="all")


def any_key_present(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows where at least one of ``keys`` is not null (any value counts, even '')."""
    if not keys:
        raise ValueError("need at least one key")
    return df.filter(reduce(lambda a, b: a | b, [F.col(k).isNotNull() for k in keys]))


def after_year(df: DataFrame, column: str = "race_year", bound: int = 1978) -> DataFrame:
    """Keep rows with ``column > bound``; the bound itself and null years are removed."""
    return df.filter(F.col(column) > F.lit(bound))


def cleanse(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The silver cleansing: drop all-null rows, then rows without any of ``keys``."""
    return any_key_present(drop_all_null_rows(df), keys)
