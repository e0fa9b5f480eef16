"""Records that are delivered again: their latest version, their history, and what was known on a given day.

A record's version is one delivered row. Of the rows with one key, the one with the greatest day of delivery counts, then the
one with the greatest delivery number; it counts whole, its nulls included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY, NUMBER = "delivered", "delivery_id"


def latest_versions(rows: DataFrame, key: str) -> DataFrame:
    """The latest version of each key, with all columns. Rows with a null key replace nothing and all stay.

    This is an aggregation, not a window: each task keeps one row a key before the shuffle, so a key with very many versions
    costs no task more than others. Rows without a key are grouped by their own delivery number, which spreads them.

    Tasks sort their rows for that, and a file can be one piece to a scan. So the rows are first dealt into partitions of even size,
    which bounds a task's memory however large the files are.
    """
    own = F.when(F.col(key).isNull(), F.col(NUMBER))
    latest = F.max_by(F.struct(*rows.columns), F.struct(DAY, NUMBER)).alias("_latest")
    even = rows.hint("rebalance", NUMBER)
    return even.groupBy(F.col(key).alias("_key"), own.alias("_own")).agg(latest).select("_latest.*")


def _day_versions(rows: DataFrame, key: str) -> DataFrame:
    """(key, day, _version): the version that counts after each day with deliveries of a key."""
    version = F.max_by(F.struct(*rows.columns), F.col(NUMBER)).alias("_version")
    return rows.where(F.col(key).isNotNull()).groupBy(key, DAY).agg(version)


def version_history(rows: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """``key, valid_from, valid_to`` and ``values`` for each unbroken period in which a key's ``values`` stay the same.

    ``valid_to`` is null for the period that still holds. Nulls equal nulls and NaN equals NaN. A window holds one row for each
    day on which its key was delivered, so its size is bounded by the days, however many rows a key has.
    """
    by_day = Window.partitionBy(key).orderBy(DAY)
    days = _day_versions(rows, key).select(key, DAY, F.struct(*[F.col("_version")[v].alias(v) for v in values]).alias("_values"))
    first = F.lag(DAY).over(by_day).isNull()
    changed = days.withColumn("_new", first | ~F.col("_values").eqNullSafe(F.lag("_values").over(by_day))).where("_new")
    return changed.select(
        key, F.col(DAY).alias("valid_from"), F.date_sub(F.lead(DAY).over(by_day), 1).alias("valid_to"), "_values.*"
    )


def with_version_known(facts: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``facts`` with ``_version``, the version of their key that was the latest on their own day of delivery.

    Facts whose key is null or had not been delivered by then are left out. The version is worked out once for each key and day
    on which facts were delivered; the facts then meet exactly one row by both columns. So a busy key is neither
    multiplied by its versions nor sorted in one task: adaptive execution can split its rows.
    """
    asked = facts.where(F.col(key).isNotNull()).select(key, DAY).distinct()
    until = Window.partitionBy(key).orderBy(DAY)
    known = asked.join(_day_versions(rows, key), [key, DAY], "full").withColumn(
        "_version", F.last("_version", ignorenulls=True).over(until)
    )
    return facts.join(known.where(F.col("_version").isNotNull()), [key, DAY])


def late_rows(rows: DataFrame, season: str = "year") -> DataFrame:
    """Rows delivered after rows of later seasons: ``latest_year``, ``seasons_late`` and ``days_late`` are added.

    Only rows of earlier days make a row late. What there is to know is in the first day of each season and the greatest season of
    each day: both tables have a row for each season or day, so the windows over them are small whatever the input, and
    the rows themselves are never ordered.
    """
    seen = rows.where(F.col(season).isNotNull()).select(season, DAY).distinct()
    later = Window.orderBy(F.col(season).desc()).rowsBetween(Window.unboundedPreceding, -1)
    seasons = seen.groupBy(season).agg(F.min(DAY).alias("_first")).select(season, F.min("_first").over(later).alias("_since"))
    earlier = Window.orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    days = seen.groupBy(DAY).agg(F.max(season).alias("_last")).select(DAY, F.max("_last").over(earlier).alias("latest_year"))
    return (
        rows.join(seasons, season)
        .where(F.col("_since") < F.col(DAY))
        .join(days, DAY)
        .withColumn("seasons_late", F.col("latest_year") - F.col(season))
        .withColumn("days_late", F.date_diff(DAY, "_since"))
        .drop("_since")
    )


def changed_figures(before: DataFrame, after: DataFrame, key: str, figures: Sequence[str]) -> DataFrame:
    """``key, figure, value_before, value_after`` (as text) for each figure that differs between two summaries by ``key``.

    A key that one summary lacks has null figures there; two nulls are equal.
    """
    old = before.select(key, *[F.col(f).cast("string").alias(f"_{f}") for f in figures])
    both = old.join(after.select(key, *[F.col(f).cast("string").alias(f) for f in figures]), key, "full")
    each = [F.struct(F.lit(f).alias("figure"), F.col(f"_{f}").alias("value_before"), F.col(f).alias("value_after")) for f in figures]
    return both.select(key, F.inline(F.array(*each))).where(~F.col("value_before").eqNullSafe(F.col("value_after")))
