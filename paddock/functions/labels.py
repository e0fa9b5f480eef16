"""Column expressions for the circuit and race labels.

Every function takes and returns Columns, so the labels stay inside Spark's generated code
instead of a Python worker.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Circuit references that mark an international race, compared exactly.
INTERNATIONAL_REFS = ("albert_park", "sepang", "bahrain")

# Race-type and equator labels, as stored in silver and gold.
INTERNATIONAL, LOCAL = "Internacional", "Local"
NEAR_EQUATOR, FAR_FROM_EQUATOR = "Cerca del ecuador", "Lejos del ecuador"

# Altitude bands: below 100 m, 100 m up to 200 m, 200 m and above.
ALTITUDE_BOUNDS = (100, 200)
ALTITUDE_LABELS = ("Baja", "Media", "Alta")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucketize(c: Column | str, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label a value by half-open bands: ``labels[i]`` for ``bounds[i-1] <= v < bounds[i]``.

    The last band has its own condition, so a null value gets a null label instead of
    falling through to the last band.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    c = _col(c)
    expr = F.when(c < bounds[0], F.lit(labels[0]))
    for bound, label in zip(bounds[1:], labels[1:-1]):
        expr = expr.when(c < bound, F.lit(label))
    return expr.when(c >= bounds[-1], F.lit(labels[-1]))


def altitude_band(c: Column | str = "altitude") -> Column:
    """Baja, Media or Alta for an altitude in metres; null for an unknown altitude."""
    return bucketize(c, ALTITUDE_BOUNDS, ALTITUDE_LABELS)


def label_in(c: Column | str, values: Sequence[str], yes: str, no: str) -> Column:
    """``yes`` when the value equals one of ``values`` exactly, else ``no`` (null included)."""
    return F.when(_col(c).isin(list(values)), F.lit(yes)).otherwise(F.lit(no))


def race_type(c: Column | str = "circuit_ref", values: Sequence[str] = INTERNATIONAL_REFS) -> Column:
    return label_in(c, values, INTERNATIONAL, LOCAL)


def label_within(c: Column | str, low: float, high: float, yes: str, no: str) -> Column:
    """``yes`` when ``low < value < high``, both strict; else ``no``, also for null and NaN."""
    c = _col(c)
    return F.when((c > low) & (c < high), F.lit(yes)).otherwise(F.lit(no))


def near_equator(c: Column | str = "latitude", low: float = -10.0, high: float = 10.0) -> Column:
    return label_within(c, low, high, NEAR_EQUATOR, FAR_FROM_EQUATOR)


def years_since(c: Column | str, as_of: dt.date | str | None = None) -> Column:
    """Calendar year of ``as_of`` (default: today) minus the year in ``c``."""
    ref = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return (F.year(ref) - _col(c)).cast("int")


def abs_diff_int(a: Column | str, b: Column | str) -> Column:
    """``|a - b|`` truncated toward zero to an integer; null for null, NaN or overflow."""
    return F.abs(_col(a) - _col(b)).try_cast("int")


def load_instant(at: dt.datetime | str | None = None) -> Column:
    """One instant for every row of a load: the query's start time, or a fixed ``at``."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
