"""Property tests: generated batches of rows against plain-Python statements of the rules."""

from __future__ import annotations

import csv
import io
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions import labels
from paddock.operators.ordering import with_positions
from paddock.sources.csv import parse_lines

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))

boundary_doubles = st.sampled_from([-10.0, 10.0, 0.0, -0.0, 9.999999, -9.999999, float("nan"), None])
doubles = st.one_of(boundary_doubles, st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))
altitudes = st.one_of(st.sampled_from([99, 100, 199, 200, 0, None]), st.integers(-10_000, 10_000))
refs = st.one_of(st.sampled_from(["albert_park", "sepang", "bahrain", "Bahrain", "sepang ", "", None]), st.text(max_size=8))


def _band(alt):
    if alt is None:
        return None
    return "Baja" if alt < 100 else "Media" if alt < 200 else "Alta"


def _equator(lat):
    return "Cerca del ecuador" if lat is not None and not math.isnan(lat) and -10 < lat < 10 else "Lejos del ecuador"


def _diff(a, b):
    if a is None or b is None or math.isnan(a - b):
        return None
    d = int(abs(a - b))
    return d if -(2**31) <= d < 2**31 else None


@SETTINGS
@given(st.lists(st.tuples(doubles, doubles, altitudes, refs), min_size=1, max_size=40))
def test_labels_follow_the_rules(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, alt int, ref string")
    got = df.select(
        labels.near_equator("a"), labels.abs_diff_int("a", "b"), labels.altitude_band("alt"), labels.race_type("ref")
    ).collect()
    for (a, b, alt, ref), out in zip(rows, got):
        assert out[0] == _equator(a)
        assert out[1] == _diff(a, b)
        assert out[2] == _band(alt)
        assert out[3] == ("Internacional" if ref in ("albert_park", "sepang", "bahrain") else "Local")


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 20)), st.integers(0, 3)), min_size=1, max_size=60))
def test_positions_match_a_sort(spark, rows):
    df = spark.createDataFrame(rows, "k long, v long").repartition(3)
    out = sorted(with_positions(df, [F.col("k").asc_nulls_first()]).collect(), key=lambda r: r.pos)
    assert [r.pos for r in out] == list(range(1, len(rows) + 1))
    expected_keys = sorted((k for k, _ in rows), key=lambda k: (k is not None, k or 0))
    assert [r.k for r in out] == expected_keys
    assert sorted((r.k is None, r.k or 0, r.v) for r in out) == sorted((k is None, k or 0, v) for k, v in rows)


text_fields = st.text(
    alphabet=st.characters(blacklist_categories=("Cs", "Cc"), blacklist_characters='"\\\r\n'), min_size=1, max_size=12
)


@SETTINGS
@given(st.lists(st.tuples(st.integers(-(2**31), 2**31 - 1), text_fields, st.floats(allow_nan=False, allow_infinity=False, width=32)), min_size=1, max_size=30))
def test_csv_lines_round_trip(spark, rows):
    """Rows written as quoted CSV lines parse back to the same values."""
    lines = []
    for row in rows:
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_NONNUMERIC, lineterminator="").writerow(row)
        lines.append(buf.getvalue())
    table = spark.createDataFrame(
        [(i + 1, line) for i, line in enumerate(["i,s,x", *lines])], "line_no long, line string"
    )
    schema = T.StructType(
        [T.StructField("i", T.LongType()), T.StructField("s", T.StringType()), T.StructField("x", T.DoubleType())]
    )
    got = parse_lines(table, schema, keep=("line_no",)).orderBy("line_no").collect()
    assert [(r.i, r.s, r.x) for r in got] == [(i, s, float(repr(x))) for i, s, x in rows]
