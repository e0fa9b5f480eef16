"""The silver and gold rules on a small hand-worked set of circuits and races."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.functions import labels
from paddock.operators import summaries
from paddock.operators.cleanse import any_key_present, drop_all_null_rows
from paddock.plans.racing import layers as medallion

CIRCUITS_SCHEMA = (
    "circuitId bigint, circuitRef string, name string, location string, country string, "
    "lat double, lng double, alt int, url string"
)
RACES_SCHEMA = (
    "raceId bigint, year int, round int, circuitId bigint, name string, date date, time string, url string"
)

# Made-up circuits for the test, at the label boundaries: altitude 99/100/199/200, latitude -10/10, a null
# reference, a null latitude, a null altitude and a reference that differs only in case.
CIRCUITS = [
    (1, "albert_park", "c1", "A", "Australia", -37.5, 1.0, 99, "u1"),
    (2, "sepang", "c2", "B", "Malaysia", 2.5, 1.0, 100, "u2"),
    (3, "north_edge", "c3", None, "UK", 10.0, 1.0, 199, "u3"),
    (4, "south_edge", "c4", "D", "USA", -10.0, 1.0, 200, "u4"),
    (5, None, "c5", "E", "UAE", None, 1.0, -7, "u5"),
    (6, "Bahrain", "c6", "F", None, 9.99, 1.0, None, "u6"),
]

RACES = [
    (10, 1978, 1, 1, "r"),
    (11, 1979, 1, 1, "r"),
    (12, 1979, 1, 2, "r"),
    (13, 1980, 1, 3, "r"),
    (14, 1980, 1, 4, "r"),
    (None, 1980, 1, 5, "r"),
    (15, 1981, 1, 6, "r"),
    (16, 1981, 1, 99, "r"),
    (17, None, 1, 1, "r"),
    (18, 1981, 1, None, "r"),
    (None, 1981, 1, None, "r"),
]

AS_OF = dt.date(2025, 6, 1)


def _frames(spark, circuits=CIRCUITS):
    c = spark.createDataFrame(circuits, CIRCUITS_SCHEMA)
    r = spark.createDataFrame(
        [(*x, dt.date(2000, 1, 1), None, None) for x in RACES], RACES_SCHEMA
    )
    return medallion.bronze_races(r), medallion.bronze_circuits(c)


def _silver(spark, circuits=CIRCUITS):
    races, circuits_df = _frames(spark, circuits)
    return medallion.silver(races, circuits_df, as_of=AS_OF)


def test_silver_labels_at_the_boundaries(spark):
    rows = {
        (r.race_id, r.circuit_id): r
        for r in _silver(spark).collect()
    }
    assert set(rows) == {(11, 1), (12, 2), (13, 3), (14, 4), (None, 5), (15, 6)}
    expected = {
        1: ("Baja", "Internacional", "Lejos del ecuador", 0),
        2: ("Media", "Internacional", "Cerca del ecuador", 0),
        3: ("Media", "Local", "Lejos del ecuador", 0),
        4: ("Alta", "Local", "Lejos del ecuador", 0),
        5: ("Baja", "Local", "Lejos del ecuador", None),
        6: (None, "Local", "Cerca del ecuador", 0),
    }
    for (_, circuit), row in rows.items():
        assert (row.altitude_category, row.race_type, row.near_equator, row.lat_diff) == expected[circuit]
        assert row.years_diferences == 2025 - row.race_year


def test_gold_matches_hand_worked_rows(spark):
    gold = medallion.gold(_silver(spark)).collect()
    assert [tuple(r) for r in gold] == [
        (1981, 1, None, None, None, "Local", "Cerca del ecuador"),
        (1980, 2, 200, -7, "USA", "Local", "Lejos del ecuador"),
        (1979, 2, 100, 99, "Malaysia", "Internacional", "Lejos del ecuador"),
    ]


def test_repeated_circuit_key_multiplies_race_rows(spark):
    gold = medallion.gold(_silver(spark, CIRCUITS + [CIRCUITS[1]])).collect()
    assert {r.race_year: r.conteo for r in gold}[1979] == 3


def test_race_without_key_is_not_counted_per_circuit(spark):
    groups = {(r.country, r.circuit_ref): r.num_races_1978 for r in summaries.races_per_circuit(_silver(spark)).collect()}
    assert groups[("UAE", None)] == 0
    assert groups[("Malaysia", "sepang")] == 1


def test_cleansing_does_not_change_silver(spark):
    races, circuits = _frames(spark)
    joined = races.join(circuits.drop("ingestion_date"), "circuit_id").where(F.col("race_year") > 1978)
    assert joined.count() == _silver(spark).count()


def test_drop_all_null_rows_counts_nan_as_null(spark):
    df = spark.createDataFrame(
        [(None, None), (float("nan"), None), (1.0, None), (None, "x")], "a double, b string"
    )
    assert sorted(drop_all_null_rows(df).collect(), key=str) == sorted(
        [(1.0, None), (None, "x")], key=str
    )


def test_any_key_present_keeps_empty_and_unmatched_keys(spark):
    df = spark.createDataFrame([(None, ""), (None, None), (-1, None)], "k bigint, ref string")
    assert any_key_present(df, ["k", "ref"]).count() == 2


@pytest.mark.parametrize(
    "alt,band", [(-30, "Baja"), (0, "Baja"), (99, "Baja"), (100, "Media"), (199, "Media"), (200, "Alta"), (3200, "Alta"), (None, None)]
)
def test_altitude_band(spark, alt, band):
    df = spark.createDataFrame([(alt,)], "alt int")
    assert df.select(labels.altitude_band("alt")).first()[0] == band


def test_altitude_band_agrees_with_python_function(spark):
    """The column expression gives the same label as the row-at-a-time rule for every integer."""

    def band(altitude):
        if altitude < 100:
            return "Baja"
        if altitude < 200:
            return "Media"
        return "Alta"

    as_udf = F.udf(band, "string")
    df = spark.range(-500, 4000).select(F.col("id").cast("int").alias("alt"))
    mismatched = df.where(~labels.altitude_band("alt").eqNullSafe(as_udf("alt")))
    assert mismatched.count() == 0


@pytest.mark.parametrize(
    "a,b,expected",
    [(2.9, 0.0, 2), (-2.9, 0.0, 2), (0.0, 2.9, 2), (10.0, -10.0, 20), (1.0, None, None), (float("nan"), 1.0, None), (1e12, 0.0, None)],
)
def test_abs_diff_int_truncates(spark, a, b, expected):
    df = spark.createDataFrame([(a, b)], "a double, b double")
    assert df.select(labels.abs_diff_int("a", "b")).first()[0] == expected


@pytest.mark.parametrize(
    "lat,label",
    [(-10.0, "Lejos del ecuador"), (10.0, "Lejos del ecuador"), (-9.99, "Cerca del ecuador"), (0.0, "Cerca del ecuador"),
     (None, "Lejos del ecuador"), (float("nan"), "Lejos del ecuador")],
)
def test_near_equator_is_strict(spark, lat, label):
    df = spark.createDataFrame([(lat,)], "lat double")
    assert df.select(labels.near_equator("lat")).first()[0] == label


@pytest.mark.parametrize(
    "ref,label",
    [("albert_park", "Internacional"), ("bahrain", "Internacional"), ("Bahrain", "Local"), ("sepang ", "Local"), (None, "Local")],
)
def test_race_type_is_exact(spark, ref, label):
    df = spark.createDataFrame([(ref,)], "ref string")
    assert df.select(labels.race_type("ref")).first()[0] == label


def test_years_since_is_negative_for_future_seasons(spark):
    df = spark.createDataFrame([(2030,), (None,), (1950,)], "y int")
    assert [r[0] for r in df.select(labels.years_since("y", dt.date(2025, 1, 1))).collect()] == [-5, None, 75]


def test_load_instant_is_one_value(spark):
    df = spark.range(1000).repartition(8).select(labels.load_instant().alias("t"))
    assert df.select("t").distinct().count() == 1
    fixed = dt.datetime(2025, 1, 2, 3, 4, 5)
    assert df.select(labels.load_instant(fixed)).distinct().collect()[0][0] == fixed
