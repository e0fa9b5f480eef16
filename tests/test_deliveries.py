"""Records delivered again: hand-worked versions, late rows, lost CSV values, and tables kept current batch by batch."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from paddock.operators import quality, versions
from paddock.plans.racing import deliveries, layers as medallion
from paddock.schemas import CIRCUITS_CSV, RACES_CSV
from paddock.session import fresh_path
from paddock.sources.csv import lost_values, parse_lines, raw_fields
from paddock.streaming.current_rows import CurrentTable, take_deliveries
from paddock.streaming.season_figures import SeasonFigures

RACES = "delivery_id long, delivered date, raceId long, year int, round int, circuitId long, name string"
CIRCUITS = (
    "delivery_id long, delivered date, circuitId long, circuitRef string, name string, location string, country string, "
    "lat double, lng double, alt int"
)


def day(n: int) -> dt.date:
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


def race(number, on, key, year=2000, circuit=1, name="Cup"):
    return (number, day(on), key, year, 1, circuit, name)


def circuit(number, on, key, alt, location="Town", ref="ring"):
    return (number, day(on), key, ref, "Ring", location, "Land", 5.0, 6.0, alt)


def test_latest_version_counts_whole_and_rows_without_key_stay(spark):
    rows = [
        race(1, 0, 7), race(5, 3, 7, name=None), race(3, 3, 7, name="older"),  # a correction to null on the same day
        race(9, 1, 7, name="late"), race(2, 0, None), race(4, 0, None), race(6, 0, 8),
    ]
    found = versions.latest_versions(spark.createDataFrame(rows, RACES), "raceId").collect()
    assert sorted((r.delivery_id, r.name) for r in found) == [(2, "Cup"), (4, "Cup"), (5, None), (6, "Cup")]


def test_latest_versions_are_found_without_a_window(spark):
    plan = versions.latest_versions(spark.createDataFrame([], RACES), "raceId")._jdf.queryExecution().toString()
    assert "Window" not in plan and "Join" not in plan


def test_rows_of_one_large_file_are_dealt_out_before_they_are_sorted(spark):
    plan = versions.latest_versions(spark.createDataFrame([], RACES), "raceId")._jdf.queryExecution().sparkPlan().toString()
    assert "REBALANCE_PARTITIONS" in plan.rpartition("Aggregate")[2]


def test_a_race_corrected_out_of_silver_leaves_it(spark):
    races = [race(1, 0, 1), race(2, 1, 1, year=1950), race(3, 0, 2), race(4, 1, 2, circuit=None), race(5, 0, 3)]
    found = deliveries.current_silver(
        spark.createDataFrame(races, RACES), spark.createDataFrame([circuit(1, 0, 1, 5), circuit(2, 4, 1, 9)], CIRCUITS)
    )
    assert [(r.race_id, r.altitude) for r in found.collect()] == [(3, 9)]


def test_only_rows_of_earlier_days_make_a_row_late(spark):
    rows = [
        race(1, 0, 1, 2000), race(2, 0, 2, 2002), race(3, 3, 3, 2001), race(4, 3, 4, 2005), race(5, 3, 5, None),
        race(6, 4, None, 2001), race(7, 4, 7, 2005),
    ]
    found = versions.late_rows(spark.createDataFrame(rows, RACES)).collect()
    late = {r.delivery_id: (r.latest_year, r.seasons_late, r.days_late) for r in found}
    assert late == {3: (2002, 1, 3), 6: (2005, 4, 4)}


def test_restatements_lead_from_the_earlier_summary_to_the_later(spark):
    schema = "race_year int, conteo long, country string"
    before = {2000: (3, "A"), 2001: (1, None), 2002: (2, "B")}
    after = {2000: (3, "a"), 2001: (1, None), 2003: (4, None)}
    frame = lambda rows: spark.createDataFrame([(y, *v) for y, v in rows.items()], schema)
    changes = versions.changed_figures(frame(before), frame(after), "race_year", ["conteo", "country"]).collect()
    assert {(r.race_year, r.figure): (r.value_before, r.value_after) for r in changes} == {
        (2000, "country"): ("A", "a"), (2002, "conteo"): ("2", None), (2002, "country"): ("B", None), (2003, "conteo"): (None, "4"),
    }


def test_a_cutoff_after_the_last_delivery_changes_nothing(spark, data_root):
    assert deliveries.season_restatements(spark, f"{data_root}/odd", cutoff=dt.date(2026, 12, 31)).count() == 0


def test_history_joins_equal_neighbours_and_keeps_returns(spark):
    nan = float("nan")
    rows = [(i, day(d), 1, lat) for i, (d, lat) in enumerate([(0, nan), (2, nan), (4, None), (4, 1.0), (6, nan), (7, None)])]
    found = versions.version_history(spark.createDataFrame(rows, "delivery_id long, delivered date, k long, lat double"), "k", ["lat"])
    assert [(r.valid_from, r.valid_to, str(r.lat)) for r in found.orderBy("valid_from").collect()] == [
        (day(0), day(3), "nan"), (day(4), day(5), "1.0"), (day(6), day(6), "nan"), (day(7), None, "None"),
    ]


def test_circuit_known_on_a_day_equals_a_plain_search(spark):
    draw = random.Random(3)
    races = [race(i, draw.randrange(12), i, circuit=draw.choice([1, 1, 1, 2, 3, None])) for i in range(200)]
    circuits = [circuit(i, draw.randrange(12), draw.choice([1, 2]), i) for i in range(15)]
    expected = {}
    for r in races:
        known = [(c[1], c[0]) for c in circuits if c[2] == r[5] and c[1] <= r[1]]
        if known:
            expected[r[0]] = max(known)[1]
    found = versions.with_version_known(spark.createDataFrame(races, RACES), spark.createDataFrame(circuits, CIRCUITS), "circuitId")
    rows = found.collect()
    assert len(rows) == len(expected) and {r.delivery_id: r._version.delivery_id for r in rows} == expected


def test_lost_values_are_listed_with_their_place(spark):
    lines = [
        "header,line", '1,ref,"a, b",x,y,NaN,1.5,high,u', '3000000001,"",\\N,,"y","oops",\\N,,u,extra,"more, here"',
        "", '7,r,"a ""q"" b",l,c,1,2,"3"', ",r,n",
    ]
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines, 1)], "file_name string, line_no long, line string")
    found = {(r.line_no, r.position): (r.column_name, r.value) for r in lost_values(rows, CIRCUITS_CSV).collect()}
    assert found == {
        (2, 8): ("alt", "high"), (3, 1): ("circuitId", "3000000001"), (3, 6): ("lat", "oops"), (3, 10): (None, "extra"),
        (3, 11): (None, "more, here"),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fields_agree_with_the_typed_scan(spark, data_root, scale):
    """A text field's raw text is what the scan reads, and a typed field is null exactly if it is listed or empty."""
    drops = spark.read.parquet(f"{data_root}/{scale}/csv_drops.parquet")
    lines = drops.where(F.col("file_name").contains("races"))
    keep = ("file_name", "line_no")
    typed = {(r.file_name, r.line_no): r for r in parse_lines(lines, RACES_CSV, keep=keep).collect()}
    lost = {(r.file_name, r.line_no, r.column_name) for r in lost_values(lines, RACES_CSV).collect()}
    assert lost
    for r in lines.where("line_no > 1").select(*keep, raw_fields(F.col("line")).alias("fields")).collect():
        row = typed[r.file_name, r.line_no]
        for field, text in itertools.zip_longest(RACES_CSV.fields, r.fields[: len(RACES_CSV.fields)], fillvalue=""):
            value = row[field.name]
            if field.dataType.typeName() == "string":
                assert (value or "") == text
            else:
                assert (value is None) == (text in ("", "\\N") or (r.file_name, r.line_no, field.name) in lost)


@pytest.fixture
def arriving(spark):
    """Race deliveries with corrections, repeats and rows without a key, in an order drawn anew for each seed."""
    draw = random.Random(8)
    rows = [race(i, draw.randrange(9), draw.choice([*range(25), None]), draw.choice([1970, 2000, 2001, None]), draw.choice([1, 2, 9, None])) for i in range(120)]

    def write(seed: int, folder: str, batches: int) -> None:
        order = random.Random(seed).sample(rows, len(rows))
        for i in range(batches):
            part = order[i::batches] + order[:3]  # three deliveries come with every batch
            spark.createDataFrame(part, RACES).coalesce(1).write.parquet(f"{folder}/{i:02d}")

    return rows, write


@pytest.mark.parametrize("seed,batches", [(1, 1), (2, 4), (3, 7)])
def test_current_rows_do_not_depend_on_batches_or_order(spark, arriving, seed, batches):
    rows, write = arriving
    run = fresh_path(spark, "test-current")
    write(seed, f"{run}/landing", batches)
    table = CurrentTable(f"default.current_{run[-12:]}", "raceId", f"{run}/table", keys_per_shard=10)
    schema = spark.createDataFrame([], RACES).schema
    for _ in range(2):  # the second call finds nothing new
        take_deliveries(spark, f"{run}/landing", schema, table, f"{run}/checkpoint", files_per_batch=1)
    latest = {r[2]: r for r in sorted(rows, key=lambda r: (r[1], r[0]))}
    latest.pop(None, None)
    expected = [*latest.values(), *[r for r in rows if r[2] is None]]
    assert sorted(map(tuple, table.read(spark).collect())) == sorted(expected, key=lambda r: r[0])


def test_a_batch_that_fails_is_taken_again(spark, arriving):
    rows, write = arriving
    run = fresh_path(spark, "test-restart")
    write(5, f"{run}/landing", 4)
    table = CurrentTable(f"default.restart_{run[-12:]}", "raceId", f"{run}/table", keys_per_shard=10)
    schema, calls = spark.createDataFrame([], RACES).schema, []

    def fail_once(_, touched):
        calls.append(touched)
        if len(calls) == 2:
            raise RuntimeError("stopped after the table was changed")

    arguments = (spark, f"{run}/landing", schema, table, f"{run}/checkpoint", 1)
    with pytest.raises(StreamingQueryException):
        take_deliveries(*arguments, after_batch=fail_once)
    take_deliveries(*arguments, after_batch=fail_once)
    assert len(calls) == 5
    expected = versions.latest_versions(spark.createDataFrame(rows, RACES), "raceId")
    assert sorted(map(tuple, table.read(spark).collect())) == sorted(map(tuple, expected.collect()))


def test_season_figures_equal_a_rebuild_after_every_batch(spark, arriving):
    rows, write = arriving
    run = fresh_path(spark, "test-figures")
    name = run[-12:]
    figures = SeasonFigures(
        CurrentTable(f"default.races_{name}", "raceId", f"{run}/races", 10), CurrentTable(f"default.circuits_{name}", "circuitId", f"{run}/circuits"),
        f"default.raced_{name}", f"default.gold_{name}", f"{run}/raced",
    )
    places = [[circuit(1, 0, 1, 50), circuit(2, 5, 2, 900, None, "sepang")], [circuit(3, 1, 2, 7), circuit(4, 6, 1, None)]]
    write(4, f"{run}/all", 3)
    races = None
    for i in range(3):
        batch = spark.read.parquet(f"{run}/all/{i:02d}")
        batch.write.parquet(f"{run}/landing/races/{i}")
        races = batch if races is None else races.union(batch)
        if i < 2:
            spark.createDataFrame(places[i], CIRCUITS).coalesce(1).write.parquet(f"{run}/landing/circuits/{i}")
        circuits = spark.read.option("recursiveFileLookup", True).parquet(f"{run}/landing/circuits")
        figures.take_circuits(spark, f"{run}/landing/circuits", circuits.schema, f"{run}/checkpoint-c")
        figures.take_races(spark, f"{run}/landing/races", races.schema, f"{run}/checkpoint-r")
        rebuilt = medallion.gold(deliveries.current_silver(races, circuits))
        assert sorted(map(str, figures.read(spark).collect())) == sorted(map(str, rebuilt.collect()))


def test_a_file_with_only_its_header_is_in_the_summary(spark):
    lines = [("in/races_1.csv", 1, "raceId,year"), ("in/races_2.csv", 1, "raceId,year"), ("in/races_2.csv", 2, "7,1999"), ("in/races_2.csv", 3, "x,2001")]
    races = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    found = quality.delivery_summary(races.limit(0), races, CIRCUITS_CSV, RACES_CSV)
    assert sorted(map(tuple, found.collect())) == [("in/races_1.csv", "races", 0, 0, None, None), ("in/races_2.csv", "races", 2, 1, 1999, 2001)]
