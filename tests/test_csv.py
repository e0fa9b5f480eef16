"""CSV parsing: lines held in a table and files read by path give the same typed rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import types as T

from paddock.schemas import CIRCUITS_CSV, RACES_CSV
from paddock.sources.csv import files_named, parse_lines, read_csv

SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("s", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("d", T.DateType()),
    ]
)

# Each line with the row it must give; the lines, dirty ones included, are made up for the test.
CASES = [
    ('1,"a, b",1.5,\\N,2020-03-01', (1, "a, b", 1.5, None, dt.date(2020, 3, 1))),
    ("1,\\N,NaN,7.5,01/03/20", (1, "\\N", float("nan"), None, None)),
    (',"",1,2,2020-03-01', (None, None, 1.0, 2, dt.date(2020, 3, 1))),
    ("1,a", (1, "a", None, None, None)),
    ("1,a,1,2,2020-03-01,extra", (1, "a", 1.0, 2, dt.date(2020, 3, 1))),
    ("4294967296,a,1,2,1950", (None, "a", 1.0, 2, None)),
    ("nineteen,a,high,2,2020-3-1", (None, "a", None, 2, None)),
]


def _same(actual, expected):
    return all(
        a == e or (isinstance(e, float) and a != a and e != e) for a, e in zip(actual, expected)
    )


def _lines(spark, lines, file_name="in/circuits_a.csv"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(["id,s,x,n,d", *lines])]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_lines_parse_as_declared(spark):
    parsed = parse_lines(_lines(spark, [c[0] for c in CASES]), SCHEMA, keep=("line_no",))
    got = {r.line_no: tuple(r)[1:] for r in parsed.collect()}
    for i, (_, expected) in enumerate(CASES):
        assert _same(got[i + 2], expected), (got[i + 2], expected)


def test_file_read_gives_the_same_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "circuits_a.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(["id,s,x,n,d", *[c[0] for c in CASES]]) + "\n")
    from_file = sorted(map(tuple, read_csv(spark, path, SCHEMA).collect()), key=str)
    from_lines = sorted(
        map(tuple, parse_lines(_lines(spark, [c[0] for c in CASES]), SCHEMA).collect()), key=str
    )
    assert len(from_file) == len(from_lines) == len(CASES)
    for a, b in zip(from_file, from_lines):
        assert _same(a, b)


def test_header_of_every_file_is_skipped(spark):
    rows = [
        ("x/circuits_a.csv", 1, "﻿circuitId,circuitRef,name,location,country,lat,lng,alt,url"),
        ("x/circuits_a.csv", 2, '1,"r","n","l","c",1.0,2.0,3,"u"'),
        ("x/circuits_b.csv", 1, "circuitId,circuitRef,name,location,country,lat,lng,alt,url"),
        ("x/circuits_b.csv", 2, '2,"r, s","n","l"," c",NaN,\\N,high,'),
        ("x/races_00.csv", 1, "raceId,year,round,circuitId,name,date,time,url"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    parsed = parse_lines(files_named(lines, "circuits"), CIRCUITS_CSV).orderBy("circuitId").collect()
    assert [r.circuitId for r in parsed] == [1, 2]
    second = parsed[1]
    assert second.circuitRef == "r, s" and second.country == " c"
    assert second.lat != second.lat and second.lng is None and second.alt is None and second.url is None


def test_races_keep_time_as_text_and_only_iso_dates(spark):
    rows = [
        ("races_00.csv", 1, "raceId,year,round,circuitId,name,date,time,url"),
        ("races_00.csv", 2, '7,1999,3,1,"A GP",1999-05-02,14h00,"u"'),
        ("races_00.csv", 3, '8,1999,3,1,"A GP",02/05/99,\\N,"u"'),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = parse_lines(lines, RACES_CSV).orderBy("raceId").collect()
    assert got[0].date == dt.date(1999, 5, 2) and got[0].time == "14h00"
    assert got[1].date is None and got[1].time == "\\N"


def test_doubled_quotes_and_backslashes_in_quoted_fields(spark, scratch_dir):
    data = ['1,"a ""b"" c","x\\",Town,Land,1.5,2.5,3,u', '2,"r","n, m","",Land,1.5,2.5,3,u']
    expected = [(1, 'a "b" c', "x\\", "Town", "Land", 1.5, 2.5, 3, "u"), (2, "r", "n, m", None, "Land", 1.5, 2.5, 3, "u")]
    path = f"{scratch_dir}/circuits_quotes.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(["h,h,h,h,h,h,h,h,h", *data]) + "\n")
    assert sorted(map(tuple, read_csv(spark, path, CIRCUITS_CSV).collect())) == expected
    lines = [(path, i + 2, line) for i, line in enumerate(data)]
    parsed = parse_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"), CIRCUITS_CSV)
    assert sorted(map(tuple, parsed.select(*CIRCUITS_CSV.fieldNames()).collect())) == expected
