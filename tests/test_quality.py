"""Data-quality checks: rejected races, repeated keys and null keys."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from paddock.operators import quality
from paddock.plans.racing import jobs
from paddock.schemas import CIRCUITS_CSV


def test_rejects_and_silver_account_for_every_race(spark, data_root):
    tables = os.path.join(data_root, "odd")
    races = jobs.race_rows(spark, tables).count()
    rejected = jobs.silver_rejects(spark, tables)
    # Race rows that reach silver: a circuit key that some circuit row has, after 1978.
    matched = (
        jobs.race_rows(spark, tables)
        .join(jobs.circuit_rows(spark, tables).select("circuitId").distinct(), "circuitId", "left_semi")
        .where(F.col("year") > 1978)
        .count()
    )
    assert rejected.count() + matched == races
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"no_key", "no_circuit", "season"}


def test_reject_reasons_follow_rule_order(spark):
    races = spark.createDataFrame(
        [(None, 1950, None), (1, None, 99), (2, 1978, 1), (3, None, 1), (4, 1990, 1), (5, 1990, 2)],
        "race_id long, race_year int, circuit_id long",
    )
    circuits = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "circuit_id long, circuit_ref string")
    got = {r.race_id: r.reason for r in quality.silver_rejects(races, circuits).collect()}
    assert got == {None: "no_key", 1: "no_circuit", 2: "season", 3: "season"}


def test_repeated_keys_count_copies_and_versions(spark):
    rows = spark.createDataFrame(
        [(1, float("nan"), None), (1, float("nan"), None), (1, 2.0, "x"), (2, 1.0, "a"), (3, 1.0, "a"), (3, 1.0, "A")],
        "k long, x double, s string",
    )
    got = {r.k: (r.copies, r.versions) for r in quality.repeated_keys(rows, "k").collect()}
    assert got == {1: (3, 2), 3: (2, 2)}


def test_null_key_lines_skip_headers(spark):
    # Made-up delivered lines, some with broken keys.
    lines = spark.createDataFrame(
        [
            ("circuits_a.csv", 1, "circuitId,circuitRef"),
            ("circuits_a.csv", 2, "\\N,a"),
            ("circuits_a.csv", 3, ",b"),
            ("circuits_a.csv", 4, "4294967296,c"),
            ("circuits_a.csv", 5, "12,d"),
            ("circuits_a.csv", 6, "x1,e"),
        ],
        "file_name string, line_no long, line string",
    )
    got = sorted(r.line_no for r in quality.null_key_lines(lines, CIRCUITS_CSV, "circuitId").collect())
    assert got == [2, 3, 4, 6]
