"""Laws of the jobs without exact reference SQL, checked on the odd tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from paddock.plans.racing import jobs


def test_sort_ascending_laws(spark, data_root):
    tables = os.path.join(data_root, "odd")
    out = jobs.sort_ascending(spark, tables)
    rows = sorted(out.select("pos", "raceId").collect(), key=lambda r: r.pos)
    assert [r.pos for r in rows] == list(range(1, jobs.race_rows(spark, tables).count() + 1))
    keys = [r.raceId for r in rows]
    nulls = keys.count(None)
    assert all(k is None for k in keys[:nulls]) and keys[nulls:] == sorted(keys[nulls:])
    assert out.drop("pos").exceptAll(jobs.race_rows(spark, tables)).count() == 0
    assert jobs.race_rows(spark, tables).exceptAll(out.drop("pos")).count() == 0


def test_sort_descending_keeps_late_rows_with_their_season(spark, data_root):
    tables = os.path.join(data_root, "odd")
    rows = sorted(jobs.sort_descending(spark, tables).select("pos", "year").collect(), key=lambda r: r.pos)
    years = [r.year for r in rows]
    present = [y for y in years if y is not None]
    assert years[: len(present)] == sorted(present, reverse=True)
    assert all(y is None for y in years[len(present):])


def test_load_instant_is_one_value_within_the_run(spark, data_root):
    tables = os.path.join(data_root, "odd")
    start = dt.datetime.now()
    stamps = jobs.ingestion_timestamp(spark, tables).select("ingestion_date").distinct().collect()
    end = dt.datetime.now()
    assert len(stamps) == 1 and start - dt.timedelta(seconds=1) <= stamps[0][0] <= end
    later = jobs.ingestion_timestamp(spark, tables).select("ingestion_date").first()[0]
    assert later >= stamps[0][0]


def test_years_since_future_seasons_are_negative(spark, data_root):
    tables = os.path.join(data_root, "odd")
    out = jobs.years_since(spark, tables, as_of=dt.date(2026, 12, 31))
    assert out.where((F.col("year") > 2026) & (F.col("years_diferences") >= 0)).count() == 0
    assert out.where(F.col("year").isNull() & F.col("years_diferences").isNotNull()).count() == 0


def test_gold_conteo_sums_to_silver_locations(spark, data_root):
    tables = os.path.join(data_root, "odd")
    silver = jobs.silver_rows(spark, tables)
    located = silver.where(F.col("location").isNotNull()).count()
    assert jobs.season_summary(spark, tables).agg(F.sum("conteo")).first()[0] == located
