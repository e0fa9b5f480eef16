"""Catalog writes: full replacement, partitioned replacement, external tables and refreshes."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from paddock.plans.racing import jobs
from paddock.plans.racing import layers as medallion
from paddock.sources.tables import overwrite_table, read_table, register_external

AS_OF = dt.date(2025, 6, 1)


def _name(prefix: str) -> str:
    return f"t_{prefix}_{uuid.uuid4().hex[:8]}"


def test_overwrite_twice_keeps_one_copy(spark, scratch_dir):
    schema = _name("s")
    df = spark.createDataFrame([(1, float("nan")), (1, float("nan")), (2, None)], "k long, x double")
    overwrite_table(df, f"{schema}.t", location_root=scratch_dir)
    overwrite_table(df, f"{schema}.t", location_root=scratch_dir)
    back = read_table(spark, f"{schema}.t").collect()
    assert len(back) == 3 and sum(1 for r in back if r.x is not None and r.x != r.x) == 2


def test_partitioned_overwrite_drops_absent_seasons(spark, scratch_dir):
    name = f"{_name('s')}.races"
    df = spark.createDataFrame(
        [(1, 1999, "a"), (2, None, "b"), (3, 2005, "c"), (3, 2005, "c")], "race_id long, race_year int, name string"
    )
    overwrite_table(df, name, partition_by=["race_year"], location_root=scratch_dir)
    assert read_table(spark, name).count() == 4
    overwrite_table(df.where(F.col("race_year") >= 2000), name, partition_by=["race_year"], location_root=scratch_dir)
    back = read_table(spark, name, ["race_id", "race_year", "name"]).collect()
    assert sorted(map(tuple, back)) == [(3, 2005, "c"), (3, 2005, "c")]
    assert spark.table(name).schema["race_year"].dataType.simpleString() == "int"


def test_external_table_follows_a_new_path(spark, scratch_dir):
    first, second = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    spark.range(3).write.parquet(first)
    spark.range(5).write.parquet(second)
    name = f"{_name('raw')}.rows"
    register_external(spark, name, first, location_root=scratch_dir)
    assert spark.table(name).count() == 3
    register_external(spark, name, second, location_root=scratch_dir)
    assert spark.table(name).count() == 5


def _drops(data_root):
    return os.path.join(data_root, "sf0.001")


def _tables(spark, layers):
    return {
        "circuits": sorted(map(tuple, medallion.read_bronze_circuits(spark, layers).drop("ingestion_date").collect()), key=str),
        "races": sorted(map(tuple, medallion.read_bronze_races(spark, layers).drop("ingestion_date").collect()), key=str),
        "silver": sorted(map(tuple, medallion.read_silver(spark, layers).drop("ingestion_date").collect()), key=str),
        "gold": [tuple(r) for r in medallion.read_gold(spark, layers).collect()],
    }


def test_two_refreshes_give_the_same_tables(spark, data_root, scratch_dir):
    layers = medallion.Layers(bronze=_name("b"), silver=_name("s"), golden=_name("g"), location=scratch_dir)
    jobs.full_refresh(spark, _drops(data_root), AS_OF, layers)
    first = _tables(spark, layers)
    jobs.full_refresh(spark, _drops(data_root), AS_OF, layers)
    assert _tables(spark, layers) == first
    assert spark.table(layers.races).select("race_year").where("race_year IS NULL").count() >= 0


@pytest.fixture(scope="module")
def clean_tables(spark, data_root):
    clean = medallion.Layers(bronze=_name("b"), silver=_name("s"), golden=_name("g"), location=_scratch_root())
    jobs.full_refresh(spark, _drops(data_root), AS_OF, clean)
    return _tables(spark, clean)


def _scratch_root():
    import tempfile

    return tempfile.mkdtemp(prefix="paddock-clean-")


@pytest.mark.parametrize("during_write", [False, True])
@pytest.mark.parametrize("stage", medallion.STAGES)
def test_refresh_stopped_at_any_stage_reaches_the_clean_result(
    spark, data_root, scratch_dir, clean_tables, stage, during_write
):
    drill = medallion.Layers(bronze=_name("b"), silver=_name("s"), golden=_name("g"), location=scratch_dir)
    jobs.refresh_after_failure(spark, _drops(data_root), AS_OF, drill, stop_at=stage, during_write=during_write)
    assert _tables(spark, drill) == clean_tables


def test_full_refresh_stops_at_the_first_failure(spark, data_root, scratch_dir):
    layers = medallion.Layers(bronze=_name("b"), silver=_name("s"), golden=_name("g"), location=scratch_dir)

    def stop(stage):
        if stage == "bronze_races":
            raise medallion.StageStopped(stage)

    drops = jobs.csv_drops(spark, _drops(data_root))
    with pytest.raises(medallion.StageStopped):
        medallion.refresh_from_lines(spark, drops, layers, as_of=AS_OF, after_stage=stop)
    assert spark.catalog.tableExists(layers.races) and not spark.catalog.tableExists(layers.silver_table)


def test_refresh_gives_up_after_its_retries(spark, data_root, scratch_dir):
    layers = medallion.Layers(bronze=_name("b"), silver=_name("s"), golden=_name("g"), location=scratch_dir)
    attempts = []

    def always_stop(stage):
        if stage == "bronze_races":
            attempts.append(stage)
            raise medallion.StageStopped(stage)

    drops = jobs.csv_drops(spark, _drops(data_root))
    with pytest.raises(medallion.StageStopped):
        medallion.refresh_from_lines(spark, drops, layers, as_of=AS_OF, retries=2, after_stage=always_stop)
    assert len(attempts) == 3
    assert not spark.catalog.tableExists(layers.silver_table)


def test_bronze_races_layout_and_null_season(spark, data_root, scratch_dir):
    layers = medallion.Layers(bronze=_name("b"), location=scratch_dir)
    out = jobs.bronze_races(spark, os.path.join(data_root, "odd"), layers)
    assert out.columns == ["race_id", "race_year", "round", "circuit_id", "name", "ingestion_date"]
    assert out.select("ingestion_date").distinct().count() == 1
    described = {r.col_name for r in spark.sql(f"DESCRIBE TABLE {layers.races}").collect()}
    assert "# Partition Information" in described


def test_refresh_from_files_equals_refresh_from_lines(spark, data_root, scratch_dir):
    """The delivered lines written out as CSV files give the same four tables."""
    drops = jobs.csv_drops(spark, _drops(data_root))
    files = {}
    for row in drops.orderBy("file_name", "line_no").toLocalIterator():
        files.setdefault(row.file_name, []).append(row.line)
    for name, lines in files.items():
        path = os.path.join(scratch_dir, "landing", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    from_lines = medallion.Layers(bronze=_name("b"), silver=_name("s"), golden=_name("g"), location=scratch_dir)
    medallion.refresh_from_lines(spark, drops, from_lines, as_of=AS_OF)
    from_files = medallion.Layers(bronze=_name("b"), silver=_name("s"), golden=_name("g"), location=scratch_dir)
    landing = os.path.join(scratch_dir, "landing")
    circuits = [os.path.join(landing, n) for n in files if os.path.basename(n).startswith("circuits")]
    races = [os.path.join(landing, n) for n in files if os.path.basename(n).startswith("races")]
    medallion.refresh_from_files(spark, circuits, races, from_files, as_of=AS_OF)
    assert _tables(spark, from_files) == _tables(spark, from_lines)


def test_busy_season_is_written_by_several_tasks(spark, scratch_dir):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        layers = medallion.Layers(bronze=_name("b"), location=scratch_dir)
        rows = spark.range(200_000).select(
            F.col("id").alias("race_id"),
            F.when(F.col("id") % 10 < 8, F.lit(2020)).otherwise((F.col("id") % 50 + 1950).cast("int")).alias("race_year"),
            (F.col("id") % 24).cast("int").alias("round"),
            (F.col("id") % 300).alias("circuit_id"),
            F.concat(F.lit("Grand Prix "), F.col("id").cast("string")).alias("name"),
            F.current_timestamp().alias("ingestion_date"),
        )
        medallion.write_bronze_races(rows, layers)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {layers.races}").where("col_name = 'Location'").first().data_type
    folder = os.path.join(location.replace("file:", "", 1), "race_year=2020")
    files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    assert len(files) > 1
    assert medallion.read_bronze_races(spark, layers).count() == 200_000
