"""Physical plans: filters and columns reach the scans, and no Python runs in the jobs."""

from __future__ import annotations

import contextlib
import io
import os
import re
import uuid

from pyspark.sql import functions as F

from paddock.operators.join import join_on_key
from paddock.plans.racing import jobs
from paddock.plans.racing import layers as medallion
from paddock.plans.scans import jobs as scan_jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_silver_runs_without_python_and_pushes_the_season_filter(spark, data_root):
    plan = _plan(jobs.silver_rows(spark, os.path.join(data_root, "sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "GreaterThan(year,1978)" in plan
    read_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert len(read_schemas) == 2 and not any("url" in line for line in read_schemas)


def test_silver_from_bronze_prunes_season_partitions(spark, data_root, scratch_dir):
    token = uuid.uuid4().hex[:8]
    layers = medallion.Layers(bronze=f"b_{token}", silver=f"s_{token}", golden=f"g_{token}", location=scratch_dir)
    jobs.bronze_races(spark, os.path.join(data_root, "sf0.001"), layers)
    jobs.bronze_circuits(spark, os.path.join(data_root, "sf0.001"), layers)
    silver = medallion.silver(medallion.read_bronze_races(spark, layers), medallion.read_bronze_circuits(spark, layers))
    plan = _plan(silver)
    assert "PartitionFilters: [isnotnull(race_year" in plan and "(race_year" in plan and "> 1978)" in plan


def test_gold_reads_only_the_six_columns_it_needs(spark, data_root, scratch_dir):
    token = uuid.uuid4().hex[:8]
    layers = medallion.Layers(silver=f"s_{token}", golden=f"g_{token}", location=scratch_dir)
    jobs.silver_races(spark, os.path.join(data_root, "sf0.001"), layers=layers)
    plan = _plan(medallion.gold(medallion.read_silver(spark, layers)))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<race_year:int,location:string,country:string,altitude:int,race_type:string,near_equator:string>"


def test_gate_has_one_small_shuffle(spark, data_root):
    plan = _plan(scan_jobs.findings_gate(spark, os.path.join(data_root, "sf0.01")))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.M)) == 1
    assert "SinglePartition" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema:")][0]
    assert read_schema.startswith("ReadSchema: struct<runs:array<struct<results") and "tool" not in read_schema


def test_busy_venue_partition_is_split_when_the_join_shuffles(spark):
    """Without a broadcast, adaptive execution splits the partition of a venue with half the races."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        races = spark.range(200_000).select(
            F.col("id").alias("race_id"),
            F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id") % 1000).alias("circuit_id"),
        ).repartition(8)
        circuits = spark.range(1000).select(F.col("id").alias("circuit_id"), (F.col("id") * 3).alias("altitude"))
        joined = join_on_key(races, circuits, "circuit_id")
        assert joined.count() == 200_000
        joined.collect()
        plan = _plan(joined)
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert "isFinalPlan=true" in plan
    assert "SortMergeJoin" in plan and "skew=true" in plan


def test_first_findings_use_a_distributed_top_k(spark, data_root):
    plan = _plan(scan_jobs.findings_first_n_reports(spark, os.path.join(data_root, "sf0.01")))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_files_per_rule_spread_a_busy_rule_by_file_first(spark, data_root):
    plan = _plan(scan_jobs.kept_findings_by_rule(spark, os.path.join(data_root, "sf0.01")))
    exchanges = re.findall(r"^Arguments: (hashpartitioning\([^)]*\))", plan, flags=re.M)
    assert len(exchanges) == 2
    assert "rule_id" in exchanges[0] and "source" in exchanges[0]
    assert "source" not in exchanges[1]
    assert "SortAggregate" not in plan


def test_gold_aggregates_rows_by_hashing_before_the_string_maxima(spark, data_root):
    plan = _plan(medallion.gold(jobs.silver_rows(spark, os.path.join(data_root, "sf0.01"))))
    nodes = re.findall(r"^\(\d+\) (\w+)", plan, flags=re.M)
    first_hash = nodes.index("HashAggregate")
    assert "SortAggregate" not in nodes[:first_hash]
    assert nodes[first_hash + 1] == "Exchange"
