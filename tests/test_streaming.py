"""Incremental jobs: a micro-batch that fails part-way is redone once after a restart."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from paddock.operators import findings
from paddock.plans.scans import jobs as scan_jobs
from paddock.sources.tables import ensure_schema, overwrite_table
from paddock.streaming.gate_totals import update_gate_totals
from paddock.plans.racing import layers as medallion
from paddock.streaming import races_ingest
from paddock.streaming.races_ingest import ingest_new_race_files, race_file_stream
from paddock.streaming.silver_incremental import update_silver

HEADER = "raceId,year,round,circuitId,name,date,time,url"


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER, *lines]) + "\n")


def test_failed_batch_is_redone_once(spark, scratch_dir):
    # The race lines below are made up for the test.
    landing, checkpoint = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "checkpoint")
    schema = f"t_{uuid.uuid4().hex[:8]}"
    table = f"{schema}.races"
    ensure_schema(spark, schema, scratch_dir)
    _write(landing, "races_00.csv", [f'{i},{1990 + i % 3},1,{i % 5},"GP {i}",1990-05-01,\\N,"u"' for i in range(50)])
    _write(landing, "races_01.csv", [f'{i},2001,2,7,"GP {i}",2001-05-01,14:00:00,"u"' for i in range(50, 80)])

    failing = race_file_stream(spark, landing).where(
        F.when(F.col("race_id") == 42, F.raise_error(F.lit("stopped in the middle of a batch"))).otherwise(F.lit(True))
    )
    query = (
        failing.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("race_year")
        .trigger(availableNow=True)
        .toTable(table)
    )
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()

    out = ingest_new_race_files(spark, landing, table, checkpoint)
    ids = [r.race_id for r in out.select("race_id").collect()]
    assert sorted(ids) == list(range(80))
    again = ingest_new_race_files(spark, landing, table, checkpoint)
    assert again.count() == 80


def test_gate_totals_survive_a_failed_batch(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    docs = scan_jobs.scan_documents(spark, tables)
    landing, checkpoint = os.path.join(scratch_dir, "docs"), os.path.join(scratch_dir, "gate-checkpoint")
    docs.repartition(2).write.parquet(os.path.join(landing, "wave-000"))
    table = f"t_{uuid.uuid4().hex[:8]}.gate"
    first_doc = docs.agg(F.min("doc_id")).first()[0]

    stream = spark.readStream.schema(docs.schema).option("recursiveFileLookup", True).parquet(landing)
    failing = stream.where(
        F.when(F.col("doc_id") == first_doc, F.raise_error(F.lit("stopped in the middle of a batch"))).otherwise(F.lit(True))
    )
    query = (
        findings.gate_totals(findings.document_results(failing, keys=("path",)))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: overwrite_table(batch, table, location_root=scratch_dir))
        .trigger(availableNow=True)
        .start()
    )
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()

    totals = update_gate_totals(spark, landing, docs.schema, table, checkpoint, location_root=scratch_dir)
    assert tuple(totals.first()) == tuple(scan_jobs.findings_gate(spark, tables).first())


def test_gate_counts_a_redelivered_document_once(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    docs = scan_jobs.scan_documents(spark, tables)
    landing = os.path.join(scratch_dir, "docs")
    docs.write.parquet(os.path.join(landing, "wave-000"))
    docs.orderBy("doc_id").limit(10).write.parquet(os.path.join(landing, "wave-001"))
    table = f"t_{uuid.uuid4().hex[:8]}.gate"
    totals = update_gate_totals(
        spark, landing, docs.schema, table, os.path.join(scratch_dir, "ck"),
        location_root=scratch_dir, document_key="doc_id",
    )
    assert tuple(totals.first()) == tuple(scan_jobs.findings_gate(spark, tables).first())


def test_silver_follows_bronze_once(spark, scratch_dir):
    # The circuit and race rows below are made up for the test.
    schema = f"t_{uuid.uuid4().hex[:8]}"
    circuits = spark.createDataFrame(
        [(1, "sepang", "n", "l", "c", 2.5, 1.0, 100), (2, "x", "n", "l", "c", 40.0, 1.0, 250), (2, "x", "n", "l", "c", 40.0, 1.0, 260)],
        "circuitId long, circuitRef string, name string, location string, country string, lat double, lng double, alt int",
    )
    overwrite_table(medallion.bronze_circuits(circuits), f"{schema}.circuits", location_root=scratch_dir)
    landing = os.path.join(scratch_dir, "landing")
    _write(os.path.join(landing, "w0"), "races_00.csv", ['1,1979,1,1,"A",1979-01-01,\\N,"u"', '2,1970,1,1,"B",1970-01-01,\\N,"u"'])
    races, silver_table = f"{schema}.races", f"{schema}.silver"
    ingest_new_race_files(spark, landing, races, os.path.join(scratch_dir, "ck-races"), location_root=scratch_dir)
    first = update_silver(spark, races, f"{schema}.circuits", silver_table, os.path.join(scratch_dir, "ck-silver"))
    assert [r.race_id for r in first.collect()] == [1]
    _write(os.path.join(landing, "w1"), "races_01.csv", ['3,1990,1,2,"C",1990-01-01,\\N,"u"'])
    ingest_new_race_files(spark, landing, races, os.path.join(scratch_dir, "ck-races"), location_root=scratch_dir)
    second = update_silver(spark, races, f"{schema}.circuits", silver_table, os.path.join(scratch_dir, "ck-silver"))
    assert sorted(r.race_id for r in second.collect()) == [1, 3, 3]
    again = update_silver(spark, races, f"{schema}.circuits", silver_table, os.path.join(scratch_dir, "ck-silver"))
    assert again.count() == 3


def test_ingest_before_any_file_arrives_is_empty(spark, scratch_dir):
    table = f"t_{uuid.uuid4().hex[:8]}.races"
    out = ingest_new_race_files(
        spark, os.path.join(scratch_dir, "not-yet"), table, os.path.join(scratch_dir, "ck"), location_root=scratch_dir
    )
    assert out.count() == 0
    assert out.columns == ["race_id", "race_year", "round", "circuit_id", "name", "ingestion_date"]


def test_a_table_written_by_a_batch_job_is_refused(spark, scratch_dir):
    table = "refused_bronze.races"
    rows = spark.createDataFrame([(1, 1990, 1, 2, "n", None)], races_ingest.BRONZE_RACES_SCHEMA)
    overwrite_table(rows, table, location_root=scratch_dir)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    with pytest.raises(ValueError, match="hide its rows"):
        ingest_new_race_files(spark, landing, table, os.path.join(scratch_dir, "checkpoint"), location_root=scratch_dir)
    assert spark.table(table).count() == 1
