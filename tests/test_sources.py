"""Sources and sinks: replacement with a new layout, schema creation, inference, shared folder."""

from __future__ import annotations

import os
import uuid

from paddock.plans.racing.layers import Layers
from paddock.session import fresh_path, shared_dir
from paddock.sources.csv import read_csv
from paddock.sources.tables import ensure_schema, overwrite_table, read_table


def _schema() -> str:
    return f"t_{uuid.uuid4().hex[:8]}"


def test_replacing_with_new_types_and_partitioning_recreates_the_table(spark, scratch_dir):
    name = f"{_schema()}.races"
    first = spark.createDataFrame([(1, 1999)], "race_id long, race_year int")
    overwrite_table(first, name, partition_by=["race_year"], location_root=scratch_dir)
    second = spark.createDataFrame([(2, 2001), (3, None)], "race_id int, race_year int")
    overwrite_table(second, name, location_root=scratch_dir)
    back = read_table(spark, name)
    assert back.schema.simpleString() == "struct<race_id:int,race_year:int>"
    assert sorted(map(tuple, back.collect()), key=str) == sorted([(2, 2001), (3, None)], key=str)
    partitions = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    assert partitions == []


def test_existing_schema_is_left_as_it_is(spark, scratch_dir):
    schema = _schema()
    ensure_schema(spark, schema, os.path.join(scratch_dir, "first"))
    ensure_schema(spark, schema, os.path.join(scratch_dir, "second"))
    location = spark.sql(f"DESCRIBE SCHEMA {schema}").where("info_name = 'Location'").first().info_value
    assert "first" in location and "second" not in location


def test_inferred_types_from_a_headed_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "circuits_x.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('circuitId,circuitRef,lat,alt\n1,"a, b",1.5,10\n2,"c",-2.25,high\n')
    df = read_csv(spark, path, infer=True)
    types = dict(df.dtypes)
    assert types == {"circuitId": "int", "circuitRef": "string", "lat": "double", "alt": "string"}
    assert [r.circuitRef for r in df.orderBy("circuitId").collect()] == ["a, b", "c"]


def test_work_folders_live_below_the_checkpoint_folder(spark):
    root = shared_dir(spark)
    assert fresh_path(spark, "x").startswith(root) and fresh_path(spark, "x") != fresh_path(spark, "x")
    assert Layers.in_session(spark).location.startswith(root)
