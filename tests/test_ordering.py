"""Global positions: gapless, ordered, and spread over many partitions even for one hot key."""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock.operators.ordering import with_positions


def _skewed(spark):
    # A third of the rows share key 7; some keys are null; some rows repeat exactly.
    hot = spark.range(3000).select(F.lit(7).cast("long").alias("k"), F.col("id").alias("v"))
    rest = spark.range(6000).select(
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.col("id") % 1000).alias("k"),
        (F.col("id") % 3).alias("v"),
    )
    return hot.unionByName(rest).repartition(8)


def test_positions_are_gapless_and_ordered_nulls_first(spark):
    df = _skewed(spark)
    out = with_positions(df, [F.col("k").asc_nulls_first()]).collect()
    assert sorted(r.pos for r in out) == list(range(1, df.count() + 1))
    keys = [r.k for r in sorted(out, key=lambda r: r.pos)]
    nulls = sum(1 for k in keys if k is None)
    assert all(k is None for k in keys[:nulls])
    assert keys[nulls:] == sorted(keys[nulls:])


def test_descending_with_nulls_last_keeps_every_row(spark):
    df = _skewed(spark)
    out = sorted(with_positions(df, [F.col("k").desc_nulls_last()]).collect(), key=lambda r: r.pos)
    keys = [r.k for r in out]
    present = [k for k in keys if k is not None]
    assert keys[: len(present)] == sorted(present, reverse=True)
    assert sorted((r.k is None, r.k or 0, r.v) for r in out) == sorted(
        (r.k is None, r.k or 0, r.v) for r in df.collect()
    )


def test_hot_key_spreads_over_partitions(spark):
    # Small test data would otherwise be coalesced into one partition by adaptive execution.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = _skewed(spark)
        positioned = with_positions(df, [F.col("k").asc_nulls_first()])
        per_task = positioned.where(F.col("k") == 7).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(per_task) > 1
