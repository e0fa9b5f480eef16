"""Global order with gapless 1-based positions, without funnelling rows through one task.

A window without a partition (``row_number() OVER (ORDER BY ...)``) moves every row into a
single task. Instead the rows are range-partitioned and sorted by Spark's distributed sort,
a hash of the whole row breaks ties so that a heavily repeated key still spreads over
many partitions, and the sorted result is checkpointed to shared storage so that later
passes see the same partitions. Each row's position is then the number of rows in earlier
partitions plus its index inside its own partition; the per-partition counts are one row
per partition, so broadcasting them is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import shared_dir

# monotonically_increasing_id() puts the partition index in the bits above bit 33.
_PARTITION_SHIFT = 33


def with_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """All rows of ``df`` with ``pos_col``: their 1-based position in ``order``.

    Rows that tie on ``order`` take consecutive positions in an unspecified order among
    themselves. Positions run from 1 to the row count without gaps.
    """
    spark = df.sparkSession
    shared_dir(spark)
    columns = df.columns
    tie_break = F.xxhash64(*[F.col(c) for c in columns])
    ordered = df.orderBy(*order, tie_break).checkpoint(eager=True)

    indexed = ordered.select(
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"),
        *columns,
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        indexed.groupBy("_part")
        .count()
        .select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    )
    local_index = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    return indexed.join(F.broadcast(offsets), on="_part").select(
        (F.col("_offset") + local_index + F.lit(1)).cast("long").alias(pos_col), *columns
    )
