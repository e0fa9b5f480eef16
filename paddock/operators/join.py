"""The fact-to-dimension join of races to circuits.

The join is declared as an equi-join and Catalyst chooses the strategy: a broadcast hash
join when the dimension's estimated size is under ``spark.sql.autoBroadcastJoinThreshold``
(adaptive execution re-checks that against the real size at runtime), otherwise a
sort-merge join, where adaptive skew handling splits the partition of a busy key (one venue
can take a tenth or more of all races) and replicates the matching dimension rows. No side
is broadcast by force, since the dimension grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_on_key(fact: DataFrame, dimension: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Pair fact and dimension rows with equal, non-null ``key``; one copy of the key is kept.

    Repeated rows or keys on either side multiply: n fact rows matching m dimension rows
    give n times m rows. Other columns present on both sides must be renamed or dropped
    first, so that the result has unique names and can be saved.
    """
    shared = (set(fact.columns) & set(dimension.columns)) - {key}
    if shared:
        raise ValueError(f"columns on both sides besides the key: {sorted(shared)}")
    return fact.join(dimension, on=key, how=how)


def join_keep_fact_columns(
    fact: DataFrame, dimension: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Join on ``key`` and keep the fact's copy of every shared column.

    The dimension's copies of shared columns are left out before the join, so the
    result's names are unique; ``columns`` gives the output order.
    """
    dim_side = dimension.select(key, *[c for c in dimension.columns if c not in fact.columns])
    return fact.join(dim_side, on=key, how="inner").select(*columns)
