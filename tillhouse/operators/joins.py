"""Joins that tolerate key skew on the left side.

Adaptive query execution (AQE) splits a skewed left partition across tasks, but only if both sides
come directly from a shuffle. The right side of these joins is often an aggregate on the join key;
Spark would reuse its partitioning, which prevents the split. These joins therefore hide the right
side's partitioning from the planner. Callers must keep its number of rows per key bounded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

JoinKeys = str | Sequence[str]

SMALL_TABLE_ROWS = 100_000

_NO_PARTITION_LIMIT = 2**31 - 1


def erase_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without changing the partitions."""
    return rows.coalesce(_NO_PARTITION_LIMIT)


def lookup(
    rows: DataFrame, table: DataFrame, on: JoinKeys | Column, how: str = "left"
) -> DataFrame:
    """Join `rows`, which may be skewed, to a lookup table with few rows per key."""
    return rows.join(
        erase_partitioning(table), on if isinstance(on, Column) else names(on), how
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the row count is small enough to broadcast, assuming narrow rows."""
    return table.count() <= SMALL_TABLE_ROWS


def semi_join(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return rows whose join key occurs in `other`; either side may be skewed."""
    return lookup(rows, other.selectExpr(*names(on)).distinct(), on, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return rows whose join key is null or missing from `other`; either side may be skewed."""
    return lookup(rows, other.selectExpr(*names(on)).distinct(), on, "left_anti")


def names(keys: JoinKeys) -> list[str]:
    """Normalise one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)
