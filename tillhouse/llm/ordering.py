"""Consecutive row numbering within groups, salted to spread each group across tasks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

NUM_SALTS = 1024


def salt_bucket(*columns: str) -> Column:
    """Hash `columns` into one of `NUM_SALTS` salt buckets."""
    return pmod(xxhash64(*columns), lit(NUM_SALTS)).alias("salt")


def compute_salt_offsets(salt_counts: DataFrame, group_col: str) -> DataFrame:
    """Compute each salt bucket's starting `cell_offset` from the row `count` per group and salt."""
    running_total = F.sum("count").over(Window.partitionBy(group_col).orderBy("salt"))
    return salt_counts.select(
        group_col, "salt", (running_total - col("count")).alias("cell_offset")
    )


def rank_in_group(
    df: DataFrame, offsets: DataFrame, group_col: str, order_cols: list[str]
) -> DataFrame:
    """Add a consecutive, zero-based `rank` per group, using offsets from `compute_salt_offsets`."""
    row_number = F.row_number().over(
        Window.partitionBy(group_col, "salt").orderBy(*order_cols)
    )
    return df.join(offsets, [group_col, "salt"]).withColumn(
        "rank", col("cell_offset") + row_number - 1
    )
