"""Dense surrogate keys without a global window.

`row_number() OVER (ORDER BY id)` moves the whole table into one partition. Instead, sampled
boundaries split the ids into ranges, each range is counted, and one task per range numbers its rows
from that range's offset. The keys depend only on the ids, not on the input partitioning, so they
are deterministic across task retries.
"""

import json
import math
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, from_json, get, lit

from tillhouse.operators.frames import aggregate_by

MIN_RANGE_ROWS = 25_000
MAX_RANGE_ROWS = 5_000_000
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 400
MAX_SAMPLES = 1_000_000


def highest_key(df: DataFrame, key: str) -> int:
    """Return the highest surrogate key assigned so far, or 0 if there is none."""
    return df.selectExpr(f"greatest(max({key}), 0)").first()[0]


def compute_range_bounds(df: DataFrame, column: str, size: int | None = None) -> list:
    """Sample fewer than `MAX_RANGES` boundaries that split a column into similar-sized ranges.

    Returns an empty list if one range is enough. Pass the row count as `size` if it is known.
    """
    size = df.count() if size is None else size
    num_ranges = _get_task_count(df.sparkSession, size)
    if num_ranges <= 1:
        return []
    fraction = min(SAMPLES_PER_RANGE * num_ranges, MAX_SAMPLES, size) / size
    sample = sorted(
        row[0] for row in df.select(column).sample(fraction, seed=0).collect()
    )
    return sorted({sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)})


def count_rows_per_range(df: DataFrame, column: str, cuts: list) -> list[Row]:
    """Count the rows below and the rows at each range's upper boundary.

    The upper boundary is inclusive. A heavily skewed value is certain to be sampled as a boundary,
    so counting boundary values separately reveals any group of duplicates too large for one task.
    """
    if not cuts:
        return []
    return aggregate_by(
        assign_key_ranges(df, column, cuts), ["key_range", "is_cut"], size="count(*)"
    ).collect()


def add_row_numbers(
    df: DataFrame,
    order_by: str,
    key: str,
    after: int = 0,
    cuts: list | None = None,
    range_counts: list[Row] | None = None,
) -> DataFrame:
    """Add row numbers as `key`, from `after + 1`, ordered by a non-null integer or string column.

    Tied rows must be exact duplicates. `df` is evaluated more than once; if it is expensive, pass
    `cuts` from a stored table with similar ids, and `range_counts` from `count_rows_per_range` on a
    cheaper plan with exactly the same ids. `cuts` affects only the partitioning, never the result.
    """
    cuts = compute_range_bounds(df, order_by) if cuts is None else cuts
    if not cuts:
        single_range = df.selectExpr("*", "0 AS key_range").coalesce(1)
        return _number_within_ranges(single_range, order_by, key, [after])

    bucketed = assign_key_ranges(df, order_by, cuts)
    counts = (
        count_rows_per_range(df, order_by, cuts)
        if range_counts is None
        else range_counts
    )
    interior_counts = Counter(
        {row.key_range: row.size for row in counts if not row.is_cut}
    )
    boundary_counts = Counter({row.key_range: row.size for row in counts if row.is_cut})
    range_ids = range(len(cuts) + 1)
    offsets = list(
        accumulate(
            (interior_counts[i] + boundary_counts[i] for i in range_ids), initial=after
        )
    )
    rows_per_task = max(MIN_RANGE_ROWS, (offsets[-1] - after) / len(range_ids))
    skewed_ranges = [i for i, size in boundary_counts.items() if size > rows_per_task]

    is_skewed = col("is_cut") & col("key_range").isin(skewed_ranges)
    non_skewed = (
        bucketed.filter(~is_skewed)
        .drop("is_cut")
        .repartitionById(len(range_ids), "key_range")
    )
    numbered = _number_within_ranges(non_skewed, order_by, key, offsets)
    if not skewed_ranges:
        return numbered
    key_intervals = {
        i: (offsets[i] + interior_counts[i], offsets[i + 1]) for i in skewed_ranges
    }
    duplicates = bucketed.filter(is_skewed).drop("is_cut")
    return numbered.unionByName(_number_duplicates(duplicates, key, key_intervals))


def add_running_totals(
    df: DataFrame, order_by: list[str], **amounts: Column
) -> DataFrame:
    """Add a cumulative sum for each amount, up to and including the current row.

    `order_by` must uniquely identify a row, and its first column must be a non-null integer with
    few ties. `df` is evaluated several times, so it should be materialized.
    """
    cuts = compute_range_bounds(df, order_by[0])
    bucketed = assign_key_ranges(df, order_by[0], cuts)
    sums = bucketed.groupBy("key_range").agg(
        *(F.sum(x).alias(name) for name, x in amounts.items())
    )
    sums_by_range = {row.key_range: row for row in sums.collect()}
    window = Window.partitionBy("key_range").orderBy(*order_by)
    totals = {}
    for name, amount in amounts.items():
        subtotals = (
            sums_by_range[i][name] if i in sums_by_range else 0
            for i in range(len(cuts))
        )
        offset = get(
            constant_array(list(accumulate(subtotals, initial=0)), "bigint"),
            "key_range",
        )
        totals[name] = offset + F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
    partitioned = bucketed.repartitionById(len(cuts) + 1, "key_range")
    return partitioned.withColumns(totals).drop("key_range", "is_cut")


def explode_key_ranges(df: DataFrame, first: str, last: str, key: str) -> DataFrame:
    """Repeat each row for every `key` from `first` to `last`, splitting long ranges across tasks."""
    chunks = df.selectExpr(
        "*", f"explode(sequence({first}, {last}, {MIN_RANGE_ROWS})) AS chunk"
    )
    keys = f"sequence(chunk, least(chunk + {MIN_RANGE_ROWS - 1}, {last}))"
    # Without an explicit partition count, AQE would coalesce a long range's few chunks into one task.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chunks.repartition(num_partitions, "chunk").selectExpr(
        *df.columns, f"explode({keys}) AS {key}"
    )


def compute_quantiles(df: DataFrame, column: str, num_buckets: int) -> list:
    """Return `num_buckets - 1` approximate quantiles of a numeric column, keeping duplicates."""
    percentiles = ", ".join(f"{i / num_buckets}D" for i in range(1, num_buckets))
    return (
        df.selectExpr(f"percentile_approx({column}, array({percentiles}))").first()[0]
        or []
    )


def _get_task_count(spark: SparkSession, size: int) -> int:
    target_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(size / MAX_RANGE_ROWS)
    )
    return min(target_tasks, math.ceil(size / MIN_RANGE_ROWS), MAX_RANGES)


def assign_key_ranges(df: DataFrame, column: str, cuts: list) -> DataFrame:
    """Add `key_range` (the number of boundaries below the value) and the boundary flag `is_cut`.

    The binary search is unrolled so that it stays within Spark's code generation.
    """
    search_steps, position = [], "0"
    for bit in reversed(range(len(cuts).bit_length())):
        is_below = f"get(cuts, {position} + {(1 << bit) - 1}) < {column}"
        search_steps.append(
            f"{position} + IF({is_below}, {1 << bit}, 0) AS found_{bit}"
        )
        position = f"found_{bit}"
    value_type = df.schema[column].dataType.simpleString()
    return (
        df.withColumn("cuts", constant_array(cuts, value_type))
        .selectExpr("*", *search_steps)
        .selectExpr(
            *df.columns,
            f"{position} AS key_range",
            f"get(cuts, {position}) <=> {column} AS is_cut",
        )
    )


def _number_within_ranges(
    df: DataFrame, order_by: str, key: str, offsets: list[int]
) -> DataFrame:
    row_number = expr(f"row_number() OVER (PARTITION BY key_range ORDER BY {order_by})")
    offset = get(constant_array(offsets, "bigint"), "key_range")
    return df.withColumn(key, offset + row_number).drop("key_range")


def _number_duplicates(
    df: DataFrame, key: str, key_intervals: dict[int, tuple[int, int]]
) -> DataFrame:
    """Number large duplicate groups in parallel by joining generated keys to one row per group.

    `key_intervals` maps each range to the (exclusive start, inclusive end) keys of its duplicates.
    The broadcast holds one row per range, so its size is bounded by `MAX_RANGES`.
    """
    bounds = [
        bound for range_id in sorted(key_intervals) for bound in key_intervals[range_id]
    ]
    num_partitions = _get_task_count(df.sparkSession, bounds[-1] - bounds[0])
    candidates = df.sparkSession.range(
        bounds[0] + 1, bounds[-1] + 1, numPartitions=num_partitions
    )
    interval_keys = assign_key_ranges(candidates.toDF(key), key, bounds).filter(
        "key_range % 2 = 1"
    )
    source_range = get(
        constant_array(sorted(key_intervals), "int"), expr("key_range >> 1")
    )
    keys = interval_keys.select(key, source_range.alias("key_range"))
    return keys.join(broadcast(df.dropDuplicates(["key_range"])), "key_range").drop(
        "key_range"
    )


def constant_array(values: list, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as one JSON string instead of element by element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
