"""Sort orders and selective reads that enable data skipping with Parquet min/max statistics."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.operators.frames import derive_columns, aggregate_by
from tillhouse.operators.joins import semi_join
from tillhouse.operators.numbering import assign_key_ranges, compute_quantiles

BITS_PER_AXIS = 8
# A selective read buckets its keys into this many ranges, then merges them into fewer predicates.
KEY_RANGE_BUCKETS = 512
MAX_RANGE_PREDICATES = 32


class Axis(NamedTuple):
    """A numeric clustering column and its bucket boundaries."""

    column: str
    cuts: list

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Axis":
        """Build an axis with equal-frequency buckets, so that outliers can't distort them."""
        return cls(column, compute_quantiles(df, column, 1 << BITS_PER_AXIS))


def sort_by_z_order(df: DataFrame, axes: Sequence[Axis], tie_breaker: str) -> DataFrame:
    """Sort along a Z-order curve, so that each output file covers a narrow range of every axis.

    A plain multi-column sort only helps reads that filter on the first column. `tie_breaker` is a
    unique column; it lets the sort split a skewed cell across tasks.
    """
    cell_columns = [f"cell_{i}" for i in range(len(axes))]
    for cell_column, axis in zip(cell_columns, axes):
        df = (
            assign_key_ranges(df, *axis)
            .withColumnRenamed("key_range", cell_column)
            .drop("is_cut")
        )
    interleaved = " | ".join(
        f"shiftleft({cell_column} & {1 << bit}, {bit * (len(cell_columns) - 1) + offset})"
        for offset, cell_column in enumerate(reversed(cell_columns))
        for bit in range(BITS_PER_AXIS)
    )
    encoded = derive_columns(df, z_value=interleaved).drop(*cell_columns)
    # Decode as a Gray code: adjacent cells differ on one axis, so files spanning two stay narrow.
    for step in range((BITS_PER_AXIS * len(cell_columns) - 1).bit_length()):
        encoded = derive_columns(
            encoded, z_value=f"z_value ^ shiftrightunsigned(z_value, {1 << step})"
        )
    return encoded.orderBy("z_value", tie_breaker).drop("z_value")


def lookup_by_keys(table: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Return the rows of `table` whose integer key occurs in `lookup_keys`.

    A join alone would scan all of `table`. This also filters on a few ranges that cover the keys
    and exclude the widest gaps between them, so files sorted by the key are mostly skipped.
    `lookup_keys` is evaluated several times.
    """
    keys = lookup_keys.select(key).dropna()
    bucketed = assign_key_ranges(
        keys, key, compute_quantiles(keys, key, KEY_RANGE_BUCKETS)
    )
    bucket_bounds = aggregate_by(
        bucketed, ["key_range"], low=f"min({key})", high=f"max({key})"
    )
    ranges = sorted(bucket_bounds.collect())
    if not ranges:
        return table.limit(0)
    gaps = sorted(pairwise(ranges), key=lambda pair: pair[0].high - pair[1].low)[
        : MAX_RANGE_PREDICATES - 1
    ]
    lows = sorted([ranges[0].low, *(right.low for _, right in gaps)])
    highs = sorted([ranges[-1].high, *(left.high for left, _ in gaps)])
    in_range = " OR ".join(
        f"{key} >= {low} AND {key} <= {high}" for low, high in zip(lows, highs)
    )
    return semi_join(table.filter(in_range), keys, key)
