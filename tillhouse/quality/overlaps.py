"""Detect overlapping promotions that apply to the same sales."""

from pyspark.sql import DataFrame

from tillhouse.operators.frames import aggregate_by
from tillhouse.operators.joins import lookup
from tillhouse.silver.promotions import (
    ALL_CHANNELS,
    PRECEDENCE,
    explode_by_period,
    period_index,
    distinct_periods,
    filter_valid_promotions,
)

STARTS_PER_SLICE = 500

_OVERLAP_JOIN_KEY = ["product_id", "period", "lane"]
_PROMOTION_TERMS = f"struct({PRECEDENCE}, end_date)"

# Cleaned channels are lowercase, so this bucket can't collide with a real channel.
_ANY_CHANNEL_BUCKET = "'ANY'"
_ALL_CHANNELS_BUCKET = f"'{ALL_CHANNELS}'"


def find_overlapping_promotions(
    promotions: DataFrame, starts_per_slice: int = STARTS_PER_SLICE
) -> DataFrame:
    """Return each pair of cleaned promotions sharing a product, day and channel, with its winner.

    Two promotions overlap exactly when one starts while the other is active. Each promotion is
    therefore joined only to those active in its start period, within buckets that imply a common
    channel. This finds every pair once and keeps the work close to the output size. Skewed join
    keys with many starts are salted into slices, so no single task produces all of a key's pairs.
    """
    candidates = filter_valid_promotions(promotions)
    channel_buckets = f"IF(channel = {_ALL_CHANNELS_BUCKET}, array({_ANY_CHANNEL_BUCKET}), array(channel, {_ALL_CHANNELS_BUCKET}))"
    starting_df = candidates.selectExpr(
        "product_id",
        f"{period_index('start_date')} AS period",
        f"explode({channel_buckets}) AS lane",
        f"{_PROMOTION_TERMS} AS later",
    )
    active_df = explode_by_period(
        candidates, distinct_periods(candidates, "start_date")
    ).selectExpr(
        "product_id",
        "period",
        f"explode(array(channel, {_ANY_CHANNEL_BUCKET})) AS lane",
        f"{_PROMOTION_TERMS} AS earlier",
    )

    skewed_keys = aggregate_by(
        starting_df, _OVERLAP_JOIN_KEY, slices=f"ceil(count(*) / {starts_per_slice})"
    )
    skewed_keys = skewed_keys.filter("slices > 1")
    starting_df = lookup(starting_df, skewed_keys, _OVERLAP_JOIN_KEY).selectExpr(
        *_OVERLAP_JOIN_KEY,
        "later",
        "pmod(xxhash64(later.promotion_id), coalesce(slices, 1)) AS slice",
    )
    active_df = lookup(active_df, skewed_keys, _OVERLAP_JOIN_KEY).selectExpr(
        *_OVERLAP_JOIN_KEY,
        "earlier",
        "explode(sequence(0L, coalesce(slices, 1) - 1)) AS slice",
    )

    # Use a sort-merge join: a broadcast join would generate all pairs in the few scan tasks.
    return (
        starting_df.join(active_df.hint("merge"), [*_OVERLAP_JOIN_KEY, "slice"])
        .filter("later.start_date BETWEEN earlier.start_date AND earlier.end_date")
        .filter(
            "later.start_date > earlier.start_date OR later.promotion_id > earlier.promotion_id"
        )
        .selectExpr(
            "greatest(earlier, later).promotion_id AS winner_id",
            "least(earlier, later).promotion_id AS loser_id",
            "product_id",
            "later.start_date AS overlap_start",
            "least(earlier.end_date, later.end_date) AS overlap_end",
            "datediff(overlap_end, overlap_start) + 1 AS overlap_days",
        )
    )
