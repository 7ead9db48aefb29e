"""Resolve which promotion applies to each sales line.

A promotion applies to its product from its start date through its end date, on its own channel or
on every channel if that is 'all'. Applicable promotions are ranked by highest discount percentage,
then latest start date, then highest id.

Joining every line to all promotions for its product and ranking the matches would fan out the
largest table, with the worst skew on best sellers. Instead, promotions are ranked before the join.
The result is a calendar with one row per product and 32-day period, which lines look up with a
single equi-join that needs no fan-out or subsequent aggregation.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.frames import (
    Transform,
    derive_columns,
    aggregate_by,
    union_all,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.sieve import build_bloom_predicate
from tillhouse.sources.scratch import materialize_counted

ALL_CHANNELS = "all"
CALENDAR_KEY = ("product_id", "period")

# Structs compare field by field with nulls first, so the max struct is the best promotion.
PRECEDENCE = "discount_pct, start_date, promotion_id"

_PERIOD_BITS = 5
_PERIOD_DAYS = 1 << _PERIOD_BITS


def period_index(date_expr: str) -> str:
    """Return a SQL expression for the index of the 32-day period containing a date."""
    return f"shiftright(unix_date({date_expr}), {_PERIOD_BITS})"


def filter_valid_promotions(promotions: DataFrame) -> DataFrame:
    """Keep promotions that have a product, a channel and a non-empty date range."""
    return promotions.filter(
        "product_id IS NOT NULL AND channel IS NOT NULL AND start_date <= end_date"
    )


def distinct_periods(df: DataFrame, date_column: str) -> Column:
    """Collect a date column's distinct periods (about 12 per year) in a scalar array subquery."""
    return df.agg(expr(f"collect_set({period_index(date_column)})")).scalar()


def explode_by_period(promotions: DataFrame, periods: Column) -> DataFrame:
    """Explode each promotion into one row per `period` in `periods` that it overlaps.

    Restricting the output to `periods` bounds the row count for open-ended promotions.
    """
    overlaps = (
        f"p -> p BETWEEN {period_index('start_date')} AND {period_index('end_date')}"
    )
    return promotions.withColumn("wanted", periods).selectExpr(
        *promotions.columns, f"explode(filter(wanted, {overlaps})) AS period"
    )


def build_promotion_calendar(
    promotions: DataFrame,
    orders: DataFrame,
    key: Sequence[str] = CALENDAR_KEY,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build the top-ranked `offers`, best first, for each product and each period with orders.

    An offer is a promotion plus a bitmask of the days on which it ranks first in its channel, so a
    row holds at most 32 offers per channel regardless of how many promotions a product has. A
    partial aggregation first deduplicates equal masks, which limits the window to 528 rows per
    channel. Additional columns in `key` partition the ranking further. The columns in `carry` are
    included in each promotion struct.
    """
    struct_fields = ", ".join(
        [PRECEDENCE, "promotion_code", "end_date", "channel", *carry]
    )
    start_bit = f"greatest(unix_date(start_date) - period * {_PERIOD_DAYS}, 0)"
    end_bit = (
        f"least(unix_date(end_date) - period * {_PERIOD_DAYS}, {_PERIOD_DAYS - 1})"
    )
    best_per_mask = aggregate_by(
        explode_by_period(
            filter_valid_promotions(promotions),
            distinct_periods(orders, "order_date_only"),
        ),
        [
            *key,
            "channel",
            f"shiftleft(2L, {end_bit}) - shiftleft(1L, {start_bit}) AS covered",
        ],
        promotion=f"max(struct({struct_fields}))",
    )
    higher_ranked_mask = f"""bit_or(covered) OVER (
        PARTITION BY {", ".join(key)}, channel ORDER BY promotion DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    by_product = best_per_mask.repartition(*(name for name in key if name != "period"))
    days_mask = f"covered & ~coalesce({higher_ranked_mask}, 0L)"
    best_offers = derive_columns(by_product, days=days_mask).filter("days != 0")
    sorted_offers = "sort_array(collect_list(struct(promotion, days)), false)"
    return aggregate_by(best_offers, key, offers=sorted_offers)


def combine_calendars(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine `old` (as `offers`) and `new` (as `new_offers`) so one join can look up both."""
    return aggregate_by(
        union_all([old, new.withColumnRenamed("offers", "new_offers")]),
        CALENDAR_KEY,
        offers="any_value(offers, true)",
        new_offers="any_value(new_offers, true)",
    )


def join_calendar(
    lines: DataFrame, calendar: DataFrame, key: Sequence[str] = CALENDAR_KEY
) -> DataFrame:
    """Join each line to the calendar row for its product and order date period."""
    with_period = lines.selectExpr("*", f"{period_index('order_date_only')} AS period")
    return lookup(with_period, calendar, key).drop("period")


class Shortcut(NamedTuple):
    """Bypasses the shuffle by product for lines whose product has no promotion in their period.

    `with_product` adds the product columns to a line without a shuffle.
    """

    may_have_offers: Column
    with_product: Transform

    @classmethod
    def of(
        cls, promotions: DataFrame, orders: DataFrame, with_product: Transform
    ) -> "Shortcut":
        """Build the shortcut that matches `build_promotion_calendar` for the same tables."""
        active = explode_by_period(
            filter_valid_promotions(promotions),
            distinct_periods(orders, "order_date_only"),
        )
        keys = materialize_counted(active.select(*CALENDAR_KEY))
        return cls(build_bloom_predicate(keys, ", ".join(CALENDAR_KEY)), with_product)

    def around(self, join: Transform, lines: DataFrame) -> DataFrame:
        """Return the equivalent of `join(lines)`, joining only the lines that may have offers."""
        with_period = derive_columns(lines, period=period_index("order_date_only"))
        joined = join(with_period.filter(self.may_have_offers))
        bypassed = self.with_product(with_period.filter(~self.may_have_offers))
        # Spark preserves the aliases in a union's first branch. Re-aliasing on top gives both
        # branches the same plan for `lines`, so its shuffle exchanges are reused.
        return union_all([joined.toDF(*joined.columns), bypassed]).drop("period")


def join_calendar_and_products(
    lines: DataFrame,
    calendar: DataFrame,
    products: DataFrame,
    shortcut: Shortcut | None = None,
) -> DataFrame:
    """Add `offers` and the columns of `products` to each line, shuffling the lines only once.

    Each product row holds all of its periods, with at most one offer per day and channel.
    """
    offers_by_period = "map_from_entries(collect_list(struct(period, offers)))"
    product_offers = aggregate_by(calendar, ["product_id"], offers=offers_by_period)
    join = partial(
        lookup,
        table=product_offers.join(products, "product_id", "full"),
        on="product_id",
    )
    joined = shortcut.around(join, lines) if shortcut else join(lines)
    return derive_columns(
        joined, offers=f"try_element_at(offers, {period_index('date(order_date)')})"
    )


def best_promotion(offers_column: str) -> str:
    """Return SQL for the best promotion struct for a line's date and channel, or null if none."""
    matches_date = (
        f"bit_get(o.days, unix_date(order_date_only) & {_PERIOD_DAYS - 1}) = 1"
    )
    matches_channel = (
        f"(o.promotion.channel = '{ALL_CHANNELS}' OR o.promotion.channel = channel)"
    )
    best = f"get(filter({offers_column}, o -> {matches_date} AND {matches_channel}), 0).promotion"
    # Referencing the offers twice makes Spark extract them first instead of copying all periods.
    return f"IF(size({offers_column}) > 0, {best}, NULL)"
