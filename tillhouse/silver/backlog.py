"""Compute the changes for each pending extract in a single pass over the large tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.frames import derive_columns, aggregate_by
from tillhouse.operators.history import valid_at
from tillhouse.operators.joins import lookup
from tillhouse.session import run_in_parallel
from tillhouse.silver.cleaning import clean, recompute_derived_columns
from tillhouse.silver.promotions import (
    CALENDAR_KEY,
    explode_by_period,
    join_calendar,
    distinct_periods,
    build_promotion_calendar,
    filter_valid_promotions,
)
from tillhouse.silver.sales import order_lines, price_lines, with_amounts
from tillhouse.silver.view import Silver
from tillhouse.sources.feed import Feed
from tillhouse.sources.scratch import materialize
from tillhouse.sources.timeline import build_row_history

_VALIDITY_COLUMNS = ("effective_from", "effective_to")
_STAGED_TABLES = ("customers", "products", "stores", "promotions", "orders")
_DERIVED_COLUMNS = (
    "order_date_only",
    "order_date_key",
    "is_cancelled",
    "is_returned",
    "gross_amount",
    "calculated_discount_amount",
    "calculated_net_amount",
)


class Backlog:
    """Feed history staged in scratch storage, with order lines limited to those an extract affects.

    A line is affected when its own row or its order changes, or when a promotion for its product
    and period is added, updated or removed. Other lines are filtered out once for all extracts.
    """

    def __init__(self, feed: Feed):
        tasks = (
            partial(materialize, build_row_history(feed, table))
            for table in _STAGED_TABLES
        )
        self._tables = dict(zip(_STAGED_TABLES, run_in_parallel(feed.spark, tasks)))
        items = clean(
            "order_items",
            build_row_history(feed, "order_items"),
            [*_VALIDITY_COLUMNS, "copies"],
        )
        orders = clean("orders", self._tables["orders"], _VALIDITY_COLUMNS)
        promotions = clean("promotions", self._tables["promotions"], _VALIDITY_COLUMNS)
        affected_lines = _stage_lines(_build_line_versions(items, orders, promotions))
        priced_lines = _price_line_versions(affected_lines, promotions)
        self._lines = with_amounts(_stage_lines(priced_lines.drop("promotion")))

    def changes(self, extracted_at: datetime) -> Silver:
        """Return silver as of an extract, filtered to the dimension rows and lines it changed.

        Unchanged orders are included because the date dimension must cover every order.
        """
        is_valid = valid_at(timestamp_literal(extracted_at))
        is_changed = (
            f"{is_valid} AND effective_from = {timestamp_literal(extracted_at)}"
        )

        def get_cleaned_table(table: str) -> DataFrame:
            predicate = is_valid if table == "orders" else is_changed
            return clean(table, self._tables[table].filter(predicate))

        return Silver(get_cleaned_table, lambda: self._lines.filter(is_changed))


def _stage_lines(lines: DataFrame) -> DataFrame:
    """Stage lines in scratch storage without shuffling or storing derived columns."""
    return recompute_derived_columns(materialize(lines.drop(*_DERIVED_COLUMNS)))


def _build_line_versions(
    items: DataFrame, orders: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Build a version of each line for every change that affects it.

    A version is valid until the next change or until the line no longer matches an order.
    """
    order_headers = orders.withColumnsRenamed(
        {name: f"order_{name}" for name in _VALIDITY_COLUMNS}
    )
    line_intervals = derive_columns(
        order_lines(items, order_headers),
        effective_from="greatest(effective_from, order_effective_from)",
        effective_to="least(effective_to, order_effective_to)",
    ).drop("order_effective_from", "order_effective_to")

    promotion_changes = filter_valid_promotions(promotions).selectExpr(
        "*", "explode(array_compact(array(effective_from, effective_to))) AS edited_at"
    )
    promotion_change_times = aggregate_by(
        explode_by_period(
            promotion_changes, distinct_periods(orders, "order_date_only")
        ),
        CALENDAR_KEY,
        edit_times="collect_set(edited_at)",
    )
    change_times_sql = (
        "array_union(coalesce(edit_times, array()), array(effective_from))"
    )
    in_interval_sql = f"moment -> moment IS NOT NULL AND {valid_at('moment')}"
    change_events = (
        join_calendar(line_intervals, promotion_change_times)
        .filter("effective_from IS NOT NULL OR edit_times IS NOT NULL")
        .selectExpr(
            "*", f"sort_array(filter({change_times_sql}, {in_interval_sql})) AS times"
        )
        .selectExpr("*", "posexplode(times) AS (position, touched_at)")
    )
    return derive_columns(
        change_events,
        effective_from="touched_at",
        effective_to="coalesce(get(times, position + 1), effective_to)",
    ).selectExpr(*line_intervals.columns)


def _price_line_versions(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Price each line version using the promotion versions valid at its `effective_from`."""
    order_date_ranges = aggregate_by(
        lines,
        ["product_id", "effective_from AS moment"],
        first_day="min(order_date_only)",
        last_day="max(order_date_only)",
    )
    promotions_as_of = lookup(
        promotions, order_date_ranges, "product_id", "inner"
    ).filter(
        f"{valid_at('moment')} AND start_date <= last_day AND end_date >= first_day"
    )
    join_keys = (*CALENDAR_KEY, "effective_from")
    calendar = build_promotion_calendar(
        derive_columns(promotions_as_of, effective_from="moment"), lines, join_keys
    )
    return price_lines(lines, calendar, join_keys)
