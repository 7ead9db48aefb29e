"""Dry-run reports showing how pending change extracts would affect the mart."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.hashing import changed_columns
from tillhouse.functions.money import percent_of, total
from tillhouse.operators.frames import derive_columns, aggregate_by, union_all
from tillhouse.operators.joins import lookup
from tillhouse.reports.terms import LINES, NET
from tillhouse.silver.cleaning import select_business_columns, clean
from tillhouse.silver.promotions import (
    best_promotion,
    combine_calendars,
    build_promotion_calendar,
)
from tillhouse.silver.sales import (
    NO_PROMOTION_ID,
    TRACKED_FIELDS,
    order_lines,
    price_lines,
)
from tillhouse.silver.view import Silver
from tillhouse.sources.feed import Feed
from tillhouse.sources.schemas import attribute_columns, primary_key

_COLUMN_ALIASES = {"resolved_promotion_id": "promotion_id"}
_TRACKED_COLUMNS = [
    _COLUMN_ALIASES.get(name, name)
    for name in TRACKED_FIELDS
    if name != "order_item_id"
]
_UNTRACKED_COLUMNS = ["discount_pct", "source_discount_amount", "source_line_amount"]


def find_changed_records(feed: Feed, table: str) -> DataFrame:
    """Return the keys of new or updated records and the columns whose raw values changed.

    The table must have unique keys.
    """
    key = primary_key(table)
    snapshot_records = feed.snapshot(table).selectExpr(key, "struct(*) AS old")
    return (
        feed.latest_changes(table)
        .join(snapshot_records, key, "left")
        .selectExpr(
            key,
            "IF(old IS NULL, 'new', 'changed') AS change_type",
            f"IF(old IS NULL, NULL, {changed_columns(attribute_columns(table), 'old')}) AS changed_columns",
            "extracted_at",
        )
        .filter("NOT changed_columns <=> ''")
    )


def find_new_orders(feed: Feed, snapshot_time: datetime) -> DataFrame:
    """Return orders missing from the snapshot, with line counts and net sales.

    Orders dated before `snapshot_time` are flagged as late-arriving.
    """
    current = Silver.from_raw(feed.current)
    inserts = feed.latest_changes("orders").join(
        feed.snapshot("orders"), "order_id", "left_anti"
    )
    new_orders = clean("orders", inserts)
    order_changes = clean("orders", feed.changes("orders"))
    calendar = build_promotion_calendar(current.clean("promotions"), order_changes)
    lines = price_lines(order_lines(current.clean("order_items"), new_orders), calendar)
    order_totals = aggregate_by(lines, ["order_id"], lines=LINES, net=NET)
    return new_orders.join(order_totals, "order_id", "left").selectExpr(
        "order_id",
        "order_date",
        "channel",
        "coalesce(lines, 0) AS order_lines",
        "coalesce(net, 0) AS net_sales",
        f"(order_date < {timestamp_literal(snapshot_time)}) IS TRUE AS is_late",
    )


def find_corrected_lines(feed: Feed) -> DataFrame:
    """Return existing lines a merge would reload, with changed fields and old and new net sales."""
    return (
        _join_old_and_new_lines(feed)
        .selectExpr(
            "order_item_id",
            f"{changed_columns(_TRACKED_COLUMNS, 'old')} AS changed_fields",
            "old.calculated_net_amount AS old_net",
            "calculated_net_amount AS new_net",
        )
        .filter("changed_fields != ''")
    )


def find_merge_drift(feed: Feed) -> DataFrame:
    """Return lines a merge would leave stale because only untracked columns changed.

    The untracked columns are the discount percentage and the source amounts.
    """
    return (
        _join_old_and_new_lines(feed)
        .filter(
            f"{changed_columns(_TRACKED_COLUMNS, 'old')} = '' AND {changed_columns(_UNTRACKED_COLUMNS, 'old')} != ''"
        )
        .selectExpr(
            "order_item_id",
            "old.discount_pct AS old_pct",
            "discount_pct AS new_pct",
            "old.source_discount_amount AS old_discount",
            "source_discount_amount AS new_discount",
            "old.source_line_amount AS old_line_amount",
            "source_line_amount AS new_line_amount",
        )
    )


def compute_promotion_restatement(feed: Feed) -> DataFrame:
    """Aggregate repriced snapshot lines by old and new promotion.

    A line is repriced when its best promotion or discount percentage changes.
    """
    snapshot = Silver.from_raw(feed.snapshot)
    promotions = clean("promotions", feed.current("promotions"))
    calendar = build_promotion_calendar(promotions, snapshot.clean("orders"))
    return aggregate_by(
        _price_with_both_calendars(
            snapshot.unpriced_lines(), snapshot.calendar(), calendar
        ).filter("is_repriced"),
        ["resolved_promotion_id AS old_promotion_id", "new_promotion_id"],
        order_lines=LINES,
        old_net=NET,
        new_net=total(percent_of("gross_amount", "100 - new_pct")),
    )


def _price_with_both_calendars(
    lines: DataFrame, old_calendar: DataFrame, new_calendar: DataFrame
) -> DataFrame:
    """Price lines with the old calendar and add the best promotion from the new calendar."""
    priced_lines = price_lines(lines, combine_calendars(old_calendar, new_calendar))
    return derive_columns(
        priced_lines, successor=best_promotion("new_offers")
    ).selectExpr(
        "*",
        f"coalesce(successor.promotion_id, {NO_PROMOTION_ID}) AS new_promotion_id",
        "coalesce(successor.discount_pct, 0.00) AS new_pct",
        "new_promotion_id != resolved_promotion_id OR new_pct != discount_pct AS is_repriced",
    )


def _join_old_and_new_lines(feed: Feed) -> DataFrame:
    """Return current values for snapshot lines that may have changed, with prior values in `old`.

    A single pass selects lines affected by a change to their own row, order or best promotion.
    Only those are repriced, which avoids building and joining a second full set of lines.
    Lines that no longer match an order are excluded.
    """
    snapshot = Silver.from_raw(feed.snapshot)
    current = Silver.from_raw(feed.current)
    order_changes = clean("orders", feed.changes("orders"))
    calendar = build_promotion_calendar(
        current.clean("promotions"),
        union_all([snapshot.clean("orders"), order_changes]),
    )

    item_changes = select_business_columns(
        clean("order_items", feed.latest_changes("order_items"))
    )
    items = lookup(
        snapshot.clean("order_items"),
        item_changes.selectExpr("order_item_id", "struct(*) AS edit"),
        "order_item_id",
    )
    changed_order_ids = order_changes.selectExpr(
        "order_id", "true AS order_is_edited"
    ).distinct()
    orders = snapshot.clean("orders").join(changed_order_ids, "order_id", "left")

    old_columns_sql = ", ".join(
        [*_TRACKED_COLUMNS, *_UNTRACKED_COLUMNS, "calculated_net_amount"]
    )
    affected_items = (
        _price_with_both_calendars(
            order_lines(items, orders), snapshot.calendar(), calendar
        )
        .filter("edit IS NOT NULL OR order_is_edited OR is_repriced")
        .withColumnsRenamed(_COLUMN_ALIASES)
        .selectExpr(
            *(
                f"IF(edit IS NULL, {name}, edit.{name}) AS {name}"
                for name in item_changes.columns
            ),
            f"struct({old_columns_sql}) AS old",
        )
        .distinct()
    )
    lines = order_lines(affected_items, current.clean("orders"))
    return price_lines(lines, calendar).withColumnsRenamed(_COLUMN_ALIASES)
