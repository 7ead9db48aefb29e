"""Streaming jobs that price incoming order lines against the promotions snapshot.

Lookup tables are sorted by key and read with `lookup_by_keys`, so small batches scan little data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.frames import derive_columns, aggregate_by, union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.layout import lookup_by_keys
from tillhouse.operators.merge import get_latest_records, select_shared_columns
from tillhouse.reports.terms import AMOUNTS, CHANNEL, DAY, LINES
from tillhouse.silver.cleaning import select_business_columns, clean, clean_row_images
from tillhouse.silver.promotions import build_promotion_calendar
from tillhouse.silver.sales import order_lines, price_lines
from tillhouse.silver.view import Silver
from tillhouse.sources.feed import Feed
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize
from tillhouse.streaming import batches

DAILY_CHANNEL_SALES = "daily_channel_sales"
STREAMED_HEADERS = "streamed_order_headers"
STREAMED_LINES = "streamed_order_lines"

_HEADER_COLUMNS = ("order_id", "order_date_only", "channel", "extracted_at")


def aggregate_daily_sales(
    feed: Feed, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Stream snapshot order lines into running line counts and amounts by order day and channel."""
    summary_table = lake.gold[DAILY_CHANNEL_SALES]
    stream = feed.snapshot_stream("order_items")
    silver_snapshot = Silver.from_raw(feed.snapshot)
    headers = silver_snapshot.clean("orders").select(
        "order_id", "order_date_only", "channel"
    )
    orders = materialize(headers.orderBy("order_id"))
    calendar = materialize(silver_snapshot.calendar().orderBy("product_id"))

    def compute_totals(batch_df: DataFrame) -> DataFrame:
        lines = order_lines(
            clean("order_items", batch_df), lookup_by_keys(orders, batch_df, "order_id")
        )
        priced_lines = price_lines(
            lines, lookup_by_keys(calendar, batch_df, "product_id")
        )
        return aggregate_by(priced_lines, [DAY, CHANNEL], order_lines=LINES, **AMOUNTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with batches.cached(batch_df) as items:
            batches.add_to_totals(
                summary_table,
                compute_totals(items),
                ["order_day", "channel_name"],
                batch_id,
            )

    batches.seed_table(
        summary_table, compute_totals(batches.create_empty_batch(stream))
    )
    return batches.start(stream, summary_table, process_batch, trigger_interval)


def price_changed_lines(
    feed: Feed, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Join the order line and order change streams, and upsert each line's latest price.

    A line that arrives before its order is stored with a null `has_order`. Whenever an order header
    arrives, its lines are repriced, which handles both late-arriving and corrected orders.
    """
    headers_table = lake.silver[STREAMED_HEADERS]
    lines_table = lake.silver[STREAMED_LINES]
    stream = union_all(
        feed.change_stream(table).selectExpr(f"struct(*) AS {table}")
        for table in ("order_items", "orders")
    )
    silver_snapshot = Silver.from_raw(feed.snapshot)
    promotions = materialize(silver_snapshot.clean("promotions").orderBy("product_id"))

    def extract_changes(batch_df: DataFrame, table: str) -> DataFrame:
        changes = batch_df.filter(f"{table} IS NOT NULL").selectExpr(f"{table}.*")
        return select_business_columns(clean_row_images(table, changes))

    def lookup_orders(items: DataFrame) -> DataFrame:
        latest_headers = get_latest_records(
            lookup_by_keys(headers_table.read(), items, "order_id"),
            "order_id",
            "extracted_at",
        )
        return latest_headers.selectExpr("* EXCEPT (extracted_at)", "true AS has_order")

    def price_items(items: DataFrame, orders: DataFrame) -> DataFrame:
        calendar = build_promotion_calendar(
            lookup_by_keys(promotions, items, "product_id"), orders
        )
        return price_lines(lookup(items, orders, "order_id"), calendar)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_items = extract_changes(batch_df, "order_items")
        new_headers = extract_changes(batch_df, "orders")
        distinct_headers = new_headers.selectExpr(*_HEADER_COLUMNS).distinct()
        headers_table.append(
            distinct_headers.sortWithinPartitions("order_id"), batch_id
        )

        stored_items = select_shared_columns(lines_table.read_unreconciled(), new_items)
        candidate_items = union_all(
            [new_items, lookup_by_keys(stored_items, new_headers, "order_id")]
        )
        with batches.cached(candidate_items.select("order_item_id")) as affected_ids:
            row_images = union_all(
                [new_items, lookup_by_keys(stored_items, affected_ids, "order_item_id")]
            )
            affected_items = get_latest_records(
                row_images, "order_item_id", "extracted_at"
            )
            with batches.cached(affected_items) as items, batches.cached(
                lookup_orders(items)
            ) as orders:
                lines_table.patch(
                    price_items(items, orders),
                    "order_item_id",
                    batch_id,
                    order_by="order_id",
                )

    empty_items = extract_changes(batches.create_empty_batch(stream), "order_items")
    snapshot_headers = derive_columns(
        silver_snapshot.clean("orders"), extracted_at=batches.MIN_EXTRACT_TIME
    )
    batches.seed_table(
        headers_table, snapshot_headers.selectExpr(*_HEADER_COLUMNS).orderBy("order_id")
    )
    batches.seed_table(
        lines_table, price_items(empty_items, lookup_orders(empty_items))
    )
    return batches.start(stream, lines_table, process_batch, trigger_interval)


def read_priced_lines(lake: Lake) -> DataFrame:
    """Return streamed lines that have a matching order, with their best promotion and net amount."""
    return (
        lake.silver.read(STREAMED_LINES)
        .filter("has_order")
        .selectExpr(
            "order_item_id",
            "order_id",
            "resolved_promotion_id AS promotion_id",
            "discount_pct",
            "calculated_net_amount AS net_amount",
        )
    )
