"""Streaming jobs that keep cleaned records up to date, handling out-of-order changes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.frames import derive_columns
from tillhouse.operators.history import versions
from tillhouse.operators.layout import lookup_by_keys
from tillhouse.silver.cleaning import clean_row_images
from tillhouse.sources.feed import Feed
from tillhouse.sources.lake import Lake
from tillhouse.streaming import batches

LIVE_ORDERS = "orders_live"
CUSTOMER_IMAGES = "customer_images"
CUSTOMER_HISTORY = "customer_history"


def upsert_orders(
    feed: Feed, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each order's latest cleaned record into a table seeded from the snapshot."""
    orders_table = lake.silver[LIVE_ORDERS]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = batches.filter_newer_than_stored(
            batch_df, orders_table.read(), "order_id"
        )
        orders_table.patch(clean_row_images("orders", updates), "order_id", batch_id)

    batches.seed_table(
        orders_table, clean_row_images("orders", feed.snapshot("orders"))
    )
    return batches.start(
        feed.change_stream("orders"), orders_table, process_batch, trigger_interval
    )


def track_customer_history(
    feed: Feed, lake: Lake, snapshot_time: datetime, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain SCD Type 2 customer history, with each version effective from its first extract.

    All row images are stored, including unchanged ones: a late extract that falls between two
    identical images can turn the second into a new version. Each batch rebuilds history only for
    the customers it contains, and images are sorted by customer ID to limit the data scanned.
    """
    images_table = lake.silver[CUSTOMER_IMAGES]
    history_table = lake.silver[CUSTOMER_HISTORY]
    history_start = timestamp_literal(snapshot_time)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = batch_df.distinct().sortWithinPartitions("customer_id")
        images_table.append(clean_row_images("customers", changes), batch_id)
        affected_images = lookup_by_keys(images_table.read(), batch_df, "customer_id")
        rebuilt_versions = versions(
            affected_images, "customer_id", "extracted_at", "fingerprint"
        )
        updates = derive_columns(
            rebuilt_versions,
            effective_from=f"coalesce(effective_from, {history_start})",
        )
        history_table.patch(updates, "customer_id", batch_id)

    snapshot = feed.snapshot("customers").orderBy("customer_id")
    batches.seed_table(images_table, clean_row_images("customers", snapshot))
    initial_versions = derive_columns(
        images_table.read().drop("extracted_at"),
        version_number="1",
        effective_from=history_start,
        effective_to="CAST(NULL AS TIMESTAMP_NTZ)",
        is_current="true",
    )
    batches.seed_table(history_table, initial_versions)
    return batches.start(
        feed.change_stream("customers"), history_table, process_batch, trigger_interval
    )
