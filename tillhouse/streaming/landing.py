"""Streaming jobs that ingest changes into bronze and run data quality checks."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.checks import broken_rules, check_status
from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.frames import derive_columns, aggregate_by, union_all
from tillhouse.operators.joins import lookup
from tillhouse.plans.audit import Run
from tillhouse.plans.bronze import INCREMENTAL_BATCH, with_lineage
from tillhouse.sources.feed import Feed
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import primary_key
from tillhouse.streaming import batches

QUARANTINE = "quarantined_order_items"
EXTRACT_COUNTS = "order_item_extract_counts"

# Validation rules for order line changes, mapping each rule name to its failure condition.
CHANGE_RULES = {
    "bad_quantity": "quantity <= 0",
    "negative_amount": "line_amount < 0",
    "discount_over_gross": "discount > quantity * unit_price",
    "unknown_product": "(known_since <= extracted_at) IS NOT TRUE",
}


def change_log_name(table: str) -> str:
    """Return the name of the bronze change log for a source table."""
    return f"{table}_changes"


def ingest_changes(
    feed: Feed,
    lake: Lake,
    run_id: str,
    table: str,
    default_updated_at: datetime,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append changes to bronze, deduplicated across batches by primary key and extract time."""
    change_log = lake.bronze[change_log_name(table)]
    stream = feed.change_stream(table)
    dedup_keys = [primary_key(table), "extracted_at"]

    def add_audit_columns(df: DataFrame) -> DataFrame:
        updated_at_expr = (
            f"coalesce(source_updated_at, {timestamp_literal(default_updated_at)})"
        )
        filled_df = derive_columns(df, source_updated_at=updated_at_expr)
        return with_lineage(filled_df, Run(run_id), INCREMENTAL_BATCH)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = batches.filter_extracted_since(change_log.read(), batch_df)
        new_df = batch_df.dropDuplicates(dedup_keys).join(
            stored_df, dedup_keys, "left_anti"
        )
        change_log.append(add_audit_columns(new_df.to(batch_df.schema)), batch_id)

    batches.seed_table(
        change_log, add_audit_columns(batches.create_empty_batch(stream))
    )
    return batches.start(stream, change_log, process_batch, trigger_interval)


def monitor_order_items(
    feed: Feed, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Quarantine order line changes that fail validation, and count failures per extract.

    A product is considered known from the first extract that contains it.
    """
    quarantine_table = lake.audit[QUARANTINE]
    counts_table = lake.audit[EXTRACT_COUNTS]
    stream = feed.change_stream("order_items")

    def validate_items(df: DataFrame) -> DataFrame:
        snapshot = derive_columns(
            feed.snapshot("products"), extracted_at=batches.MIN_EXTRACT_TIME
        )
        product_records = union_all([snapshot, feed.changes("products")])
        products = aggregate_by(
            product_records, ["product_id"], known_since="min(extracted_at)"
        )
        return lookup(df, products, "product_id").selectExpr(
            *df.columns, f"{broken_rules(CHANGE_RULES)} AS broken_rules"
        )

    def count_failures(df: DataFrame) -> DataFrame:
        return aggregate_by(
            df,
            ["extracted_at"],
            total_rows="count(*)",
            **{
                rule: f"count_if(array_contains(broken_rules, '{rule}'))"
                for rule in CHANGE_RULES
            },
            failed_rows="count_if(size(broken_rules) > 0)",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with batches.cached(validate_items(batch_df)) as validated_df:
            quarantine_table.append(
                validated_df.filter("size(broken_rules) > 0"), batch_id
            )
            batches.add_to_totals(
                counts_table, count_failures(validated_df), ["extracted_at"], batch_id
            )

    empty_df = validate_items(batches.create_empty_batch(stream))
    batches.seed_table(quarantine_table, empty_df)
    batches.seed_table(counts_table, count_failures(empty_df))
    return batches.start(stream, counts_table, process_batch, trigger_interval)


def get_extract_quality(lake: Lake) -> DataFrame:
    """Return the running data quality counts and check status for each extract."""
    return derive_columns(
        lake.audit.read(EXTRACT_COUNTS), check_status=check_status("failed_rows")
    )
