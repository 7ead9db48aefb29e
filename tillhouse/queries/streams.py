"""Queries that each run a streaming job over the available files and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.trial import SNAPSHOT_TIME, Trial
from tillhouse.sources.schemas import SOURCE_SCHEMAS, attribute_columns
from tillhouse.streaming import landing, pricing, records


def stream_bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest order line changes into bronze exactly once."""
    trial = Trial(spark, source_dir)
    table = "order_items"
    run_id = trial.later_run.run_id
    landing.ingest_changes(
        trial.feed, trial.lake, run_id, table, SNAPSHOT_TIME
    ).awaitTermination()
    lineage_columns = ("source_updated_at", "bronze_source_batch")
    return trial.lake.bronze.read(landing.change_log_name(table)).selectExpr(
        "order_item_id", "extracted_at", *attribute_columns(table), *lineage_columns
    )


def stream_quality_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine invalid order line changes and report data quality failures per extract."""
    trial = Trial(spark, source_dir)
    landing.monitor_order_items(trial.feed, trial.lake).awaitTermination()
    return landing.get_extract_quality(trial.lake)


def stream_order_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert changes into the cleaned orders, handling out-of-order arrivals."""
    trial = Trial(spark, source_dir)
    records.upsert_orders(trial.feed, trial.lake).awaitTermination()
    return trial.lake.silver.read(records.LIVE_ORDERS).selectExpr(
        *SOURCE_SCHEMAS["orders"].names, "is_cancelled", "is_returned", "extracted_at"
    )


def stream_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history, placing late-arriving extracts in sequence."""
    trial = Trial(spark, source_dir)
    records.track_customer_history(
        trial.feed, trial.lake, SNAPSHOT_TIME
    ).awaitTermination()
    validity_columns = ("effective_from", "effective_to", "is_current")
    return trial.lake.silver.read(records.CUSTOMER_HISTORY).selectExpr(
        "customer_id",
        "version_number",
        *attribute_columns("customers"),
        *validity_columns
    )


def stream_promotion_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join streamed order lines to their order headers and apply each line's best promotion."""
    trial = Trial(spark, source_dir)
    pricing.price_changed_lines(trial.feed, trial.lake).awaitTermination()
    return pricing.read_priced_lines(trial.lake)


def stream_daily_channel_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate streamed order lines into daily sales by channel."""
    trial = Trial(spark, source_dir)
    pricing.aggregate_daily_sales(trial.feed, trial.lake).awaitTermination()
    return trial.lake.gold.read(pricing.DAILY_CHANNEL_SALES)
