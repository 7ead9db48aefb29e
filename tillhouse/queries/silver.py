"""Queries that each write one silver table from the snapshot and read it back."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import move_to_front
from tillhouse.plans.silver import write_cleaned, write_silver
from tillhouse.queries.trial import Trial, snapshot
from tillhouse.silver.cleaning import STAMP_COLUMNS
from tillhouse.silver.sales import compute_line_hashes, get_resolved_promotions
from tillhouse.silver.view import PROMOTION_RESOLUTION, SALES_ENRICHED, clean_name


def customers_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customers with normalised text and a hash of their raw attributes."""
    return _build_cleaned_table(spark, source_dir, "customers")


def products_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products with normalised text and a hash of their raw attributes."""
    return _build_cleaned_table(spark, source_dir, "products")


def stores_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stores with normalised text and a hash of their raw attributes."""
    return _build_cleaned_table(spark, source_dir, "stores")


def promotions_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return promotions with channels normalised to match order channels."""
    return _build_cleaned_table(spark, source_dir, "promotions")


def orders_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders with normalised labels, their date and date key, status flags and a hash."""
    orders = _build_cleaned_table(spark, source_dir, "orders")
    return move_to_front(
        orders, "order_id", "order_date", "order_date_only", "order_date_key"
    )


def order_items_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines with their gross amount and a hash, preserving duplicates."""
    return _build_cleaned_table(spark, source_dir, "order_items")


def promotion_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the best promotion for each order line that has an eligible promotion."""
    trial = Trial(spark, source_dir)
    resolved_promotions = get_resolved_promotions(trial.snapshot.lines())
    write_silver(trial.lake, trial.first_run, PROMOTION_RESOLUTION, resolved_promotions)
    return _read_silver_table(trial, PROMOTION_RESOLUTION)


def sales_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each order line with its order, promotion, amounts, customer, product and store."""
    trial = Trial(spark, source_dir)
    write_silver(
        trial.lake, trial.first_run, SALES_ENRICHED, trial.snapshot.enriched_lines()
    )
    return _read_silver_table(trial, SALES_ENRICHED).drop(
        "promotion", "fact_record_hash"
    )


def sales_change_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hash the fields of each sales line that determine whether its fact row is reloaded."""
    return compute_line_hashes(snapshot(spark, source_dir).lines())


def _build_cleaned_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    trial = Trial(spark, source_dir)
    write_cleaned(trial.lake, trial.first_run, table, trial.feed.snapshot(table))
    return _read_silver_table(trial, clean_name(table))


def _read_silver_table(trial: Trial, name: str) -> DataFrame:
    return trial.lake.silver.read(name).drop("fingerprint", *STAMP_COLUMNS)
