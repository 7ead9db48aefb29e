"""Preview how the change extracts affect the loaded data mart."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.trial import SNAPSHOT_TIME, open_feed
from tillhouse.reports import changes


def customer_change_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return new and changed customers, with the columns that differ."""
    return changes.find_changed_records(open_feed(spark, source_dir), "customers")


def incremental_new_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the orders an incremental load inserts, with net amounts and a late-arrival flag."""
    return changes.find_new_orders(open_feed(spark, source_dir), SNAPSHOT_TIME)


def incremental_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the existing lines an incremental load corrects, with old and new net amounts."""
    return changes.find_corrected_lines(open_feed(spark, source_dir))


def fact_merge_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return fact rows left stale because they changed only in columns the merge doesn't track."""
    return changes.find_merge_drift(open_feed(spark, source_dir))


def promotion_change_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how edited and backdated promotions restate previously loaded sales."""
    return changes.compute_promotion_restatement(open_feed(spark, source_dir))
