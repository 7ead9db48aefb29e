"""Models fitted on the snapshot."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.forecast import backtest, forecast
from tillhouse.models.loss_risk import score_recent_orders
from tillhouse.models.segments import segment_customers
from tillhouse.models.uplift import promotion_uplift
from tillhouse.queries.trial import snapshot


def net_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest each channel's daily net sales forecast against the last four weeks of actuals."""
    return backtest(snapshot(spark, source_dir))


def net_sales_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast daily net sales per channel for the four weeks after the last order date."""
    return forecast(snapshot(spark, source_dir))


def promotion_uplift_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each category's uplift in units per order line per percentage point of discount."""
    return promotion_uplift(snapshot(spark, source_dir))


def order_loss_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score orders from the last 90 days by their predicted risk of cancellation or return."""
    return score_recent_orders(snapshot(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(snapshot(spark, source_dir))
