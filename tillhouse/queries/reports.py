"""Sales reports and approximate aggregations."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.gold.measures import evaluate_measures
from tillhouse.operators.frames import union_all
from tillhouse.queries.trial import Trial, snapshot
from tillhouse.reports import baskets, cohorts, estimates, products, sales
from tillhouse.silver.cleaning import clean_row_images
from tillhouse.silver.view import Silver
from tillhouse.sources.feed import Feed


def monthly_channel_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate orders, lines, sales, discounts, cancellations and returns by month and channel."""
    return sales.monthly_channel_kpi(snapshot(spark, source_dir))


def net_sales_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return net sales for every calendar day, with month-to-date totals."""
    return sales.net_sales_by_day(snapshot(spark, source_dir))


def net_sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return quarterly net sales by store country and region."""
    return sales.net_sales_by_region(snapshot(spark, source_dir))


def channel_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each channel's share of annual net sales."""
    return sales.channel_revenue_share(snapshot(spark, source_dir))


def cancelled_returned_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate cancelled and returned orders and their net sales by month and payment method."""
    return sales.cancelled_returned_orders(snapshot(spark, source_dir))


def customer_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's sales measures and first and last order dates."""
    return sales.customer_sales_summary(snapshot(spark, source_dir))


def promotion_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales and discounts by promotion, alongside non-promotional sales."""
    return sales.promotion_impact(snapshot(spark, source_dir))


def source_discount_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile source discounts and amounts with those calculated from promotions."""
    return sales.source_discount_reconciliation(snapshot(spark, source_dir))


def net_sales_by_product_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up units and net sales by category, subcategory and product, with a grand total."""
    return products.net_sales_by_product_rollup(snapshot(spark, source_dir))


def sales_measures_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cube the main measures by year, channel and category, with exact order counts."""
    return products.sales_measures_cube(snapshot(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 100 products by net sales."""
    return products.top_products(snapshot(spark, source_dir))


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five categories by net sales for each month."""
    return products.top_categories(snapshot(spark, source_dir))


def sales_by_category_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare current sales by product category at the time of sale and by current category."""
    feed = Feed(spark, source_dir)
    raw_products = union_all([feed.snapshot("products"), feed.changes("products")])
    row_images = clean_row_images("products", raw_products)
    return products.sales_by_category_as_of(Silver.from_raw(feed.current), row_images)


def sales_measures_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Query the star schema for the 14 published measures by year and brand, as a BI tool would."""
    gold = Trial(spark, source_dir).with_gold().lake.gold
    return evaluate_measures(gold.read, ["dim_date.year_number", "dim_product.brand"])


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return support, confidence and lift for product pairs found in at least three orders."""
    return baskets.product_affinity(snapshot(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly retention and sales for customer cohorts defined by first purchase month."""
    return cohorts.cohort_retention(snapshot(spark, source_dir))


def approx_distinct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct orders and customers by month and channel, with subtotals."""
    return estimates.distinct_orders(snapshot(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of net order value for each channel."""
    return estimates.order_value_quantiles(snapshot(spark, source_dir))


def approx_frequent_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products that appear on at least 0.1% of order lines, with estimated counts."""
    return estimates.frequent_products(snapshot(spark, source_dir))
