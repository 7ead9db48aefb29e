"""Grouping and aggregate expressions shared by the sales reports.

Reports take a `Silver`, either stored or derived from raw tables, and include all order statuses.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.money import total, sum_or_zero
from tillhouse.functions.text import coalesce_unknown
from tillhouse.gold.model import UNKNOWN_ID, UNKNOWN_NAME
from tillhouse.operators.frames import derive_columns
from tillhouse.operators.joins import lookup

YEAR = "year(order_date_only) AS year_number"
QUARTER = "quarter(order_date_only) AS quarter_number"
MONTH = "month(order_date_only) AS month_number"
DAY = "order_date_only AS order_day"
CHANNEL = f"{coalesce_unknown('channel')} AS channel_name"

ORDERS = "count(DISTINCT order_id)"
LINES = "count(*)"
UNITS = "sum(quantity)"
GROSS = total("gross_amount")
DISCOUNT = total("calculated_discount_amount")
NET = total("calculated_net_amount")
NET_OR_ZERO = sum_or_zero("calculated_net_amount")
AMOUNTS = {"gross_sales": GROSS, "discount_amount": DISCOUNT, "net_sales": NET}


def with_dimension_attributes(
    df: DataFrame, dimension: DataFrame, join_key: str, *attributes: str
) -> DataFrame:
    """Join text attributes from a cleaned dimension; unmatched rows get ID -1 and 'Unknown'."""
    lookup_df = dimension.selectExpr(join_key, *attributes, "true AS is_known")
    defaults = {join_key: UNKNOWN_ID} | dict.fromkeys(attributes, f"'{UNKNOWN_NAME}'")
    return derive_columns(
        lookup(df, lookup_df, join_key),
        **{
            column: f"IF(is_known, {column}, {default})"
            for column, default in defaults.items()
        },
    ).drop("is_known")
