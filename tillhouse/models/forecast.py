"""Forecast daily net sales per channel as a recent level times a weekday seasonality factor.

Medians are used throughout because peak days and large trade orders would inflate a mean, and the
median minimizes absolute error. After the first aggregation, the data has one row per channel and
day. The level is estimated from the last `level_days` days, and the weekday factors from every
complete week of history.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.frames import derive_columns, aggregate_by
from tillhouse.operators.joins import lookup
from tillhouse.reports.terms import CHANNEL, DAY, NET_OR_ZERO
from tillhouse.silver.view import Silver
from tillhouse.sources.scratch import materialize

HORIZON_DAYS = 28
LEVEL_DAYS = 56


def backtest(
    silver: Silver, horizon: int = HORIZON_DAYS, level_days: int = LEVEL_DAYS
) -> DataFrame:
    """Hold out the last `horizon` days of orders and return their forecast and actual net sales."""
    daily_df = _daily_sales(silver, held_out=horizon)
    actual_df = daily_df.selectExpr("channel_name", "order_day", "net")
    forecast_df = _forecast_sales(daily_df, horizon, level_days)
    return lookup(forecast_df, actual_df, ["channel_name", "order_day"]).selectExpr(
        "channel_name", "order_day", "coalesce(net, 0) AS actual_net", "forecast_net"
    )


def forecast(
    silver: Silver, horizon: int = HORIZON_DAYS, level_days: int = LEVEL_DAYS
) -> DataFrame:
    """Forecast net sales per channel for the `horizon` days after the last order day."""
    return _forecast_sales(_daily_sales(silver, held_out=0), horizon, level_days)


def _daily_sales(silver: Silver, held_out: int) -> DataFrame:
    """Aggregate net sales by channel and day, and add `origin`, the last day of training data."""
    origin_df = silver.clean("orders").selectExpr(
        f"date_sub(max(order_date_only), {held_out})"
    )
    dated_lines_df = silver.lines().filter("order_date_only IS NOT NULL")
    daily_df = aggregate_by(dated_lines_df, [CHANNEL, DAY], net=NET_OR_ZERO)
    return materialize(daily_df.withColumn("origin", origin_df.scalar()))


def _forecast_sales(daily_df: DataFrame, horizon: int, level_days: int) -> DataFrame:
    history_df = daily_df.filter("order_day <= origin")
    date_spine_df = (
        history_df.selectExpr("channel_name", "origin")
        .distinct()
        .selectExpr("*", f"explode(sequence({1 - level_days}, {horizon})) AS ahead")
        .selectExpr(
            "channel_name",
            "ahead",
            "date_add(origin, ahead) AS order_day",
            "weekday(order_day) AS weekday",
        )
    )
    sales_df = lookup(
        date_spine_df, history_df.drop("origin"), ["channel_name", "order_day"]
    )
    seasonal_df = lookup(sales_df, _weekday_factors(history_df), "weekday").fillna(
        1.0, ["factor"]
    )
    deseasonalized_net = (
        "IF(ahead <= 0, try_divide(double(coalesce(net, 0)), factor), NULL)"
    )
    return (
        derive_columns(
            seasonal_df,
            level=f"percentile({deseasonalized_net}, 0.5) OVER (PARTITION BY channel_name)",
        )
        .filter("ahead > 0")
        .selectExpr(
            "channel_name", "order_day", "coalesce(level, 0) * factor AS forecast_net"
        )
    )


def _weekday_factors(history_df: DataFrame) -> DataFrame:
    """Compute each weekday's median ratio of sales to its week's daily mean, over all channels."""
    age_days = "datediff(origin, order_day)"
    weekly_df = aggregate_by(
        history_df,
        [f"{age_days} DIV 7 AS week"],
        mean="double(sum(net)) / 7",
        days=f"array({', '.join(f'sum(IF(weekday(order_day) = {d}, net, 0))' for d in range(7))})",
    )
    complete_weeks_df = weekly_df.filter(
        col("week") < history_df.selectExpr(f"(max({age_days}) + 1) DIV 7").scalar()
    )
    weekday_sales_df = complete_weeks_df.filter("mean > 0").selectExpr(
        "posexplode(days) AS (weekday, net)", "mean"
    )
    return aggregate_by(
        weekday_sales_df, ["weekday"], factor="median(double(net) / mean)"
    )
