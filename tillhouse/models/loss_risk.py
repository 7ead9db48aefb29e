"""Estimate the probability that an order is cancelled or returned."""

from pyspark.sql import DataFrame

from tillhouse.functions.text import coalesce_unknown
from tillhouse.operators.frames import derive_columns, aggregate_by
from tillhouse.operators.joins import lookup
from tillhouse.silver.view import Silver
from tillhouse.sources.scratch import materialize

TEST_DAYS = 90
# Weight, in orders, of the parent group's loss rate when smoothing a group's own rate.
PRIOR_ORDERS = 2
# Default risk when there is no training data.
UNINFORMED_RISK = 0.5

_GROUP_COLUMNS = ["channel", "payment_method"]


def score_recent_orders(silver: Silver, test_days: int = TEST_DAYS) -> DataFrame:
    """Score the last `test_days` days of orders, training on all earlier orders."""
    orders = silver.clean("orders")
    cutoff = orders.selectExpr(f"date_sub(max(order_date_only), {test_days})").scalar()
    order_date = orders["order_date_only"]
    return score(
        orders.filter(order_date > cutoff), past=orders.filter(order_date <= cutoff)
    )


def score(orders: DataFrame, past: DataFrame) -> DataFrame:
    """Return each order's actual outcome and its `risk`, estimated from `past` orders.

    The risk is the loss rate for the order's channel and payment method, smoothed towards the
    channel rate, which is in turn smoothed towards the overall rate. This moderates the estimates
    for rare pairs, and unseen pairs fall back to the parent rate.
    """
    counts = aggregate_by(
        _label_outcomes(past), _GROUP_COLUMNS, seen="count(*)", lost="count_if(is_lost)"
    )
    pair_counts = materialize(counts)
    overall_rate = pair_counts.selectExpr(
        f"coalesce(sum(lost) / sum(seen), {UNINFORMED_RISK})"
    ).scalar()
    channel_risks = (
        aggregate_by(pair_counts, ["channel"], seen="sum(seen)", lost="sum(lost)")
        .withColumn("overall", overall_rate)
        .selectExpr("channel", f"{_smoothed_loss_rate('overall')} AS channel_risk")
    )
    pair_risks = lookup(pair_counts, channel_risks, "channel").selectExpr(
        *_GROUP_COLUMNS, f"{_smoothed_loss_rate('channel_risk')} AS pair_risk"
    )
    joined = lookup(
        lookup(_label_outcomes(orders), pair_risks, _GROUP_COLUMNS),
        channel_risks,
        "channel",
    )
    return derive_columns(
        joined.withColumn("overall", overall_rate),
        risk="coalesce(pair_risk, channel_risk, overall)",
    ).select("order_id", "is_lost", "risk")


def _label_outcomes(orders: DataFrame) -> DataFrame:
    group_exprs = (
        f"{coalesce_unknown(column)} AS {column}" for column in _GROUP_COLUMNS
    )
    return orders.selectExpr(
        "order_id", *group_exprs, "is_cancelled OR is_returned AS is_lost"
    )


def _smoothed_loss_rate(prior_rate: str) -> str:
    return f"(lost + {PRIOR_ORDERS} * {prior_rate}) / (seen + {PRIOR_ORDERS})"
