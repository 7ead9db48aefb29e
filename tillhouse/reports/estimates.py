"""Approximate dashboard metrics computed from mergeable sketches of bounded size."""

import math

from pyspark.sql import DataFrame

from tillhouse.operators.frames import aggregate_by, aggregate_grouping_sets
from tillhouse.reports.terms import CHANNEL, LINES, NET
from tillhouse.silver.view import Silver

# 2^14 registers give a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Number of tasks that merge sketches from the input splits before the final merge.
SKETCH_MERGE_PARTITIONS = 256


def distinct_orders(silver: Silver) -> DataFrame:
    """Count lines and orders and estimate distinct customers by month and channel, with subtotals.

    Pre-aggregating lines by order before the join gives an exact order count at no extra cost.
    Customers use one HyperLogLog sketch per group; subtotals merge those sketches.
    """
    line_counts = aggregate_by(silver.clean("order_items"), ["order_id"], lines=LINES)
    monthly_channel_metrics = aggregate_by(
        silver.clean("orders")
        .filter("order_date IS NOT NULL")
        .join(line_counts, "order_id"),
        ["trunc(order_date_only, 'month') AS order_month", CHANNEL],
        lines="sum(lines)",
        orders="count(*)",
        customers=f"hll_sketch_agg(customer_id, {HLL_BITS})",
    )
    return aggregate_grouping_sets(
        monthly_channel_metrics,
        [["order_month", "channel_name"], ["order_month"], ["channel_name"], []],
        order_lines="sum(lines)",
        approx_orders="sum(orders)",
        approx_customers="hll_sketch_estimate(hll_union_agg(customers))",
    )


def order_value_quantiles(silver: Silver) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of net order value for each channel."""
    orders = aggregate_by(silver.lines(), ["order_id", CHANNEL], value=NET).filter(
        "value IS NOT NULL"
    )
    return aggregate_by(
        orders,
        ["channel_name"],
        orders="count(*)",
        at=f"percentile_approx(value, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    ).selectExpr(
        "channel_name", "orders", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
    )


def frequent_products(silver: Silver, share: float = 0.001) -> DataFrame:
    """Find all products on at least `share` of lines, and none below `share / 2`, in one pass.

    A frequent-items sketch with k counters has a maximum error of about 3/k of all lines. It is
    sized for an error below `share / 6`, and the threshold is midway between the two bounds.
    """
    num_counters = math.ceil(20 / share)
    items = silver.clean("order_items").filter("product_id IS NOT NULL")
    sketches = aggregate_by(
        items.selectExpr(
            "product_id", f"spark_partition_id() % {SKETCH_MERGE_PARTITIONS} AS merger"
        ),
        ["merger"],
        lines=LINES,
        sketch=f"approx_top_k_accumulate(product_id, {num_counters})",
    )
    merged_sketch_sql = f"approx_top_k_combine(sketch, {num_counters})"
    return (
        aggregate_by(
            sketches,
            ["true AS has_lines"],
            total_lines="sum(lines)",
            leaders=f"approx_top_k_estimate({merged_sketch_sql}, {math.ceil(2 / share)})",
        )
        .selectExpr("inline(leaders) AS (product_id, approx_lines)", "total_lines")
        .filter(f"approx_lines >= total_lines * {0.75 * share}")
    )
