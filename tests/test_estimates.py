"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import query_duckdb, values
from tillhouse.queries import reports
from tillhouse.reports.estimates import frequent_products
from tillhouse.silver.view import Silver


def test_distinct_counts_are_within_five_percent(spark, any_dir):
    exact = query_duckdb(
        any_dir,
        """SELECT order_month, channel_name, count(*), count(DISTINCT order_id),
            count(DISTINCT customer_id)
        FROM (SELECT *, date_trunc('month', order_day)::DATE AS order_month FROM lines)
        WHERE order_day IS NOT NULL GROUP BY CUBE (order_month, channel_name)""",
    )
    estimated = {
        row[:2]: row[2:]
        for row in values(reports.approx_distinct_orders(spark, any_dir))
    }
    assert estimated == {
        (month, channel): (
            line_count,
            order_count,
            pytest.approx(customer_count, rel=0.05, abs=2),
        )
        for month, channel, line_count, order_count, customer_count in exact
    }


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, any_dir):
    exact = dict(
        query_duckdb(
            any_dir,
            """SELECT channel_name, list(value ORDER BY value)
            FROM (SELECT channel_name, sum(net) AS value FROM lines GROUP BY channel_name, order_id)
            WHERE value IS NOT NULL GROUP BY channel_name""",
        )
    )
    estimated = values(reports.approx_order_value_quantiles(spark, any_dir))
    assert {row[0]: row[1] for row in estimated} == {
        name: len(v) for name, v in exact.items()
    }
    for channel, order_count, *quantiles in estimated:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(exact[channel], value)
            upper_rank = bisect_right(exact[channel], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.01) * order_count
                and upper_rank >= (probability - 0.01) * order_count
            )


def assert_frequent_items_match(actual_rows, exact_counts):
    total = sum(exact_counts.values())
    estimated_counts = {product: count for product, count, _ in actual_rows}
    assert {row[2] for row in actual_rows} == {total}
    assert {
        product for product, count in exact_counts.items() if count >= total / 1000
    } <= set(estimated_counts)
    for product, count in estimated_counts.items():
        assert exact_counts[product] >= total / 2000
        assert abs(count - exact_counts[product]) <= max(1, total / 5000)


def test_frequent_product_counts_are_within_error_bounds(spark, any_dir):
    counts_sql = "SELECT product_id, count(*) FROM src_order_items WHERE product_id NOTNULL GROUP BY 1"
    actual_rows = values(reports.approx_frequent_products(spark, any_dir))
    assert_frequent_items_match(actual_rows, dict(query_duckdb(any_dir, counts_sql)))


@pytest.mark.parametrize(
    "position", ["id", "id * 7919 % 600000"], ids=["sorted", "scattered"]
)
def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(
    spark, position
):
    # Product n < 350 appears on 2n + 1 lines; every remaining line has a unique product.
    product_expr = f"IF({position} < 350 * 350, bigint(sqrt({position})), {position}) AS product_id"
    items_df = spark.range(0, 600_000, numPartitions=6).selectExpr(product_expr)
    exact_counts = {n: 2 * n + 1 for n in range(350)} | dict.fromkeys(
        range(350 * 350, 600_000), 1
    )
    assert_frequent_items_match(
        values(frequent_products(Silver({"order_items": items_df}.get))), exact_counts
    )
