"""Estimate the additional units sold per order line for each percentage point of discount."""

from pyspark.sql import DataFrame

from tillhouse.functions.money import safe_divide
from tillhouse.operators.frames import aggregate_by
from tillhouse.reports.terms import with_dimension_attributes
from tillhouse.silver.view import Silver


def promotion_uplift(silver: Silver) -> DataFrame:
    """Fit a least squares regression of quantity on discount percentage for each category.

    Only lines with a positive quantity are used. The fit needs just five sums, pre-aggregated per
    product before the join. They are exact integers (the discount is in basis points), so the result
    is independent of row order, and a category with a single discount has exactly zero variance.
    """
    observations = (
        silver.lines()
        .filter("quantity > 0")
        .selectExpr(
            "product_id", "bigint(discount_pct * 100) AS x", "bigint(quantity) AS y"
        )
    )
    terms = {"n": "1", "x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    product_sums = aggregate_by(
        observations,
        ["product_id"],
        **{
            name: f"sum(CAST({term} AS DECIMAL(18, 0)))" for name, term in terms.items()
        },
    )
    category_sums = aggregate_by(
        with_dimension_attributes(
            product_sums, silver.clean("products"), "product_id", "category"
        ),
        ["category"],
        **{name: f"sum({name})" for name in terms},
    )
    slope = safe_divide("n * xy - x * y", "n * xx - x * x")
    return category_sums.selectExpr(
        "category",
        "bigint(n) AS order_lines",
        f"{safe_divide('x', 'n')} / 100 AS mean_pct",
        f"{safe_divide('y', 'n')} - {slope} * {safe_divide('x', 'n')} AS base_quantity",
        f"{slope} * 100 AS units_per_point",
    )
