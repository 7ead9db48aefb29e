"""Market basket analysis of products bought together."""

from pyspark.sql import DataFrame

from tillhouse.operators.frames import aggregate_by
from tillhouse.operators.joins import lookup
from tillhouse.silver.view import Silver
from tillhouse.sources.scratch import materialize

SLICE_PRODUCTS = 500


def product_affinity(silver: Silver, min_orders: int = 3) -> DataFrame:
    """Compute support, confidence and lift for product pairs in at least `min_orders` baskets.

    A basket is the set of distinct products in a known order, regardless of status or quantity.
    """
    items = (
        silver.clean("order_items").select("order_id", "product_id").dropna().distinct()
    )
    baskets = materialize(
        lookup(items, silver.clean("orders"), "order_id", "left_semi")
    )
    product_counts = aggregate_by(baskets, ["product_id"], orders="count(*)")
    frequent_products = materialize(product_counts.filter(f"orders >= {min_orders}"))

    pairs = _generate_product_pairs(
        lookup(baskets, frequent_products, "product_id", "left_semi")
    )
    pair_counts = aggregate_by(pairs, pairs.columns, pair_orders="count(*)")
    pair_counts = pair_counts.filter(f"pair_orders >= {min_orders}")
    for side in "ab":
        order_counts = frequent_products.toDF(f"product_{side}", f"orders_{side}")
        pair_counts = lookup(pair_counts, order_counts, f"product_{side}", "inner")
    total_orders = baskets.selectExpr("count(DISTINCT order_id)").scalar()
    return pair_counts.withColumn("all_orders", total_orders).selectExpr(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        "pair_orders / all_orders AS support",
        "pair_orders / orders_a AS confidence_a_to_b",
        "pair_orders / orders_b AS confidence_b_to_a",
        "double(pair_orders) * all_orders / (double(orders_a) * orders_b) AS lift",
    )


def _generate_product_pairs(baskets: DataFrame) -> DataFrame:
    """Generate the product pairs in each basket.

    To limit skew, large baskets are hashed into buckets and bucket pairs are spread across tasks.
    """
    bucket_counts = aggregate_by(
        baskets, ["order_id"], slices=f"ceil(count(*) / {SLICE_PRODUCTS})"
    )
    replicated_items = lookup(baskets, bucket_counts, "order_id", "inner").selectExpr(
        "*",
        "pmod(hash(product_id), slices) AS own",
        "explode(sequence(0, slices - 1)) AS other",
    )
    bucket_pairs = aggregate_by(
        replicated_items,
        ["order_id", "least(own, other) AS low", "greatest(own, other) AS high"],
        lower="collect_list(product_id) FILTER (WHERE own <= other)",
        upper="collect_list(product_id) FILTER (WHERE own >= other)",
    )
    return (
        bucket_pairs.selectExpr("low", "high", "upper", "explode(lower) AS a")
        .selectExpr("low", "high", "a", "explode(upper) AS b")
        .filter("low < high OR a < b")
        .selectExpr("least(a, b) AS product_a", "greatest(a, b) AS product_b")
    )
