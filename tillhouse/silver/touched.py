"""Find the sales lines that may be affected by changed source rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.frames import aggregate_by, union_all
from tillhouse.operators.joins import lookup, semi_join
from tillhouse.operators.merge import find_mismatched_rows
from tillhouse.operators.sieve import bloom_semi_join
from tillhouse.silver.cleaning import select_business_columns
from tillhouse.silver.promotions import filter_valid_promotions
from tillhouse.silver.view import Silver
from tillhouse.sources.schemas import primary_key
from tillhouse.sources.scratch import MaterializedRows, materialize

_NON_SALES_COLUMNS = ("email", "signup_date", "open_date", "total_amount")


def find_changed_ids(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the ids whose cleaned rows differ in any column used to build or price sales lines."""
    columns = select_business_columns(new).drop(*_NON_SALES_COLUMNS).columns
    return find_mismatched_rows(new, old, columns).select(key).distinct()


def find_affected_lines(
    changed_ids: Mapping[str, MaterializedRows],
    old_lines: DataFrame,
    new_silver: Silver,
) -> DataFrame:
    """Return the `order_item_id` of every line that may be inserted, updated or deleted.

    `changed_ids` maps source table names to their distinct changed ids. Only the id and date
    columns of the large tables are read, and most unaffected rows are filtered before the shuffle.
    """

    def filter_by_changed_ids(df: DataFrame, table: str) -> DataFrame:
        return bloom_semi_join(df, changed_ids[table], primary_key(table))

    lines = old_lines.withColumnRenamed("resolved_promotion_id", "promotion_id")
    affected = []
    for table in changed_ids:
        if table == "order_items":
            affected.append(changed_ids[table].rows)
        elif table == "orders":
            affected.append(
                filter_by_changed_ids(new_silver.clean("order_items"), table)
            )
        else:
            affected.append(filter_by_changed_ids(lines, table))
    if "promotions" in changed_ids:
        promotions = filter_valid_promotions(
            filter_by_changed_ids(new_silver.clean("promotions"), "promotions")
        )
        date_ranges = aggregate_by(
            promotions,
            ["product_id AS promoted"],
            first="min(start_date)",
            last="max(end_date)",
        )
        in_date_range = expr(
            "product_id = promoted AND order_date_only BETWEEN first AND last"
        )
        affected.append(
            lookup(lines, materialize(date_ranges), in_date_range, "left_semi")
        )
    return union_all(df.select("order_item_id") for df in affected).distinct()


def subset_silver(silver: Silver, line_ids: MaterializedRows) -> Silver:
    """Filter the silver tables to the given order items and the rows they reference."""
    items, orders = (
        select_business_columns(silver.clean(name))
        for name in ("order_items", "orders")
    )
    items = materialize(bloom_semi_join(items, line_ids, "order_item_id"))
    orders = materialize(semi_join(orders, items, "order_id"))
    join_specs = {
        "customers": (orders, "customer_id"),
        "stores": (orders, "store_id"),
        "products": (items, "product_id"),
        "promotions": (items, "product_id"),
    }
    tables = {
        name: semi_join(silver.clean(name), *spec) for name, spec in join_specs.items()
    }
    return Silver((tables | {"order_items": items, "orders": orders}).__getitem__)
