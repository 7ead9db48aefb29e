"""Bulk UPDATE, DELETE and ALTER operations on the data mart's raw tables.

Edits apply to bronze, and the next load propagates them downstream. Only a change newer than all
previously merged changes can overwrite an edit or reinsert a deleted row.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.money import total
from tillhouse.functions.text import label
from tillhouse.operators.frames import derive_columns, aggregate_by, union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.merge import (
    MERGE_ACTION,
    add_missing_columns,
    delete_where,
    with_merge_action,
    select_shared_columns,
    update_where,
    upsert,
)
from tillhouse.plans.audit import Run, Stage
from tillhouse.plans.bronze import unmerged_changes
from tillhouse.sources.feed import Feed
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import TIMESTAMP, primary_key, schema
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import RowCounts

_SOURCE_UPDATED_AT_SCHEMA = schema(source_updated_at=TIMESTAMP)


def merge_with_source_updated_at(
    feed: Feed, lake: Lake, run: Run, table: str, default: datetime
) -> None:
    """Add `source_updated_at`, upsert the latest changes and fill null timestamps with `default`.

    Only columns shared by the source and target are merged. This operation is idempotent.
    """
    target_df = add_missing_columns(lake.bronze.read(table), _SOURCE_UPDATED_AT_SCHEMA)
    with unmerged_changes(feed, lake, table) as pending:
        merged_df = upsert(
            target_df,
            select_shared_columns(pending.rows, target_df),
            primary_key(table),
        )
        backfill_expr = f"coalesce(source_updated_at, {timestamp_literal(default)})"
        backfilled_df = derive_columns(merged_df, source_updated_at=backfill_expr)
        _overwrite_bronze_table(
            lake, run, "adopt_edit_times", table, backfilled_df, like=target_df
        )


def backfill_source_updated_at(
    lake: Lake, run: Run, table: str, default: datetime
) -> None:
    """Add the `source_updated_at` column if it is missing, and fill its nulls with `default`."""
    target_df = add_missing_columns(lake.bronze.read(table), _SOURCE_UPDATED_AT_SCHEMA)
    backfilled_df = update_where(
        target_df,
        "source_updated_at IS NULL",
        source_updated_at=timestamp_literal(default),
    )
    _overwrite_bronze_table(
        lake, run, "backfill_edit_times", table, backfilled_df, like=target_df
    )


def reprice_active_products(lake: Lake, run: Run, factor: Decimal) -> DataFrame:
    """Scale active products' list prices, rounding to the cent; return the old and new prices."""
    products = add_missing_columns(
        lake.bronze.read("products"), _SOURCE_UPDATED_AT_SCHEMA
    )
    repriced_df = update_where(
        derive_columns(products, old_price="price"),
        "is_active",
        price=f"CAST(price * {Decimal(factor):f}BD AS DECIMAL(12, 2))",
        source_updated_at=timestamp_literal(run.load_time),
    )
    materialized_df = materialize(repriced_df)
    _overwrite_bronze_table(
        lake, run, "reprice_active_products", "products", materialized_df, like=products
    )
    return materialized_df.selectExpr(
        "product_id",
        "old_price",
        "price AS new_price",
        f"{MERGE_ACTION} = 'updated' AS is_updated",
        "source_updated_at",
    )


def recompute_order_totals(items: DataFrame, lake: Lake, run: Run) -> DataFrame:
    """Set each order's total to the sum of its raw lines; return the old and new totals."""
    orders = lake.bronze.read("orders")
    order_totals = aggregate_by(
        items, ["order_id"], summed="sum(line_amount)", lines="count(*)"
    )
    recomputed_df = update_where(
        derive_columns(
            orders.join(order_totals, "order_id", "left"), old_total="total_amount"
        ),
        "NOT total_amount <=> summed",
        total_amount="CAST(summed AS DECIMAL(14, 2))",
    )
    materialized_df = materialize(recomputed_df)
    _overwrite_bronze_table(
        lake, run, "recompute_order_totals", "orders", materialized_df, like=orders
    )
    return materialized_df.selectExpr(
        "order_id",
        "old_total",
        "total_amount AS new_total",
        "coalesce(lines, 0) AS order_lines",
        f"{MERGE_ACTION} = 'updated' AS is_changed",
    )


def purge_cancelled_orders(lake: Lake, run: Run) -> DataFrame:
    """Delete cancelled orders and their lines; return row counts and remaining amounts per table.

    Lines are deleted first so that a rerun still finds the orders if the job fails in between.
    """
    is_cancelled = f"{label('order_status')} = 'cancelled'"
    orders = lake.bronze.read("orders")
    items = lake.bronze.read("order_items")

    def purge_rows(
        table: str, original_df: DataFrame, remaining_df: DataFrame
    ) -> RowCounts:
        lake.bronze[table].replace(
            with_merge_action(remaining_df.to(original_df.schema), "kept")
        )
        return RowCounts(deleted=original_df.count() - lake.bronze.read(table).count())

    with Stage(lake, run, "purge_cancelled_orders", "bronze") as stage:
        remaining_items = lookup(
            items, orders.filter(is_cancelled), "order_id", "left_anti"
        )
        stage.step(
            "order_items", lambda: purge_rows("order_items", items, remaining_items)
        )
        stage.step(
            "orders",
            lambda: purge_rows("orders", orders, delete_where(orders, is_cancelled)),
        )

    return union_all(
        lake.bronze.read(table).selectExpr(
            f"'{table}' AS table_name",
            f"count(*) + {stage.counts[table].deleted}L AS rows_before",
            f"{stage.counts[table].deleted}L AS rows_deleted",
            "count(*) AS rows_after",
            f"{total(amount_column)} AS amount_after",
        )
        for table, amount_column in (
            ("orders", "total_amount"),
            ("order_items", "line_amount"),
        )
    )


def _overwrite_bronze_table(
    lake: Lake, run: Run, process: str, table: str, df: DataFrame, like: DataFrame
) -> None:
    """Overwrite a bronze table with `df`, selecting the columns of `like` plus the merge action."""
    output_df = df.select(*like.columns, MERGE_ACTION)
    with Stage(lake, run, process, "bronze") as stage:
        stage.step(table, lambda: lake.bronze[table].replace(output_df))
