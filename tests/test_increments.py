"""Test state tracking, output and failure recovery of incremental loads."""

from datetime import datetime
from decimal import Decimal

import pyarrow.parquet
import pytest
from tests.support import (
    WEEK_1,
    WEEK_2,
    WEEK_3,
    make_order_item,
    make_order,
    values,
    write_feed,
)
from tillhouse import Feed, Run
from tillhouse.gold.model import CUSTOMER
from tillhouse.plans import edits, gold
from tillhouse.plans.bronze import load_bronze, sync_bronze
from tillhouse.plans.incremental import load_increment, replay_extracts
from tillhouse.plans.silver import SILVER_TABLES, build_silver, update_silver
from tillhouse.queries.trial import INCREMENT_TIME, SNAPSHOT_TIME
from tillhouse.silver.cleaning import STAMP_COLUMNS
from tillhouse.silver.view import Silver
from tillhouse.sources.tables import Table

FIRST_RUN = Run("first", SNAPSHOT_TIME)
SECOND_RUN = Run("later", INCREMENT_TIME)
THIRD_RUN = Run("latest", datetime(2026, 4, 1))


def interrupt(*_):
    raise InterruptedError


def collect_tables(layer, tables):
    return {table: values(layer.read(table).drop(*STAMP_COLUMNS)) for table in tables}


def make_product(price, **overrides):
    return {"product_id": 1, "price": Decimal(price), "is_active": True, **overrides}


def make_country_changes(*extract_times):
    return [
        {"customer_id": 1, "country": str(time), "extracted_at": time}
        for time in extract_times
    ]


def get_version_start_times(lake):
    return values(
        lake.gold.read(CUSTOMER.table).filter("customer_key > 0"), "effective_from"
    )


def test_redelivered_and_late_arriving_stale_rows_do_not_overwrite_edits(
    spark, lake, tmp_path
):
    tables = ["products", "orders", "order_items"]
    cancelled_order = make_order(1, order_status="cancelled", extracted_at=WEEK_2)

    def merge_changes(name, **changes):
        sync_bronze(
            Feed(spark, write_feed(tmp_path / name, **changes)),
            lake,
            SECOND_RUN,
            tables,
        )
        return (
            values(lake.bronze.read("products"), "price"),
            lake.bronze.read("orders").count(),
        )

    snapshot_dir = write_feed(
        tmp_path / "snapshot",
        src_products=[make_product(10)],
        src_orders=[make_order(1)],
    )
    load_bronze(Feed(spark, snapshot_dir), lake, FIRST_RUN, tables=tables)
    week_2_changes = {
        "chg_products": [make_product(20, extracted_at=WEEK_2)],
        "chg_orders": [cancelled_order],
    }
    assert merge_changes("first", **week_2_changes) == ([20], 1)
    edits.reprice_active_products(lake, SECOND_RUN, Decimal("1.10"))
    edits.purge_cancelled_orders(lake, SECOND_RUN)
    assert merge_changes("again", **week_2_changes) == ([22], 0)
    assert merge_changes(
        "late", chg_products=[make_product(15, extracted_at=WEEK_1)]
    ) == ([22], 0)
    assert merge_changes("newer", chg_orders=[make_order(1, extracted_at=WEEK_3)]) == (
        [22],
        1,
    )

    load_bronze(Feed(spark, snapshot_dir), lake, THIRD_RUN, tables=tables)
    assert merge_changes("after a new snapshot", **week_2_changes) == ([20], 1)


def test_promotion_only_changes_reprice_lines_after_interrupted_update(
    spark, odd_dir, lake, monkeypatch
):
    feed = Feed(spark, odd_dir)
    original_patch = Table.patch
    load_bronze(feed, lake, FIRST_RUN)
    build_silver(lake, FIRST_RUN)
    sync_bronze(feed, lake, SECOND_RUN, ["promotions"])

    def fail_on_enriched_table(table, *args):
        return (interrupt if "enriched" in table.location else original_patch)(
            table, *args
        )

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Table, "patch", fail_on_enriched_table)
        update_silver(lake, SECOND_RUN)
    update_silver(lake, SECOND_RUN)
    incremental_result = collect_tables(lake.silver, SILVER_TABLES)
    build_silver(lake, THIRD_RUN)
    assert incremental_result == collect_tables(lake.silver, SILVER_TABLES)


def test_extract_at_snapshot_time_is_counted_separately_from_initial_load(
    spark, lake, tmp_path
):
    source_dir = write_feed(
        tmp_path,
        src_customers=[{"customer_id": n} for n in (2, 3, 4)],
        src_orders=[make_order(1)],
        src_order_items=[make_order_item(1), make_order_item(2)],
        chg_customers=make_country_changes(SNAPSHOT_TIME),
    )
    feed = Feed(spark, source_dir)
    gold.load_gold(Silver.from_raw(feed.snapshot), lake, FIRST_RUN, clustered=False)
    assert values(replay_extracts(feed, lake, "x")) == [
        (SNAPSHOT_TIME, 1, 0, 0, 0, 2, "x")
    ]
