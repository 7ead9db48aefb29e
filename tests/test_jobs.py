"""Test the tables written by batch jobs, including failure handling and idempotency."""

from datetime import datetime, timezone
from decimal import Decimal
from shutil import copytree
from urllib.parse import urlparse

import pytest
from pyspark.errors import ArithmeticException

from tests.odd_rows import make_edge_case_tables
from tests.support import (
    WEEK_1,
    WEEK_2,
    WEEK_3,
    make_order_item,
    make_order,
    values,
    write_feed,
)
from tillhouse import Feed, Lake, Run
from tillhouse.gold.model import (
    DIMENSIONS,
    FACT_SCHEMA,
    FACT_TABLE,
    GOLD_TABLES,
)
from tillhouse.plans import edits, gold
from tillhouse.plans.audit import RUN_LOG, Stage, read_run_log
from tillhouse.plans.bronze import load_bronze, sync_bronze
from tillhouse.plans.incremental import load_increment, replay_extracts
from tillhouse.plans.silver import SILVER_TABLES, build_silver
from tillhouse.queries.trial import INCREMENT_TIME, SNAPSHOT_TIME
from tillhouse.silver.view import Silver
from tillhouse.sources.tables import RowCounts, Table

FIRST_RUN = Run("it's the first", SNAPSHOT_TIME)
SECOND_RUN = Run("later", INCREMENT_TIME)
THIRD_RUN = Run("latest", datetime(2026, 4, 1))


class SimulatedFailure(Exception):
    pass


def simulate_failure(*_):
    raise SimulatedFailure


@pytest.fixture(scope="module")
def feed(spark, odd_dir):
    return Feed(spark, odd_dir)


@pytest.fixture(scope="module")
def first_gold(feed):
    lake = Lake.temporary(feed.spark)
    gold.load_gold(Silver.from_raw(feed.snapshot), lake, FIRST_RUN, clustered=False)
    return urlparse(lake.gold.location).path


@pytest.fixture
def loaded(first_gold, lake):
    """Return an isolated lake with a copy of the gold layer from the initial load."""
    copytree(first_gold, lake.gold.location)
    return lake


def collect_tables(layer, tables=GOLD_TABLES):
    return {table: values(layer.read(table)) for table in tables}


def get_failed_steps(lake, run):
    return values(read_run_log(lake, run).filter("status = 'FAILED'"), "target_table")


def test_logs_failure_between_steps(lake):
    with pytest.raises(SimulatedFailure), Stage(
        lake, FIRST_RUN, "some job", "gold"
    ) as stage:
        stage.step("some table", RowCounts)
        simulate_failure()
    assert get_failed_steps(lake, FIRST_RUN) == [None]


def test_rejects_timezone_aware_load_time():
    with pytest.raises(ValueError):
        Run(load_time=datetime.now(timezone.utc))


class TestBronzeAndSilver:
    def test_reload_overwrites_rows_and_appends_log_entries(self, feed, lake):
        row_count = feed.snapshot("stores").count()
        load_bronze(feed, lake, FIRST_RUN, tables=["stores"])
        load_bronze(feed, lake, SECOND_RUN, "redelivery", ["stores"])
        lineage_columns = (
            "bronze_run_id",
            "bronze_source_batch",
            "bronze_ingestion_timestamp",
        )
        expected_lineage = (SECOND_RUN.run_id, "redelivery", INCREMENT_TIME)
        assert (
            values(lake.bronze.read("stores"), *lineage_columns)
            == [expected_lineage] * row_count
        )
        entries = values(lake.audit.read(RUN_LOG), "status", "rows_inserted")
        assert entries == [("SUCCESS", row_count)] * 2

    def test_bronze_merge_is_idempotent(self, feed, lake):
        tables = ["orders", "order_items"]
        load_bronze(feed, lake, FIRST_RUN, tables=tables)
        sync_bronze(feed, lake, SECOND_RUN, tables)
        first_result = collect_tables(lake.bronze, tables)
        versions = lake.bronze.versions(tables)
        assert sync_bronze(feed, lake, THIRD_RUN, tables) == dict.fromkeys(
            tables, RowCounts()
        )
        assert (collect_tables(lake.bronze, tables), lake.bronze.versions(tables)) == (
            first_result,
            versions,
        )

    def test_silver_build_adds_audit_columns_and_reports_row_counts(self, feed, lake):
        load_bronze(feed, lake, FIRST_RUN)
        counts = build_silver(lake, SECOND_RUN)
        for table in SILVER_TABLES:
            audit_values = values(
                lake.silver.read(table), "silver_run_id", "silver_processed_at"
            )
            assert (
                audit_values
                == [(SECOND_RUN.run_id, INCREMENT_TIME)] * counts[table].inserted
                != []
            )


class TestGold:

    def test_reload_is_idempotent_and_matches_declared_schemas(self, feed, loaded):
        before = collect_tables(loaded.gold)
        gold.load_gold(Silver.from_raw(feed.snapshot), loaded, FIRST_RUN)
        assert collect_tables(loaded.gold) == before
        schemas = {d.table: d.schema for d in DIMENSIONS} | {FACT_TABLE: FACT_SCHEMA}
        for table, schema in schemas.items():
            assert (
                loaded.gold.read(table).schema.simpleString() == schema.simpleString()
            )

    def test_amount_overflow_fails_fact_load(self, spark, lake, tmp_path):
        overflow_item = make_order_item(
            1, quantity=1000, unit_price=Decimal("9999999999.99")
        )
        feed = Feed(
            spark,
            write_feed(
                tmp_path, src_orders=[make_order(1)], src_order_items=[overflow_item]
            ),
        )
        with pytest.raises(ArithmeticException):
            gold.load_gold(Silver.from_raw(feed.snapshot), lake, FIRST_RUN)
        assert not lake.gold[FACT_TABLE].exists()
        assert get_failed_steps(lake, FIRST_RUN) == [FACT_TABLE]

    def test_merge_fills_null_amounts_only_on_upserted_rows(
        self, spark, lake, tmp_path
    ):
        item_changes = [
            make_order_item(2, quantity=3),
            make_order_item(3, quantity=None),
        ]
        source_dir = write_feed(
            tmp_path,
            src_orders=[make_order(1)],
            src_order_items=[make_order_item(1, quantity=None), make_order_item(2)],
            chg_order_items=[row | {"extracted_at": WEEK_1} for row in item_changes],
        )
        feed = Feed(spark, source_dir)
        gold.load_gold(Silver.from_raw(feed.snapshot), lake, FIRST_RUN, clustered=False)
        counts = gold.merge_gold(Silver.from_raw(feed.current), lake, SECOND_RUN)

        assert counts[FACT_TABLE] == RowCounts(inserted=1, updated=1)
        amount_columns = ("net_amount", "source_discount_amount", "source_line_amount")
        fact_df = lake.gold.read(FACT_TABLE)
        assert values(
            fact_df, "sales_key", *amount_columns, "created_at", "updated_at"
        ) == [
            (1, None, None, None, SNAPSHOT_TIME, SNAPSHOT_TIME),
            (2, 300, 0, 300, SNAPSHOT_TIME, INCREMENT_TIME),
            (3, 0, 0, 0, INCREMENT_TIME, INCREMENT_TIME),
        ]


class TestIncremental:

    def test_replay_matches_full_merge_of_each_extract(self, feed, loaded, tmp_path):
        spark = feed.spark
        expected_lake = Lake.under(spark, str(tmp_path / "other"))
        gold.load_gold(
            Silver.from_raw(feed.snapshot), expected_lake, FIRST_RUN, clustered=False
        )
        for extract_time in (WEEK_1, WEEK_2, WEEK_3):
            as_of_tables = {
                name: [
                    row
                    for row in rows
                    if row.get("extracted_at", extract_time) <= extract_time
                ]
                for name, rows in make_edge_case_tables().items()
            }
            as_of_feed = Feed(
                spark, write_feed(tmp_path / str(extract_time.day), **as_of_tables)
            )
            gold.merge_gold(
                Silver.from_raw(as_of_feed.current),
                expected_lake,
                Run(load_time=extract_time),
            )

        replay_extracts(feed, loaded, "backlog")
        assert collect_tables(loaded.gold) == collect_tables(expected_lake.gold)


class TestEdits:
    @pytest.fixture
    def bronze(self, feed, lake):
        load_bronze(feed, lake, FIRST_RUN)
        return lake.bronze

    def test_merge_with_source_updated_at_is_idempotent(self, feed, lake, bronze):
        edits.merge_with_source_updated_at(
            feed, lake, SECOND_RUN, "customers", SNAPSHOT_TIME
        )
        first_result = values(bronze.read("customers"))
        edits.merge_with_source_updated_at(
            feed, lake, THIRD_RUN, "customers", SNAPSHOT_TIME
        )
        assert values(bronze.read("customers")) == first_result

    def test_repricing_writes_reported_prices_and_preserves_other_columns(
        self, lake, bronze
    ):
        before_df = bronze.read("products")
        report_df = edits.reprice_active_products(lake, SECOND_RUN, Decimal("1.10"))
        after_df = bronze.read("products")
        assert values(after_df, "product_id", "price") == values(
            report_df, "product_id", "new_price"
        )
        assert values(after_df.drop("price", "source_updated_at")) == values(
            before_df.drop("price")
        )

    def test_recompute_order_totals_is_idempotent(self, lake, bronze):
        before_df = bronze.read("orders")
        items_df = bronze.read("order_items")
        assert any(
            values(
                edits.recompute_order_totals(items_df, lake, SECOND_RUN), "is_changed"
            )
        )
        assert not any(
            values(
                edits.recompute_order_totals(items_df, lake, THIRD_RUN), "is_changed"
            )
        )
        after_df = bronze.read("orders")
        assert values(after_df.drop("total_amount")) == values(
            before_df.drop("total_amount")
        )

    def test_purge_cancelled_orders_is_idempotent(self, lake, bronze):
        original_dtypes = bronze.read("order_items").dtypes
        assert all(
            values(edits.purge_cancelled_orders(lake, SECOND_RUN), "rows_deleted")
        )
        assert values(
            edits.purge_cancelled_orders(lake, THIRD_RUN), "rows_deleted"
        ) == [0, 0]
        assert bronze.read("order_items").dtypes == original_dtypes
