"""Test which sales lines an incremental silver refresh rewrites. All test data is synthetic."""

import pytest

from tests.support import values
from tillhouse import Run
from tillhouse.operators import sieve
from tillhouse.operators.frames import derive_columns
from tillhouse.plans.silver import build_silver, update_silver
from tillhouse.silver.view import SALES_ENRICHED
from tillhouse.sources.schemas import SOURCE_SCHEMAS, primary_key

RUN = Run()
FOREIGN_KEY_EXPRS = {"orders": {"customer_id": "id"}, "order_items": {"order_id": "id"}}


def make_source_df(spark, table, **columns):
    key_exprs = {primary_key(table): "id"} | FOREIGN_KEY_EXPRS.get(table, {})
    return derive_columns(spark.range(4, numPartitions=1), **key_exprs | columns).to(
        SOURCE_SCHEMAS[table]
    )


def upsert_bronze(lake, table, **columns):
    lake.bronze[table].patch(
        make_source_df(lake.spark, table, **columns), primary_key(table)
    )


@pytest.fixture
def built(spark, lake):
    for table in SOURCE_SCHEMAS:
        lake.bronze[table].replace(make_source_df(spark, table))
    build_silver(lake, RUN)
    return lake


def test_refresh_rewrites_only_lines_with_changed_values(built, monkeypatch):
    monkeypatch.setattr(sieve, "MANY_KEYS", 0)
    upsert_bronze(
        built,
        "customers",
        email="'ana@mail.example'",
        country="IF(id = 1, 'Peru', NULL)",
    )
    upsert_bronze(built, "orders", total_amount="5")
    upsert_bronze(built, "order_items", quantity="IF(id = 2, 3, NULL)")
    update_silver(built, RUN)
    rewritten_df = built.silver[SALES_ENRICHED].read_since(1)
    expected = [(1, "Peru", None), (2, None, 3)]
    assert (
        values(rewritten_df, "order_item_id", "customer_country", "quantity")
        == expected
    )
    assert (
        values(built.silver.read("customers_clean"), "email")
        == ["ana@mail.example"] * 4
    )


def test_change_reverted_after_failed_refresh_leaves_no_stale_values(
    built, monkeypatch
):
    def fail_write(*_):
        raise OSError("disk full")

    upsert_bronze(built, "customers", country="'Peru'")
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(built.silver["customers_clean"], "patch", fail_write)
        update_silver(built, RUN)
    assert values(built.silver.read(SALES_ENRICHED), "customer_country") == ["Peru"] * 4

    upsert_bronze(built, "customers")
    update_silver(built, RUN)
    assert values(built.silver.read(SALES_ENRICHED), "customer_country") == [None] * 4
