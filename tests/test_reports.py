"""Test every sales report against hand-calculated results for four order lines.

order  day     customer  channel  status     line                      gross  net
1      30 Jun  1         online   completed  2 cars, 10% off             200  180
                                             1 bag of nuts                20   20
2      2 Jul   1         store    cancelled  1 car                       100  100
3      2 Jul   2         online   returned   5 bags of nuts              100  100
"""

from datetime import date, datetime
from decimal import Decimal
from itertools import combinations

import pytest

from tests.support import (
    WEEK_1,
    make_order_item,
    make_order,
    make_promotion,
    make_silver,
    values,
    write_feed,
)
from tillhouse.queries import reports
from tillhouse.queries.trial import snapshot
from tillhouse.reports import baskets

JUNE, JULY = date(2025, 6, 1), date(2025, 7, 1)
JUNE_30 = date(2025, 6, 30)
JULY_2 = date(2025, 7, 2)

EXPECTED_ROWS = {
    reports.monthly_channel_kpi: [
        (2025, 6, "online", 1, 2, 220, 20, 200, 0, 0),
        (2025, 7, "online", 1, 1, 100, 0, 100, 0, 1),
        (2025, 7, "store", 1, 1, 100, 0, 100, 1, 0),
    ],
    reports.net_sales_by_day: [
        (JUNE_30, False, 1, 200, 200),
        (JULY, False, 0, 0, 0),
        (JULY_2, False, 2, 200, 200),
    ],
    reports.net_sales_by_region: [
        (2025, 2, "Unknown", "Unknown", 1, 2, 200),
        (2025, 3, "Spain", "North", 1, 1, 100),
        (2025, 3, "Unknown", "Unknown", 1, 1, 100),
    ],
    reports.channel_revenue_share: [
        (2025, "online", 300, 0.75),
        (2025, "store", 100, 0.25),
    ],
    reports.cancelled_returned_orders: [
        (2025, 6, "card", 1, 0, 0, 0, 0, 0),
        (2025, 7, "card", 1, 0, 1, 0, 100, 1),
        (2025, 7, "cash", 1, 1, 0, 100, 0, 1),
    ],
    reports.customer_sales_summary: [
        (1, 2, 3, 300, 150, JUNE_30, JULY_2),
        (2, 1, 1, 100, 100, JULY_2, JULY_2),
    ],
    reports.promotion_impact: [
        (-1, 3, 3, 7, 220, 0, 220, 0),
        (1, 1, 1, 2, 200, 20, 180, 0.1),
    ],
    reports.source_discount_reconciliation: [
        (2025, 6, "online", 2, 20, 25, 200, 195, 1),
        (2025, 7, "online", 1, 0, None, 100, None, 0),
        (2025, 7, "store", 1, 0, None, 100, None, 0),
    ],
    reports.net_sales_by_product_rollup: [
        ("category", "Food", None, None, 2, 6, 120),
        ("category", "Toys", None, None, 2, 3, 280),
        ("product", "Food", "Snacks", 2, 2, 6, 120),
        ("product", "Toys", "Cars", 1, 2, 3, 280),
        ("subcategory", "Food", "Snacks", None, 2, 6, 120),
        ("subcategory", "Toys", "Cars", None, 2, 3, 280),
        ("total", None, None, None, 4, 9, 400),
    ],
    reports.top_products: [(1, 1, "Car", 2, 3, 280), (2, 2, "Nuts", 2, 6, 120)],
    reports.top_categories: [
        (2025, 6, 1, "Toys", 180),
        (2025, 6, 2, "Food", 20),
        (2025, 7, 1, "Food", 100),
        (2025, 7, 2, "Toys", 100),
    ],
    reports.sales_by_category_as_of: [
        ("Food", "Food", 2, 120),
        ("Toys", "Games", 2, 300),
    ],
    reports.customer_cohort_retention: [
        (JUNE, 0, 1, 1, 1, 200, 200),
        (JUNE, 1, 1, 1, 1, 100, 300),
        (JULY, 0, 1, 1, 1, 100, 100),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    june = datetime(2025, 6, 30)
    july = datetime(2025, 7, 2)
    in_store_fields = {"channel": "store", "store_id": 1, "payment_method": "cash"}
    nuts_fields = {"product_id": 2, "unit_price": Decimal(20)}
    return write_feed(
        tmp_path_factory.mktemp("by_hand"),
        src_customers=[{"customer_id": 1}, {"customer_id": 2}],
        src_stores=[{"store_id": 1, "region": "north", "country": "spain"}],
        src_products=[
            {
                "product_id": 1,
                "product_name": "car",
                "category": "toys",
                "subcategory": "cars",
            },
            {
                "product_id": 2,
                "product_name": "nuts",
                "category": "food",
                "subcategory": "snacks",
            },
        ],
        chg_products=[{"product_id": 1, "category": "games", "extracted_at": WEEK_1}],
        src_promotions=[make_promotion(1, 10)],
        src_orders=[
            make_order(1, order_date=june, payment_method="card"),
            make_order(2, order_date=july, order_status="cancelled", **in_store_fields),
            make_order(
                3, order_date=july, order_status="returned", payment_method="card"
            )
            | {"customer_id": 2},
        ],
        src_order_items=[
            make_order_item(
                1, 1, quantity=2, discount=Decimal(20), line_amount=Decimal(180)
            ),
            make_order_item(
                2, 1, discount=Decimal(5), line_amount=Decimal(15), **nuts_fields
            ),
            make_order_item(3, 2),
            make_order_item(4, 3, quantity=5, **nuts_fields),
        ],
    )


@pytest.mark.parametrize("report", EXPECTED_ROWS, ids=lambda report: report.__name__)
def test_report_matches_expected_rows(spark, folder, report):
    assert values(report(spark, folder)) == EXPECTED_ROWS[report]


def test_cube_counts_multi_category_order_once(spark, folder):
    totals_df = reports.sales_measures_cube(spark, folder).filter(
        "all_years AND all_channels"
    )
    actual = values(totals_df, "category", "orders", "order_lines", "net_sales")
    assert actual == [(None, 3, 4, 400), ("Food", 2, 2, 120), ("Toys", 2, 2, 280)]


def test_product_affinity_matches_expected_metrics(spark, folder):
    pairs_df = baskets.product_affinity(snapshot(spark, folder), min_orders=1)
    assert values(pairs_df) == [(1, 2, 1, 2, 2, 1 / 3, 0.5, 0.5, 0.75)]


def test_sliced_basket_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(baskets, "SLICE_PRODUCTS", 7)
    items = [make_order_item(n, product_id=n % 40) for n in range(50)]
    pairs_df = baskets.product_affinity(
        make_silver(spark, orders=[make_order(1)], order_items=items), 1
    )
    actual = values(pairs_df, "product_a", "product_b", "pair_orders")
    assert actual == [(*pair, 1) for pair in combinations(range(40), 2)]
