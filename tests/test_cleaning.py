from datetime import datetime
from decimal import Decimal
from hashlib import sha256

from tests.support import make_cleaned_df, make_order_item, make_order, values
from tillhouse.silver.cleaning import clean


def test_trim_and_title_case_treat_only_ascii_spaces_as_whitespace(spark):
    # Synthetic names.
    expected_names = {
        "  ana  O'NEIL-ávila ": "Ana  O'neil-ávila",
        "ÉMILE\t": "Émile\t",
        "\xa0bo": "\xa0bo",
    }
    rows = [
        {"customer_id": n, "customer_name": name}
        for n, name in enumerate(expected_names)
    ]
    actual = values(
        make_cleaned_df(spark, "customers", rows), "customer_id", "customer_name"
    )
    assert actual == list(enumerate(expected_names.values()))


def test_record_hash_covers_raw_values_and_skips_nulls(spark):
    timestamp = datetime(2025, 1, 2, 3, 4, 5, 250_000)
    row = make_order(
        7, order_date=timestamp, channel=" Web", total_amount=Decimal("0.5")
    )
    hash_input = "7||2025-01-02 03:04:05.25||1|| Web||0.50"
    assert values(make_cleaned_df(spark, "orders", [row]), "record_hash") == [
        sha256(hash_input.encode()).hexdigest()
    ]


def test_fingerprint_distinguishes_rows_with_same_record_hash(spark):
    rows = [
        {"product_id": 1, "category": "a", "brand": "b"},
        {"product_id": 2, "category": "a", "subcategory": "b"},
        {"product_id": 3, "category": "a||b"},
    ]
    products_df = make_cleaned_df(spark, "products", rows)
    assert len(set(values(products_df, "record_hash"))) == 1
    assert len(set(values(products_df, "fingerprint"))) == 3


def test_status_flags_require_exact_spelling_and_are_never_null(spark):
    statuses = [" CANCELLED ", "canceled", "Returned", None]
    orders_df = make_cleaned_df(
        spark, "orders", [make_order(n, order_status=s) for n, s in enumerate(statuses)]
    )
    assert values(orders_df, "order_id", "is_cancelled", "is_returned") == [
        (0, True, False),
        (1, False, False),
        (2, False, True),
        (3, False, False),
    ]


def test_gross_amount_preserves_signs_nulls_and_duplicates(spark):
    rows = [
        make_order_item(1, quantity=-2),
        make_order_item(1, quantity=-2),
        make_order_item(2, quantity=None),
    ]
    assert values(make_cleaned_df(spark, "order_items", rows), "gross_amount") == [
        None,
        -200,
        -200,
    ]


def test_casts_string_columns_to_schema_types(spark):
    raw_df = spark.range(1).selectExpr(
        "'5' AS store_id",
        *(
            f"'x' AS {name}"
            for name in ("store_code", "store_name", "region", "country")
        ),
        "'2020-02-29' AS open_date",
        "'dropped' AS extra",
    )
    stores_df = clean("stores", raw_df)
    assert values(stores_df, "store_id", "day(open_date)") == [(5, 29)]
    assert "extra" not in stores_df.columns
