"""Test shuffle volume of the initial gold load and of key repair for late-arriving dimensions."""

from tests.support import settings, values
from tests.test_fact_plans import NO_BROADCASTS, RUN, make_skewed_silver
from tests.test_load_volume import build_fact_rows
from tests.test_shuffles import measure_shuffle_bytes, get_shuffle_columns
from tillhouse.gold import fact
from tillhouse.gold.model import CUSTOMER, FACT_TABLE, PRODUCT
from tillhouse.operators import joins, sieve
from tillhouse.operators.frames import derive_columns
from tillhouse.plans.gold import load_dimensions, load_gold, merge_dimensions
from tillhouse.silver.cleaning import clean
from tillhouse.silver.view import Silver
from tillhouse.sources.schemas import SOURCE_SCHEMAS
from tillhouse.sources.scratch import materialize, materialize_counted


def generate_cleaned_table(spark, table, num_rows, **columns):
    return clean(
        table,
        derive_columns(spark.range(num_rows), **columns).to(SOURCE_SCHEMAS[table]),
    )


def override_tables(silver, **tables):
    return Silver(
        lambda table: tables[table] if table in tables else silver.clean(table)
    )


def make_silver_with_promotions(spark, num_lines):
    """Build silver data with two promotions per product and some null or unknown product IDs."""
    promotions_df = generate_cleaned_table(
        spark,
        "promotions",
        1_000,
        promotion_id="id - 1",
        product_id="id % 500",
        start_date="date_add(DATE '2024-01-01', int(id % 730))",
        end_date="date_add(DATE '2024-01-21', int(id % 730))",
        discount_pct="10",
        channel="'all'",
    )
    silver = make_skewed_silver(
        spark, num_lines, product_id="nullif(pmod(hash(id), 510), 7)"
    )
    return override_tables(silver, promotions=promotions_df)


def test_lines_without_promotions_skip_shuffle_by_product(spark, lake, monkeypatch):
    silver = make_silver_with_promotions(spark, 20_000)
    load_dimensions(silver, lake, RUN)

    def collect_fact_rows():
        return values(build_fact_rows(silver, lake), "promotion_key", "*")

    expected, baseline_bytes = measure_shuffle_bytes(spark, collect_fact_rows)
    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 500)
    rows, shuffle_bytes = measure_shuffle_bytes(spark, collect_fact_rows)
    assert rows == expected
    assert 500 < sum(row[0] != -1 for row in rows) < 2_000
    assert shuffle_bytes < baseline_bytes * 0.8


def test_promotion_key_lookup_does_not_shuffle(spark, lake):
    silver = make_silver_with_promotions(spark, 100)
    load_dimensions(silver, lake, RUN)
    with settings(spark, NO_BROADCASTS):
        assert (
            get_shuffle_columns(build_fact_rows(silver, lake), "resolved_promotion_id")
            == []
        )


def test_duplicate_natural_keys_resolve_identically_in_large_dimensions(
    spark, lake, monkeypatch
):
    base = make_silver_with_promotions(spark, 1_000)
    duplicated = {
        name: base.clean(name).union(base.clean(name))
        for name in ("products", "promotions")
    }
    silver = override_tables(base, **duplicated)
    load_dimensions(silver, lake, RUN)
    expected = values(build_fact_rows(silver, lake))
    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 500)
    assert values(build_fact_rows(silver, lake)) == expected


def test_scd2_merge_avoids_full_shuffle_of_large_dimension(spark, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 500)
    customers_df = generate_cleaned_table(
        spark, "customers", 20_000, customer_id="id", customer_code="string(id)"
    )
    dimension_df = materialize(CUSTOMER.load(customers_df, RUN.load_time))
    changes = materialize_counted(
        generate_cleaned_table(spark, "customers", 210, customer_id="id * 100")
    )

    def merge():
        merged_df = CUSTOMER.merge(dimension_df, changes, RUN.load_time)
        return values(merged_df, "customer_id", "is_current", "record_hash")

    rows, shuffle_bytes = measure_shuffle_bytes(spark, merge)
    assert [key for key, is_current, _ in rows if not is_current] == list(
        range(0, 20_000, 100)
    )
    assert [key for key, is_current, _ in rows if is_current] == list(
        range(0, 21_000, 100)
    )
    assert shuffle_bytes < 20_000 * 10


def test_repair_unknown_keys_does_not_shuffle_fact_rows(spark, lake, monkeypatch):
    silver = make_skewed_silver(spark, 1_000)
    partial_tables = {
        d.source: silver.clean(d.source).filter(f"{d.natural_key} % 5 != 1")
        for d in (CUSTOMER, PRODUCT)
    }
    load_gold(override_tables(silver, **partial_tables), lake, RUN, clustered=False)
    merge_dimensions(silver, lake, RUN, [CUSTOMER, PRODUCT])
    fact_df = lake.gold.read(FACT_TABLE)
    with settings(spark, NO_BROADCASTS):
        repaired_df = fact.repair_unknown_keys(fact_df, lake.gold.read)
        assert get_shuffle_columns(repaired_df, "sales_key") == []
    unmatched_df = fact_df.filter(
        "source_customer_id % 5 = 1 OR source_product_id % 5 = 1"
    )
    assert values(repaired_df, "sales_key") == values(unmatched_df, "sales_key") != []

    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 0)
    monkeypatch.setattr(sieve, "MANY_KEYS", 0)
    assert values(fact.repair_unknown_keys(fact_df, lake.gold.read)) == values(
        repaired_df
    )
