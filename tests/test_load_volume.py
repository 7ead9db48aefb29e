"""Test that loads limit shuffle volume, scratch space and storage size."""

from itertools import product
from pathlib import Path

import pyarrow.parquet

from tests.support import make_cleaned_df, make_order_item, settings, values
from tests.test_fact_plans import NO_BROADCASTS, RUN, make_skewed_silver
from tests.test_shuffles import measure_shuffle_bytes, get_shuffle_columns
from tillhouse.gold import fact
from tillhouse.gold.model import CUSTOMER, FACT_TABLE
from tillhouse.operators import joins, ranks
from tillhouse.operators.frames import derive_columns
from tillhouse.operators.sieve import bloom_anti_join, drop_duplicate_rows
from tillhouse.operators.texts import pack_string_columns, unpack_string_columns
from tillhouse.plans.gold import (
    load_dimensions,
    load_gold,
    load_gold_from_stored_silver,
)
from tillhouse.queries.trial import Trial, snapshot
from tillhouse.session import create_local_df
from tillhouse.silver.backlog import Backlog
from tillhouse.silver.cleaning import clean
from tillhouse.silver.view import SALES_ENRICHED, Silver
from tillhouse.sources.feed import Feed
from tillhouse.sources.schemas import SOURCE_SCHEMAS, STRING, schema
from tillhouse.sources.scratch import materialize, materialize_counted, working_space


def get_input_files(df):
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def build_fact_rows(silver, lake, clustered=False):
    numbering = fact.line_numbering(silver)
    return fact.first_load(silver, numbering, lake.gold.read, RUN.load_time, clustered)


def test_assigns_sales_keys_without_shuffling_lines(spark):
    silver = make_skewed_silver(spark, 60_000, unit_price="pmod(hash(id), 100000)")
    numbered_df = fact.line_numbering(silver)(silver.clean("order_items"))
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: values(numbered_df, "sales_key", "order_item_id", "unit_price")
    )
    assert [row[:2] for row in rows] == list(enumerate(range(60_000), 1))
    assert shuffle_bytes < 60_000


def test_drops_orphaned_order_items_without_shuffle(spark):
    silver = make_skewed_silver(
        spark, 100, order_id="IF(id % 10 = 0, -id - 1, id DIV 2)"
    )
    with settings(spark, NO_BROADCASTS):
        numbered_df = fact.line_numbering(silver)(silver.clean("order_items"))
        assert get_shuffle_columns(numbered_df, "order_id") == []
    assert values(numbered_df, "order_item_id") == [
        item_id for item_id in range(100) if item_id % 10
    ]


def test_assigns_surrogate_keys_without_shuffling_large_dimension(spark):
    raw_df = (
        spark.range(60_000)
        .selectExpr("id * 3 AS customer_id")
        .to(SOURCE_SCHEMAS["customers"])
    )

    def load_customers():
        dimension_df = CUSTOMER.load(clean("customers", raw_df), RUN.load_time)
        return values(dimension_df, "customer_key", "customer_id", "record_hash")

    rows, shuffle_bytes = measure_shuffle_bytes(spark, load_customers)
    assert [row[:2] for row in rows] == [(-1, -1), *enumerate(range(0, 180_000, 3), 1)]
    assert shuffle_bytes < 60_000 * 10


def test_index_lookup_matches_join_without_shuffling_surrogate_keys(
    spark, lake, odd_dir, monkeypatch
):
    silver = snapshot(spark, odd_dir)
    load_dimensions(silver, lake, RUN)
    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 0)
    with settings(spark, NO_BROADCASTS):
        indexed_df = build_fact_rows(silver, lake)
        assert get_shuffle_columns(indexed_df, "customer_key") == []
    monkeypatch.setattr(ranks, "MAX_WORDS", 0)
    assert values(indexed_df) == values(build_fact_rows(silver, lake))


def test_materialized_lines_are_not_rejoined_or_repriced(spark, lake):
    silver = make_skewed_silver(spark, 100)
    load_dimensions(silver, lake, RUN)
    lines_df = materialize(silver.enriched_lines())
    with settings(spark, NO_BROADCASTS):
        fact_df = build_fact_rows(Silver(silver.clean, lambda: lines_df), lake)
        assert get_shuffle_columns(fact_df, "product_id") == []
    assert values(fact_df) == values(build_fact_rows(silver, lake))


def test_gold_load_ignores_lines_from_incomplete_silver_job(spark, odd_dir):
    lake = Trial(spark, odd_dir).with_silver().lake
    lines_df = lake.silver.read(SALES_ENRICHED)
    lake.silver[SALES_ENRICHED].replace(lines_df.limit(1))
    load_gold_from_stored_silver(lake, RUN, clustered=False)
    assert values(lake.gold.read(FACT_TABLE), "order_item_id") == values(
        lines_df, "order_item_id"
    )


def test_packed_string_columns_round_trip(spark):
    # Synthetic test strings, including control characters.
    strings = [None, "", " é😀", "\x1f", "\x1b", "\x1b0", "\x1b1", "a\x1b\x1f1\x00"]
    rows = (dict(zip("abc", triple)) for triple in product(strings, repeat=3))
    df = create_local_df(spark, rows, schema(a=STRING, b=STRING, c=STRING))
    packed_df = pack_string_columns(df, df.columns).repartition(2)
    assert values(unpack_string_columns(packed_df, df.columns)) == values(df)


def test_order_string_columns_are_packed_for_line_shuffle(spark):
    with settings(spark, NO_BROADCASTS):
        shuffle_columns = get_shuffle_columns(
            make_skewed_silver(spark, 100).enriched_lines(), "order_item_id"
        )
    assert not set.union(*shuffle_columns) & {
        "channel",
        "order_status",
        "customer_name",
        "customer_code",
    }


def test_label_columns_are_packed_for_clustering_shuffle(spark, lake):
    silver = make_skewed_silver(spark, 100)
    load_dimensions(silver, lake, RUN)
    with settings(spark, NO_BROADCASTS):
        fact_df = build_fact_rows(silver, lake, clustered=True)
        [shuffle_columns] = get_shuffle_columns(fact_df, "z_value")
    assert not shuffle_columns & {"channel", "payment_method", "order_status"}
    assert values(fact_df) == values(build_fact_rows(silver, lake))


def test_deduplicates_without_shuffling_unique_rows(spark):
    ids_df = spark.range(20_100).selectExpr("nullif(id % 20000, 7) AS id")
    materialized_df = materialize(derive_columns(ids_df, text="sha2(string(id), 256)"))
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: values(drop_duplicate_rows(materialized_df, "id"))
    )
    assert rows == values(materialized_df.distinct())
    assert shuffle_bytes < 20_000 * 20


def test_bloom_anti_join_with_many_keys_avoids_shuffling_most_unmatched_rows(spark):
    df = spark.range(20_000).selectExpr(
        "nullif(id, 7) AS id", "sha2(string(id), 256) AS text"
    )
    excluded_keys = materialize_counted(spark.range(0, 2_000_000, 100))
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: values(bloom_anti_join(df, excluded_keys, "id"))
    )
    assert rows == values(df.filter("NOT id % 100 <=> 0"))
    assert shuffle_bytes < 20_000 * 30


def test_cleaned_order_items_have_record_hash_but_no_fingerprint(spark):
    columns = make_cleaned_df(spark, "order_items", [make_order_item(1)]).columns
    assert "record_hash" in columns and "fingerprint" not in columns


def test_merge_does_not_rematerialize_stored_lines(spark, lake, monkeypatch):
    load_gold(make_skewed_silver(spark, 100), lake, RUN, clustered=False)
    lines_df = materialize(
        make_skewed_silver(spark, 100, quantity="IF(id = 7, 2, NULL)").lines()
    )
    materializations = []

    def record_materialization(df):
        materializations.append(materialize_counted(df))
        return materializations[-1]

    monkeypatch.setattr(fact, "materialize_counted", record_materialization)
    pending = fact.find_pending_changes(
        lake.gold[FACT_TABLE].read_unreconciled(), lines_df, are_stored=True
    )
    assert values(pending.lines.rows, "order_item_id") == [7]
    assert {result.size for result in materializations} == {1}


def test_partial_merge_does_not_shuffle_unmatched_fact_rows(spark, lake):
    load_gold(make_skewed_silver(spark, 20_000), lake, RUN, clustered=False)
    fact_df = lake.gold[FACT_TABLE].read_unreconciled()
    lines_df = materialize(
        make_skewed_silver(spark, 20_000).lines().filter("order_item_id % 2 = 0")
    )
    pending, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: fact.find_pending_changes(fact_df, lines_df)
    )
    matched_df = fact_df.filter("order_item_id % 2 = 0")
    _, baseline_bytes = measure_shuffle_bytes(
        spark, lambda: fact.find_pending_changes(matched_df, lines_df)
    )
    assert pending.lines.size == 0
    assert shuffle_bytes < baseline_bytes * 1.1


def test_sequential_ids_are_encoded_compactly(spark, lake):
    table = lake.bronze["things"]
    table.replace(spark.range(200_000, numPartitions=1))
    assert sum(file.stat().st_size for file in get_input_files(table.read())) < 20_000


def test_load_scratch_files_use_table_compression(spark):
    hashes_df = spark.range(20_000).selectExpr("sha2(string(id), 256) AS text")
    with working_space(spark):
        assert (
            sum(file.stat().st_size for file in get_input_files(materialize(hashes_df)))
            < 20_000 * 40
        )


def test_backlog_does_not_store_derived_columns(spark, odd_dir):
    feed = Feed(spark, odd_dir)
    lines_df = Backlog(feed).changes(feed.extract_times()[0]).lines()
    derived_columns = {"order_date_key", "gross_amount", "calculated_net_amount"}
    assert derived_columns <= set(lines_df.columns)
    assert not derived_columns & set(
        pyarrow.parquet.read_schema(get_input_files(lines_df)[0]).names
    )
