"""Test the shuffle volume of loads and reports on the large tables."""

import re

from tests.support import settings, values
from tests.test_fact_plans import NO_BROADCASTS, RUN, make_skewed_silver
from tillhouse import session
from tillhouse.gold import fact
from tillhouse.gold.model import FACT_TABLE
from tillhouse.operators import joins, sieve
from tillhouse.plans.gold import load_dimensions, load_gold
from tillhouse.queries.trial import open_feed, snapshot
from tillhouse.sources import tables
from tillhouse.sources.feed import Feed
from tillhouse.sources.schemas import SOURCE_SCHEMAS, change_schema, primary_key


def get_shuffle_columns(df, column):
    """Return the input columns of each shuffle in the physical plan that includes `column`."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    return [
        names
        for text in inputs
        if column in (names := set(re.findall(r"(\w+)#", text)))
    ]


def measure_shuffle_bytes(spark, action):
    """Run `action` with auto-broadcast disabled and return its result and shuffle write bytes."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    with settings(spark, NO_BROADCASTS):
        result = action()
    return result, get_total_shuffle_bytes() - bytes_before


def test_enriched_lines_are_shuffled_twice_and_without_derived_columns(spark):
    with settings(spark, NO_BROADCASTS):
        shuffles = get_shuffle_columns(
            make_skewed_silver(spark, 100).enriched_lines(), "order_item_id"
        )
    assert len(shuffles) == 2
    assert not set.union(*shuffles) & {
        "gross_amount",
        "order_date_key",
        "store_name",
        "promotion",
    }


def test_large_and_small_dimension_joins_return_same_rows(spark, lake, monkeypatch):
    def load_and_collect():
        load_gold(make_skewed_silver(spark, 100), lake, RUN)
        return values(lake.gold.read(FACT_TABLE)), values(
            make_skewed_silver(spark, 100).enriched_lines()
        )

    expected = load_and_collect()
    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 0)
    assert load_and_collect() == expected


def test_reading_large_patch_avoids_full_table_shuffle(spark, lake, monkeypatch):
    monkeypatch.setattr(tables, "LARGE_PATCH_BYTES", 0)
    table = lake.bronze["things"]
    table.replace(
        spark.range(50_000).selectExpr("nullif(id, 7) id", "sha2(string(id), 256) text")
    )
    table.patch(spark.range(0, 51_000, 100).selectExpr("id", "'new' AS text"), "id")
    rows, shuffle_bytes = measure_shuffle_bytes(spark, lambda: values(table.read()))
    assert [key for key, text in rows if text == "new"] == list(range(0, 51_000, 100))
    assert len(rows) == len(dict(rows)) == 50_010
    assert shuffle_bytes < 50_000 * 8


def test_initial_load_shuffles_joined_order_lines_once(spark, lake):
    silver = make_skewed_silver(spark, 60_000)
    load_dimensions(silver, lake, RUN)
    with settings(spark, NO_BROADCASTS):
        numbering = fact.line_numbering(silver)
        fact_df = fact.first_load(
            silver, numbering, lake.gold.read, RUN.load_time, clustered=False
        )
        [shuffled_columns] = [
            names
            for names in get_shuffle_columns(fact_df, "order_item_id")
            if "customer_id" in names
        ]
    assert not shuffled_columns & {
        "gross_amount",
        "order_date_key",
        "store_key",
        "channel_key",
    }


def test_merge_shuffles_only_hashes_of_unchanged_lines(spark, lake):
    load_gold(make_skewed_silver(spark, 20_000), lake, RUN, clustered=False)
    source_df = (
        make_skewed_silver(spark, 20_000, quantity="IF(id % 500 = 0, 2, NULL)")
        .lines()
        .localCheckpoint()
    )
    target = lake.gold[FACT_TABLE].read_unreconciled()
    changes, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: fact.find_pending_changes(target, source_df)
    )
    assert values(changes.lines.rows, "order_item_id") == list(range(0, 20_000, 500))
    assert shuffle_bytes < 20_000 * 70


def test_stale_amounts_are_detected_without_shuffling_full_fact_rows(spark, lake):
    load_gold(make_skewed_silver(spark, 20_000), lake, RUN, clustered=False)
    source_df = (
        make_skewed_silver(spark, 20_000, discount="IF(id % 500 = 0, 2, NULL)")
        .lines()
        .localCheckpoint()
    )
    fact_df = lake.gold.read(FACT_TABLE)
    ids, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: values(
            fact.refresh_stale_amounts(fact_df, source_df, RUN.load_time),
            "order_item_id",
        ),
    )
    assert ids == list(range(0, 20_000, 500))
    assert shuffle_bytes < 20_000 * 50


def test_recluster_preserves_rows_and_shuffles_less_than_cluster(spark, lake):
    load_gold(make_skewed_silver(spark, 20_000), lake, RUN, clustered=False)
    fact_df = lake.gold.read(FACT_TABLE)
    expected, cluster_bytes = measure_shuffle_bytes(
        spark, lambda: values(fact.cluster(fact_df))
    )
    rows, recluster_bytes = measure_shuffle_bytes(
        spark, lambda: values(fact.recluster(fact_df))
    )
    assert rows == expected
    assert recluster_bytes < cluster_bytes - 20_000 * 20


def test_materialized_priced_lines_are_reread_without_shuffle(spark, odd_dir):
    silver = snapshot(spark, odd_dir)
    expected_df = silver.lines().drop("promotion")
    with settings(spark, NO_BROADCASTS):
        lines_df = silver.priced_once().lines()
        assert get_shuffle_columns(lines_df, "order_item_id") == []
    assert values(lines_df, *expected_df.columns) == values(expected_df)


def test_unchanged_rows_bypass_join_with_change_extracts(spark, tmp_path, monkeypatch):
    key_exprs = {"orders": "id", "order_items": "id DIV 2"}
    for table, key_expr in key_exprs.items():
        key = primary_key(table)
        snapshot_df = spark.range(20_000).selectExpr(f"{key_expr} AS {key}")
        changes_df = spark.range(0, 21_000, 100).selectExpr(
            f"id AS {key}",
            "7 store_id",
            "7 quantity",
            "TIMESTAMP_NTZ '2026-01-08' extracted_at",
        )
        snapshot_df.to(SOURCE_SCHEMAS[table]).write.parquet(
            f"{tmp_path}/src_{table}.parquet"
        )
        changes_df.to(change_schema(table)).write.parquet(
            f"{tmp_path}/chg_{table}.parquet"
        )

    def collect_current_rows():
        return [values(Feed(spark, tmp_path).current(table)) for table in key_exprs]

    expected, baseline_bytes = measure_shuffle_bytes(spark, collect_current_rows)
    monkeypatch.setattr(sieve, "MANY_KEYS", 0)
    rows, shuffle_bytes = measure_shuffle_bytes(spark, collect_current_rows)
    assert rows == expected
    assert shuffle_bytes < baseline_bytes / 2


def test_shuffle_partition_count_scales_with_feed_size(
    spark, odd_dir, empty_dir, monkeypatch
):
    new_spark = spark.newSession()
    monkeypatch.setattr(
        session, "SOURCE_BYTES_PER_PARTITION", Feed(spark, odd_dir).size() // 20
    )
    items_df = open_feed(new_spark, odd_dir).snapshot("order_items")
    open_feed(new_spark, empty_dir)
    plan = (
        items_df.repartition("product_id")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.findall(r"hashpartitioning\(\S+ (\d+)\)", plan) == ["20"]
    assert (
        new_spark.conf.get(session.ADVISORY_SIZE)
        == new_spark.conf.get(session.SKEW_THRESHOLD)
        == "16m"
    )
