"""Test the fact table's query plans and file layout on enough generated rows to be representative."""

import re
from pathlib import Path

import pyarrow.parquet

from tests.support import settings, values
from tillhouse import Run
from tillhouse.gold import fact
from tillhouse.gold.model import FACT_TABLE
from tillhouse.operators.frames import derive_columns
from tillhouse.plans.gold import load_dimensions, load_gold, merge_gold
from tillhouse.silver.view import Silver
from tillhouse.sources.schemas import SOURCE_SCHEMAS, primary_key
from tillhouse.sources.tables import RowCounts

RUN = Run()
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_silver(spark, lines, **item_exprs):
    """Generate two years of orders with one outlier date; customer 1 places a third of them."""
    date_expr = (
        "IF(id = 0, DATE '1970-01-01', date_add(DATE '2024-01-01', int(id % 730)))"
    )
    table_specs = {
        "orders": (lines // 2, {"order_date": f"to_timestamp_ntz({date_expr})"}),
        "order_items": (
            lines,
            {"order_id": "id DIV 2", "product_id": "pmod(hash(id), 500)"},
        ),
    }
    table_specs["orders"][1]["customer_id"] = "IF(id % 3 = 0, 1, pmod(hash(id), 500))"
    table_specs["order_items"][1].update(item_exprs)

    def make_raw_df(table):
        row_count, column_exprs = table_specs.get(table, (500, {}))
        df = derive_columns(
            spark.range(row_count), **{primary_key(table): "id"} | column_exprs
        )
        return df.to(SOURCE_SCHEMAS[table])

    return Silver.from_raw(make_raw_df)


def test_selective_reads_skip_most_files_despite_outlier_date_and_customer_skew(
    spark, lake
):
    load_gold(make_skewed_silver(spark, 60_000), lake, RUN, clustered=False)
    table = lake.gold[FACT_TABLE]
    with settings(spark, NO_COALESCING | {"spark.sql.shuffle.partitions": "64"}):
        table.replace(fact.cluster(table.read()))
    file_metadata = [
        pyarrow.parquet.read_metadata(f)
        for f in Path(table.compact()).glob("*.parquet")
    ]
    assert len(file_metadata) == 64
    for key, value in {
        "order_date_key": 20250315,
        "customer_key": 300,
        "product_key": 77,
    }.items():
        column_stats = [
            f.row_group(0).column(f.schema.names.index(key)).statistics
            for f in file_metadata
        ]
        assert sum(stats.min <= value <= stats.max for stats in column_stats) < 32


def test_lines_are_not_shuffled_by_customer_store_or_promotion(spark, lake):
    silver = make_skewed_silver(spark, 100)
    load_dimensions(silver, lake, RUN)
    with settings(spark, NO_BROADCASTS):
        numbering = fact.line_numbering(silver)
        fact_df = fact.first_load(
            silver, numbering, lake.gold.read, RUN.load_time, clustered=False
        )
        plan = spark._jvm.PythonSQLUtils.explainString(
            fact_df._jdf.queryExecution(), "formatted"
        )
    shuffle_key_pattern = (
        r"Exchange\nInput .*order_item_id.*\nArguments: hashpartitioning\((\w+)"
    )
    assert set(re.findall(shuffle_key_pattern, plan)) == {"order_id", "product_id"}


def test_merge_collapses_large_duplicate_group_to_one_pending_row(spark, lake):
    duplicate_key_exprs = dict.fromkeys(
        ["order_item_id", "order_id", "product_id"], "greatest(id - 59999, 0)"
    )
    load_gold(
        make_skewed_silver(spark, 90_000, **duplicate_key_exprs),
        lake,
        RUN,
        clustered=False,
    )
    updated_silver = make_skewed_silver(
        spark, 90_000, **duplicate_key_exprs, quantity="IF(id < 60000, 2, NULL)"
    )
    pending = fact.find_pending_changes(
        lake.gold[FACT_TABLE].read_unreconciled(), updated_silver.lines()
    )
    assert (pending.lines.size, pending.highest_key) == (1, 90_000)

    with settings(spark, NO_COALESCING):
        assert merge_gold(updated_silver, lake, RUN)[FACT_TABLE] == RowCounts(
            updated=60_000
        )
    written_df = lake.gold[FACT_TABLE].read_since(1)
    assert values(written_df, "sales_key") == list(range(1, 60_001))
    assert len(set(values(written_df, "input_file_name()"))) > 1
