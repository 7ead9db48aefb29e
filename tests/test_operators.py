from datetime import datetime
from random import Random

import pytest

from tests.support import settings, values
from tillhouse.operators import numbering
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import derive_columns, aggregate_by
from tillhouse.operators.history import join_as_of, versions
from tillhouse.operators.joins import lookup, anti_join
from tillhouse.operators.layout import Axis, lookup_by_keys, sort_by_z_order
from tillhouse.operators.merge import (
    add_missing_columns,
    delete_where,
    get_latest_records,
    update_where,
    upsert,
    build_upsert_rows,
)
from tillhouse.operators.numbering import compute_range_bounds, add_row_numbers
from tillhouse.session import create_local_df
from tillhouse.sources.schemas import BIGINT, STRING, TIMESTAMP, schema

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_df(spark, rows, **columns):
    return create_local_df(
        spark, (dict(zip(columns, row)) for row in rows), schema(**columns)
    )


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = values(
        derive_columns(df, task="spark_partition_id()").groupBy("task").count(), "count"
    )
    return max(sizes) / sum(sizes)


class TestNumbering:
    @pytest.mark.parametrize("cuts", [[], [5], [-9, 0, 5, 6, 2**62], [2**63 - 1]])
    def test_keys_do_not_depend_on_range_bounds(self, spark, cuts):
        ids = [2**63 - 1, 5, -(2**63), 0, 7, *[5] * 40, 2**62 + 1, 2**62]
        df = make_df(spark, zip(ids), id=BIGINT).repartition(5)
        numbered_df = add_row_numbers(df, "id", "key", after=2**40, cuts=cuts)
        assert values(numbered_df, "key", "id") == list(
            enumerate(sorted(ids), 2**40 + 1)
        )

    def test_handles_hot_keys_interleaved_with_regular_keys(self, spark, monkeypatch):
        monkeypatch.setattr(numbering, "MIN_RANGE_ROWS", 5)
        ids = [1, *[2] * 30, 3, 4, *[5] * 30, *[6] * 30, 7]
        numbered_df = add_row_numbers(
            make_df(spark, zip(ids), id=BIGINT), "id", "key", 10, [2, 3, 5, 6]
        )
        assert values(numbered_df, "key", "id") == list(enumerate(ids, 11))

    def test_strings_are_numbered_in_code_point_order(self, spark, monkeypatch):
        monkeypatch.setattr(numbering, "MIN_RANGE_ROWS", 20)
        chars = ["", "a", "Z", "é", '"', "\\", "\t", "～", "\U0001f600"]
        names = sorted({a + b for a in chars for b in chars})
        df = make_df(spark, zip(reversed(names)), name=STRING)
        assert compute_range_bounds(df, "name")
        assert values(add_row_numbers(df, "name", "key"), "key", "name") == list(
            enumerate(names, 1)
        )

    def test_hot_key_is_spread_across_partitions(self, spark, monkeypatch):
        monkeypatch.setattr(numbering, "MIN_RANGE_ROWS", 500)
        df = spark.range(0, 60_000, numPartitions=4).selectExpr(
            "IF(id % 3 = 0, 30000, id) AS id"
        )
        with settings(spark, NO_COALESCING):
            rows = values(
                add_row_numbers(df, "id", "key"), "key", "id", "spark_partition_id()"
            )
        keys, ids, partition_ids = zip(*rows)
        assert list(keys) == list(range(1, 60_001))
        assert list(ids) == sorted(30_000 if n % 3 == 0 else n for n in range(60_000))
        assert max(map(partition_ids.count, set(partition_ids))) < 60_000 / 4


class TestJoins:
    def test_lookup_splits_hot_key_when_joining_to_aggregate(self, spark):
        df = spark.range(0, 90_000, numPartitions=12).selectExpr(
            "IF(id % 2 = 0, 0, id) AS key", "sha2(string(id), 256) AS load"
        )
        lookup_df = aggregate_by(
            spark.range(180_000), ["id DIV 2 AS key"], value="max(id)"
        )
        skew_join_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
        both_sides_filter = "load != string(value) OR value IS NULL"
        with settings(spark, skew_join_conf | NO_COALESCING):
            assert (
                max_partition_fraction(
                    df.join(lookup_df, "key", "left").filter(both_sides_filter)
                )
                > 0.5
            )
            assert (
                max_partition_fraction(
                    lookup(df, lookup_df, "key").filter(both_sides_filter)
                )
                < 0.15
            )

    def test_anti_join_treats_null_keys_as_unmatched(self, spark):
        left_df = make_df(spark, zip([1, 2, None]), id=BIGINT)
        right_df = make_df(spark, zip([1, 1, None]), id=BIGINT)
        assert values(anti_join(left_df, right_df, "id"), "id") == [None, 2]


class TestMerge:
    def test_get_latest_records_preserves_nulls(self, spark):
        rows = [(1, 1, "old"), (1, 2, None), (1, 2, None)]
        latest_df = get_latest_records(
            make_df(spark, rows, id=BIGINT, version=BIGINT, text=STRING),
            "id",
            "version",
        )
        assert values(latest_df) == [(1, 2, None)]

    def test_upsert_updates_all_duplicates_and_preserves_target_only_columns(
        self, spark
    ):
        target_rows = [(1, "a", "mine"), (1, "a", "mine"), (2, "b", "mine")]
        target_df = make_df(spark, target_rows, id=BIGINT, text=STRING, own=STRING)
        changes_df = make_df(spark, [(1, None), (3, "c")], id=BIGINT, text=STRING)
        upserted = [*[(1, None, "mine", "updated")] * 2, (3, "c", None, "inserted")]
        columns = ("id", "text", "own", "merge_action")

        merged = values(upsert(target_df, changes_df, "id"), *columns)
        assert merged == [*upserted[:2], (2, "b", "mine", "kept"), upserted[2]]
        assert (
            values(
                build_upsert_rows(target_df, changes_df, "id", may_repeat=False),
                *columns,
            )
            == upserted
        )

    def test_update_uses_original_values_and_skips_rows_with_null_condition(
        self, spark
    ):
        df = make_df(spark, [(1, 2), (None, 5)], a=BIGINT, b=BIGINT)
        assert values(update_where(df, "a = 1", a="b", b="a")) == [
            (None, 5, "kept"),
            (2, 1, "updated"),
        ]

    def test_delete_keeps_rows_with_null_condition(self, spark):
        df = make_df(spark, zip([1, 2, None]), a=BIGINT)
        assert values(delete_where(df, "a = 1"), "a") == [None, 2]

    def test_add_missing_columns_preserves_existing_columns(self, spark):
        df = add_missing_columns(
            make_df(spark, [(1,)], a=BIGINT), schema(a=BIGINT, b=STRING)
        )
        assert (df.dtypes, values(df)) == (
            [("a", "bigint"), ("b", "string")],
            [(1, None)],
        )


class TestHistory:
    @pytest.fixture
    def history(self, spark):
        timestamps = [None, *(datetime(2026, 1, day) for day in (1, 2, 2, 3, 4))]
        rows = zip([1] * 6, timestamps, [None, None, "b", "b", "b", None])
        return versions(
            make_df(spark, rows, id=BIGINT, at=TIMESTAMP, v=STRING), "id", "at", "v"
        )

    def test_creates_version_for_reverted_value_but_not_unchanged_value(self, history):
        columns = (
            "version_number",
            "v",
            "day(effective_from)",
            "day(effective_to)",
            "is_current",
        )
        assert values(history, *columns) == [
            (1, None, None, 2, False),
            (2, "b", 2, 4, False),
            (3, None, 4, None, True),
        ]

    def test_as_of_join_is_start_inclusive_and_end_exclusive(self, spark, history):
        timestamps = [
            None,
            datetime(2020, 1, 1),
            datetime(2026, 1, 2),
            datetime(2026, 1, 4),
        ]
        events_df = make_df(
            spark, [*zip([1] * 4, timestamps), (2, None)], id=BIGINT, moment=TIMESTAMP
        )
        rows = values(
            join_as_of(events_df, history, "id", "moment"),
            "id",
            "moment",
            "version_number",
        )
        assert [version for *_, version in rows] == [1, 1, 2, 3, None]


class TestComponents:
    @pytest.mark.parametrize(
        "edges",
        [
            pytest.param([], id="empty"),
            pytest.param([(n, n + 1) for n in range(200)], id="long chain"),
            pytest.param([(n, 500) for n in range(1000)], id="hub with a loop"),
            pytest.param(
                [Random(n).choices(range(400), k=2) for n in range(250)], id="mixed"
            ),
        ],
    )
    def test_matches_naive_union_find(self, spark, edges):
        components = {}
        for a, b in edges:
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
        expected = [
            (node, min(nodes))
            for node, nodes in components.items()
            if node != min(nodes)
        ]
        components_df = connected_components(make_df(spark, edges, a=BIGINT, b=BIGINT))
        assert values(components_df, "node", "root") == sorted(expected)


class TestLayout:
    @staticmethod
    def clustered(df):
        return sort_by_z_order(df, [Axis.of(df, name) for name in "xyz"], "id")

    def test_z_order_enables_file_skipping_on_every_axis(self, spark):
        df = spark.range(40**3).selectExpr(
            "id", "id % 40 x", "id DIV 40 % 40 y", "id DIV 1600 z"
        )
        with settings(spark, NO_COALESCING | {"spark.sql.shuffle.partitions": "64"}):
            clustered_df = derive_columns(
                self.clustered(df), file="spark_partition_id()"
            )
            ranges_df = aggregate_by(
                clustered_df, ["file"], **{a: f"max({a}) - min({a}) + 1" for a in "xyz"}
            )
            assert (
                max(ranges_df.selectExpr("avg(x)", "avg(y)", "avg(z)").first()) < 40 / 2
            )

    def test_skewed_z_order_cell_is_split_across_partitions(self, spark):
        df = spark.range(8000).selectExpr(
            "id", "-1 x", "id % 2 + 100 y", "CAST(NULL AS INT) z"
        )
        with settings(spark, NO_COALESCING):
            assert max_partition_fraction(self.clustered(df)) < 0.25

    @pytest.mark.parametrize("size", [0, 1, 40, 3000])
    def test_lookup_by_keys_matches_semi_join(self, spark, size):
        keys = [Random(n).randrange(-100, 20_000) for n in range(size)]
        matched_df = lookup_by_keys(
            spark.range(10_000), make_df(spark, zip([None, *keys]), id=BIGINT), "id"
        )
        assert values(matched_df, "id") == sorted(set(keys) & set(range(10_000)))
