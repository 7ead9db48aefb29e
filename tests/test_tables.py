from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.support import settings, values
from tillhouse import Feed, Lake
from tillhouse.errors import MissingTableError, RequiredColumnError
from tillhouse.operators.merge import with_merge_action
from tillhouse.session import ADVISORY_SIZE, configure_session, run_in_parallel
from tillhouse.sources import tables
from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import RowCounts, Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "some table"))


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        values_sql = ", ".join(f"({key}, '{value}')" for key, value in pairs)
        return spark.sql(f"SELECT value, id FROM VALUES {values_sql} AS t(id, value)")

    return make_df


def reopen_and_collect(table):
    return values(Table(table.spark, table.location).read(), "id", "value")


def test_read_raises_for_missing_table(table):
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


def test_replace_accepts_rows_read_from_same_table(table, rows):
    assert table.replace(rows((1, "a"), (2, "b"))) == RowCounts(inserted=2)
    original_df = table.read()
    table.replace(original_df.filter("id = 2"))
    assert reopen_and_collect(table) == [(2, "b")]
    assert original_df.count() == 2
    assert len(table.obsolete_folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows((1, "a")))
    failing_df = spark.range(0, 8, numPartitions=4).selectExpr(
        "IF(id = 7, raise_error('no'), 'b')"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df.toDF("value"))
    assert reopen_and_collect(table) == [(1, "a")]
    table.replace(rows((1, "c")))
    assert reopen_and_collect(table) == [(1, "c")]


def test_latest_patch_replaces_all_rows_for_key(table, rows):
    table.replace(rows((1, "a"), (2, "a"), (2, "a"), (3, "a")))
    table.patch(rows((2, "b"), (3, "b"), (4, "b")), "id")
    table.patch(rows((3, "c"), (3, "d")), "id")
    expected = [(1, "a"), (2, "b"), (3, "c"), (3, "d"), (4, "b")]
    assert reopen_and_collect(table) == expected
    assert table.read().columns == ["value", "id"]
    assert values(table.spark.read.parquet(table.compact()), "id", "value") == expected


def test_patch_supports_deletes_and_incremental_reads(table, rows):
    table.replace(rows((1, "a"), (2, "a"), (2, "a"), (3, "a")))
    table.patch(rows((1, "b")), "id")
    version = table.version()
    assert (
        table.read_since(version).isEmpty()
        and table.keys_since(version, "id").isEmpty()
    )
    changes_df = with_merge_action(rows((2, "")), "deleted").union(
        with_merge_action(rows((3, "c")), "updated")
    )
    assert table.patch(changes_df, "id") == RowCounts(updated=1, deleted=1)
    assert reopen_and_collect(table) == [(1, "b"), (3, "c")]
    assert values(table.read_since(version), "id", "value") == [(3, "c")]
    assert values(table.keys_since(version, "id"), "id") == [2, 3]
    table.compact()
    assert (
        table.keys_since(version, "id") is None
        and table.read_since(version).count() == 2
    )


def test_all_write_modes_reject_null_in_required_column(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "strict"), required=["id"])
    table.replace(rows((1, "a")).selectExpr("string(NULL) AS value", "id"))
    for write in (table.replace, table.append, lambda df: table.patch(df, "id")):
        with pytest.raises(
            RequiredColumnError, match="strict refused: the required column id "
        ):
            write(rows((2, "b"), ("NULL", "c")))
        assert reopen_and_collect(table) == [(1, None)]


def test_read_skips_obsolete_folders(table, rows, monkeypatch):
    for value in "abc":
        table.replace(rows((1, value)))
    calls, original_holds = [], Folder.holds
    monkeypatch.setattr(
        Folder, "holds", lambda *args: calls.append(args) or original_holds(*args)
    )
    assert reopen_and_collect(table) == [(1, "c")] and len(calls) == 1


def test_patch_can_add_new_column(table, rows):
    table.replace(rows((1, "a"), (2, "a")))
    table.patch(rows((2, "b")).selectExpr("*", "7 AS added"), "id")
    assert values(table.read(), "id", "added") == [(1, None), (2, 7)]


def test_auto_compaction_merges_patches_and_preserves_batch_id(
    table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "SEVERAL_PATCHES", 2)
    table.replace(rows((1, "a")))
    table.patch(rows((2, "b")), "id", batch=0)
    table.patch(rows((1, "c")), "id", batch=1)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    table.patch(rows((1, "replayed")), "id", batch=1)
    assert reopen_and_collect(table) == [(1, "c"), (2, "b")]


def test_small_patches_do_not_compact_large_table_until_max_patches(
    table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "SEVERAL_PATCHES", 1)
    monkeypatch.setattr(tables, "MAX_PATCHES", 3)
    table.replace(
        table.spark.range(9000).selectExpr("md5(string(id)) AS value", "int(id)")
    )
    obsolete_counts = []
    for value in "abc":
        table.patch(rows((1, value)), "id")
        obsolete_counts.append(len(table.obsolete_folders()))
    assert obsolete_counts == [0, 0, 4]


def test_append_is_idempotent_per_batch(table, rows):
    for batch_id in (0, 0, 1):
        table.append(rows((batch_id, "a")), batch_id)
    assert reopen_and_collect(table) == [(0, "a"), (1, "a")]


def test_append_after_patch_requires_compaction(table, rows):
    table.replace(rows((1, "a")))
    table.patch(rows((1, "b")), "id")
    with pytest.raises(ValueError, match="Compact"):
        table.append(rows((2, "c")))


def test_scratch_folder_is_created_in_checkpoint_dir(spark, tmp_path):
    spark_stub = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)},
        sparkContext=spark.sparkContext,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )
    assert Path(create_scratch_folder(spark_stub)).parent == tmp_path
    assert values(materialize(spark.range(3)), "id") == [0, 1, 2]


def test_local_mode_creates_scratch_folder_without_setting_checkpoint_dir(spark):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    spark_stub = SimpleNamespace(
        conf={}, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert Path(urlparse(create_scratch_folder(spark_stub)).path).is_dir()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_creating_feed_or_lake_does_not_modify_session_config(spark, tmp_path):
    session = spark.newSession()
    original_conf = dict(session.conf.getAll)
    Feed(session, str(tmp_path))
    Lake.under(session, str(tmp_path))
    assert session.conf.getAll == original_conf
    assert configure_session(session).conf.get(ADVISORY_SIZE, None) is None
    assert (
        configure_session(session, partition_size="8m").conf.get(ADVISORY_SIZE) == "8m"
    )


def test_configure_session_preserves_user_settings(spark):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with settings(spark, {conf_key: "false"}):
        assert configure_session(spark).conf.get(conf_key) == "false"


def test_all_parallel_tasks_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
