"""Test that loads clean up their temporary files."""

import time
from pathlib import Path

from tests.support import settings, values
from tests.test_fact_plans import NO_BROADCASTS, RUN, make_skewed_silver
from tillhouse.gold.model import FACT_TABLE
from tillhouse.plans.gold import load_gold, merge_gold
from tillhouse.sources.scratch import SHUFFLE_CLEANUP, materialize


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_loads_clean_up_their_own_scratch_and_shuffle_files(spark, lake, tmp_path):
    scratch_dir = tmp_path / "scratch"
    checkpoint_conf = {"spark.checkpoint.dir": scratch_dir.as_uri()}
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, NO_BROADCASTS | checkpoint_conf):
            existing_df = materialize(spark.range(3))
            dirs_before = set(scratch_dir.iterdir())
            files_before = list_shuffle_files(spark)
            load_gold(make_skewed_silver(spark, 100), lake, RUN, clustered=False)
            merge_gold(make_skewed_silver(spark, 100, quantity="2"), lake, RUN)
    assert set(scratch_dir.iterdir()) == dirs_before

    # Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files(spark) - files_before == set()
    assert spark.conf.get(SHUFFLE_CLEANUP, None) is None
    assert values(existing_df, "id") == [0, 1, 2]
    assert values(lake.gold.read(FACT_TABLE), "quantity") == [2] * 100
