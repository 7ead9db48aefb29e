"""Spark session configuration and job orchestration helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

import pyarrow
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even when the next operator reuses the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Coalesce small cached micro-batches to avoid writing one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SKEW_THRESHOLD = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Sales lines expand to about 4x their source size in a shuffle, and by a further 15x in a sort.
# These sizes limit sort memory to a few hundred megabytes per task.
SOURCE_BYTES_PER_PARTITION = 4 << 20
LINE_PARTITION_SIZE = "16m"


def configure_session(
    spark: SparkSession, partition_size: str | None = None
) -> SparkSession:
    """Enable adaptive query execution (AQE) without overriding explicitly configured settings.

    Only entry points call this. `partition_size`, such as '8m', sets both the advisory shuffle
    partition size and the skew threshold. Spark's defaults suit terabytes; for a few million order
    lines of about 25 bytes each, they leave minutes of work in a single task.
    """
    size_settings = (
        dict.fromkeys([ADVISORY_SIZE, SKEW_THRESHOLD], partition_size)
        if partition_size
        else {}
    )
    for name, value in (ADAPTIVE_SETTINGS | size_settings).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def tune_shuffle_partitions(spark: SparkSession, source_bytes: int) -> None:
    """Scale the shuffle partition count with the source size so that sorts don't spill.

    Only entry points call this. The initial partition count is increased if needed, but never
    decreased; AQE coalesces small partitions.
    """
    required_partitions = source_bytes // SOURCE_BYTES_PER_PARTITION
    if not required_partitions:
        return
    configure_session(spark, LINE_PARTITION_SIZE)
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    if required_partitions > int(
        spark.conf.get(INITIAL_PARTITIONS, None) or default_partitions
    ):
        spark.conf.set(INITIAL_PARTITIONS, required_partitions)


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a Spark config value for the duration of a `with` block, unless it is already set."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows; missing fields are null and extras are ignored.

    Using Arrow embeds the rows in the query plan, so no Python worker is started.
    """
    table = pyarrow.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def run_in_parallel(
    spark: SparkSession, tasks: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark jobs concurrently and return the results in input order.

    All tasks finish before the first failure is raised.
    """
    tasks = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [pool.submit(copy_context().run, task) for task in tasks]
    return [future.result() for future in futures]
