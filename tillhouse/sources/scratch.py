"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tillhouse.session import default_setting
from tillhouse.sources.files import COMPACT_PARQUET, Folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_ACTIVE_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar(
    "working_space", default=None
)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Open a scope that cleans up a job's temporary files to free disk space.

    Shuffle files are deleted after each query instead of at the driver's next garbage collection.
    Scratch folders created inside the block are deleted on exit and must not be read afterwards.
    """
    with default_setting(spark, SHUFFLE_CLEANUP, "true"), ExitStack() as scope:
        scope.callback(_ACTIVE_SCRATCH_SCOPE.reset, _ACTIVE_SCRATCH_SCOPE.set(scope))
        yield


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder accessible to all executors and return its location.

    It is deleted when the enclosing `working_space` exits, or on application exit if there is none.
    """
    location = f"{_get_scratch_root(spark).rstrip('/')}/tillhouse-{uuid4().hex}"
    remove = Folder(spark, location).create_until_exit()
    if scope := _ACTIVE_SCRATCH_SCOPE.get():
        scope.callback(remove)
    return location


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch space and read them back, so the result survives executor loss.

    Unlike a checkpoint, the result has accurate size statistics for join planning and supports
    column pruning. Inside a `working_space`, it is compressed like a stored table to save disk.
    """
    spark = rows.sparkSession
    location = f"{create_scratch_folder(spark)}/rows"
    rows.write.options(
        **(COMPACT_PARQUET if _ACTIVE_SCRATCH_SCOPE.get() else {})
    ).parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


class MaterializedRows(NamedTuple):
    """A materialized DataFrame and its row count."""

    rows: DataFrame
    size: int


def materialize_counted(rows: DataFrame) -> MaterializedRows:
    """Like `materialize`, but also count the rows during the write."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, expr("count(*) AS size")))
    return MaterializedRows(materialized, observation.get["size"])


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()
