"""Tables stored as immutable Parquet folders.

Every write goes to a new subfolder of the table and is committed only once Spark has written its
`_SUCCESS` marker. A failed job therefore leaves the table unchanged, and a job can read the table
it is overwriting. This module never deletes data; `Table.obsolete_folders` lists what can expire.
"""

import re
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillhouse.errors import MissingTableError, RequiredColumnError
from tillhouse.operators.frames import derive_columns, aggregate_by, union_all
from tillhouse.operators.joins import lookup, anti_join
from tillhouse.operators.merge import MERGE_ACTION
from tillhouse.operators.sieve import build_bloom_predicate
from tillhouse.sources.files import COMPACT_PARQUET, Folder
from tillhouse.sources.scratch import MaterializedRows

# Patches are compacted into a new full snapshot when there are several and they are large relative
# to the table, or when they reach `MAX_PATCHES`. A few small patches don't rewrite a large table.
SEVERAL_PATCHES = 8
COMPACTION_THRESHOLD = 0.25
MAX_PATCHES = 500
# At or above this size, the patches may have too many keys for Spark to broadcast.
LARGE_PATCH_BYTES = 8 << 20

_FULL = "full"
_APPEND = "append"
_PATCH_PREFIX = "by_"
_PATCH_COLUMNS = ("patch_sequence", "is_deletion")
_NULL_VIOLATION_MESSAGE = "null in required column"


class RowCounts(NamedTuple):
    """Counts of the rows affected by a write. Rows without a merge action count as inserted."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0


class _Commit(NamedTuple):
    """One write, described by its folder name, such as `00000003-by_order_id-9f2c41d0-17`."""

    sequence: str
    kind: str
    attempt: str
    batch: str = ""

    @property
    def name(self) -> str:
        return "-".join(filter(None, self))


class Table:
    """A table's latest full snapshot, plus either the appends or the patches committed since.

    Only one writer is supported at a time, except for concurrent appends. Streaming writers pass
    their micro-batch id as `batch`; an already committed batch is skipped. A write with a null in
    a `required` column fails atomically with a `RequiredColumnError`.
    """

    def __init__(
        self, spark: SparkSession, location: str, required: Sequence[str] = ()
    ):
        self.spark = spark
        self.location = location
        self.required = required
        self._finished: set[str] = set()
        self._folder = Folder(spark, location)
        self._schemas: dict[_Commit, StructType] = {}
        self._size = cache(lambda commit: Folder(spark, self._path(commit)).size())

    def exists(self) -> bool:
        """Return whether the table has any committed write."""
        return bool(self._parts())

    def version(self) -> int:
        """Return the table version, which increases with each commit and is 0 before the first."""
        return max((int(commit.sequence) for commit in self._parts()), default=0)

    def read(self) -> DataFrame:
        """Read the current table state; later writes don't affect the returned DataFrame."""
        first, *later = self._live_parts()
        if later and later[-1].kind.startswith(_PATCH_PREFIX):
            return self._patched(first, later)
        return self._scan([first, *later])

    def read_unreconciled(self) -> DataFrame:
        """Read all stored rows, including superseded ones, with a `patch_sequence` to order them.

        This avoids the join in `read` for callers that aggregate by key anyway. Use it only for
        tables whose patches contain no deletes.
        """
        first, *patches = self._live_parts()
        base = self._scan([first]).selectExpr("*", "0 AS patch_sequence")
        return union_all([base, self._scan(patches)]) if patches else base

    def read_since(self, version: int) -> DataFrame:
        """Read the current rows written after `version`, or all rows after a new full snapshot."""
        patches = self._patches_since(version)
        if patches is None:
            return self.read()
        return self._newest_rows(patches) if patches else self.read().limit(0)

    def keys_since(self, version: int, key: str) -> DataFrame | None:
        """Return the keys upserted or deleted after `version`.

        Return None if a later full snapshot makes them impossible to determine.
        """
        patches = self._patches_since(version)
        if patches is None:
            return None
        return (
            (self._scan(patches) if patches else self.read().limit(0))
            .select(key)
            .distinct()
        )

    def replace(self, df: DataFrame, batch: int | None = None) -> RowCounts:
        """Overwrite the table with `df`."""
        return self._write(df, _FULL, batch)

    def append(self, df: DataFrame, batch: int | None = None) -> RowCounts:
        """Append `df` to the table."""
        return self._write(df, _APPEND, batch)

    def patch(
        self,
        df: DataFrame,
        key: str,
        batch: int | None = None,
        order_by: str | None = None,
    ) -> RowCounts:
        """Upsert `df`, replacing all existing rows for its keys without rewriting the rest.

        A row marked 'deleted' is a tombstone for its key. Patches are merged on read, which costs
        a join until enough accumulate to trigger compaction. With `order_by`, both patch files and
        compacted files are sorted.
        """
        sorted_df = df.sortWithinPartitions(order_by) if order_by else df
        counts = self._write(sorted_df, _PATCH_PREFIX + key, batch)
        if self._is_worth_compacting():
            self.compact(order_by)
        return counts

    def compact(self, order_by: str | None = None) -> str:
        """Compact the table into one folder that any Parquet reader can use; return its path."""
        commits = self._live_parts()
        if len(commits) > 1:
            df = self.read().orderBy(order_by) if order_by else self.read()
            self._write_part(df, _next_commit(commits, _FULL, commits[-1].batch))
        return self._path(self._live_parts()[0])

    def obsolete_folders(self) -> list[str]:
        """List the folders of committed or failed writes superseded by a later full snapshot."""
        if not self.exists():
            return []
        base_sequence = self._live_parts()[0].sequence
        write_folders = (name for name in self._folder.children() if name[0].isdigit())
        return [
            f"{self.location}/{name}" for name in write_folders if name < base_sequence
        ]

    def _parts(self) -> list[_Commit]:
        """List the commits from the latest full snapshot onward. Older folders are never opened."""
        commits: list[_Commit] = []
        for name in reversed(self._folder.children()):
            if name in self._finished or self._folder.holds(f"{name}/_SUCCESS"):
                self._finished.add(name)
                commits.insert(0, _Commit(*name.split("-")))
                if commits[0].kind == _FULL:
                    break
        return commits

    def _live_parts(self) -> list[_Commit]:
        commits = self._parts()
        if not commits:
            raise MissingTableError(f"No table has been written at {self.location}")
        return commits

    def _patches_since(self, version: int) -> list[_Commit] | None:
        later = [
            commit for commit in self._live_parts() if int(commit.sequence) > version
        ]
        return (
            later
            if all(commit.kind.startswith(_PATCH_PREFIX) for commit in later)
            else None
        )

    def _path(self, commit: _Commit) -> str:
        return f"{self.location}/{commit.name}"

    def _is_worth_compacting(self) -> bool:
        base, *patches = self._live_parts()
        if len(patches) < SEVERAL_PATCHES:
            return False
        patch_bytes = sum(map(self._size, patches))
        return len(
            patches
        ) >= MAX_PATCHES or patch_bytes >= COMPACTION_THRESHOLD * self._size(base)

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        latest = commits[-1]
        if latest not in self._schemas:
            self._schemas[latest] = self.spark.read.parquet(self._path(latest)).schema
        return self.spark.read.schema(self._schemas[latest]).parquet(
            *map(self._path, commits)
        )

    def _patched(self, first: _Commit, patches: list[_Commit]) -> DataFrame:
        key = patches[-1].kind.removeprefix(_PATCH_PREFIX)
        base = self._scan([first])
        patch_df = self._scan(patches)
        patch_bytes = sum(map(self._size, patches))
        if LARGE_PATCH_BYTES <= patch_bytes < self._size(first) / 2:
            might_match = build_bloom_predicate(
                MaterializedRows(patch_df, patch_df.count()), key
            )
            false_positives = anti_join(base.filter(might_match), patch_df, key)
            unchanged = base.filter(~might_match).unionByName(false_positives)
        else:
            unchanged = anti_join(base, patch_df, key)
        return union_all([unchanged.to(base.schema), self._newest_rows(patches)])

    def _newest_rows(self, patches: list[_Commit]) -> DataFrame:
        key = patches[-1].kind.removeprefix(_PATCH_PREFIX)
        df = self._scan(patches)
        if len(patches) > 1:
            latest_sequences = aggregate_by(
                df, [key], patch_sequence="max(patch_sequence)"
            )
            df = lookup(df, latest_sequences, [key, "patch_sequence"], "left_semi")
        if "is_deletion" in df.columns:
            df = df.filter("is_deletion IS NOT TRUE")
        return df.drop(*_PATCH_COLUMNS)

    def _write(self, df: DataFrame, kind: str, batch: int | None) -> RowCounts:
        commits = self._parts()
        if batch is not None and commits and commits[-1].batch == str(batch):
            return RowCounts()
        if not commits and kind.startswith(_PATCH_PREFIX):
            kind = _FULL
        if kind != _FULL and any(
            commit.kind not in (_FULL, kind) for commit in commits
        ):
            raise ValueError(
                f"Compact {self.location} before changing it in a different way"
            )
        return self._write_part(
            df, _next_commit(commits, kind, "" if batch is None else str(batch))
        )

    def _write_part(self, df: DataFrame, commit: _Commit) -> RowCounts:
        action = MERGE_ACTION if MERGE_ACTION in df.columns else "'inserted'"
        metrics = [
            expr(f"count_if({action} = '{n}') AS {n}") for n in RowCounts._fields
        ]
        exprs = {
            n: f"coalesce({n}, raise_error('{_NULL_VIOLATION_MESSAGE} {n}'))"
            for n in self.required
        }
        if commit.kind.startswith(_PATCH_PREFIX):
            exprs |= zip(
                _PATCH_COLUMNS, [str(int(commit.sequence)), f"{action} = 'deleted'"]
            )
        observation = Observation()
        output_df = derive_columns(df.observe(observation, *metrics), **exprs).drop(
            MERGE_ACTION
        )
        try:
            output_df.write.options(**COMPACT_PARQUET).parquet(self._path(commit))
        except (PySparkException, Py4JJavaError) as error:
            if violation := re.search(
                rf"USER_RAISED_EXCEPTION\] {_NULL_VIOLATION_MESSAGE} (\w+)", str(error)
            ):
                raise RequiredColumnError(self.location, violation[1]) from None
            raise
        self._schemas[commit] = output_df.schema
        return RowCounts(**observation.get)


def _next_commit(commits: list[_Commit], kind: str, batch: str) -> _Commit:
    sequence = int(commits[-1].sequence) + 1 if commits else 1
    return _Commit(f"{sequence:08d}", kind, uuid4().hex[:8], batch)
