"""Readers for the files delivered by the operational source system."""

from copy import copy
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.frames import union_all
from tillhouse.operators.merge import (
    MERGE_ACTION,
    get_latest_records,
    replace_by_key,
    select_shared_columns,
    upsert,
)
from tillhouse.operators.sieve import transform_matching_rows
from tillhouse.sources.files import Folder
from tillhouse.sources.schemas import (
    SOURCE_SCHEMAS,
    TABLES_WITH_DUPLICATES,
    change_schema,
    primary_key,
)
from tillhouse.sources.scratch import MaterializedRows


class Feed:
    """A folder with a snapshot `src_<table>.parquet` and change extracts `chg_<table>.parquet`.

    Each may be a single file or a folder of files. A change row is the full record as of
    `extracted_at`. Versions are ordered by that column alone, and deletes are not captured.
    `files_per_batch` limits the number of files in each streaming micro-batch.
    """

    def __init__(
        self, spark: SparkSession, location: str, files_per_batch: int | None = None
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.files_per_batch = files_per_batch
        self._is_visible = "true"

    def before(self, cutoff: datetime) -> "Feed":
        """Return a copy whose batch reads include only changes extracted before `cutoff`."""
        feed = copy(self)
        feed._is_visible = (
            f"{self._is_visible} AND extracted_at < {timestamp_literal(cutoff)}"
        )
        return feed

    def size(self) -> int:
        """Return the total size in bytes of the delivered snapshots and change extracts."""
        paths = (
            self._path(prefix, table)
            for prefix in ("src", "chg")
            for table in SOURCE_SCHEMAS
        )
        return sum(Folder(self.spark, path).size() for path in paths)

    def extract_times(
        self, *tables: str, after: datetime | None = None
    ) -> list[datetime]:
        """Return the distinct extract timestamps of `tables` (all by default), oldest first."""
        times = union_all(
            self.changes(t).select("extracted_at") for t in tables or SOURCE_SCHEMAS
        )
        if after:
            times = times.filter(f"extracted_at > {timestamp_literal(after)}")
        return sorted(row.extracted_at for row in times.distinct().collect())

    def snapshot(self, table: str) -> DataFrame:
        """Read a table's snapshot using the declared schema."""
        return self.spark.read.schema(SOURCE_SCHEMAS[table]).parquet(
            self._path("src", table)
        )

    def changes(self, table: str) -> DataFrame:
        """Read a table's change extracts using the declared schema."""
        reader = self.spark.read.schema(change_schema(table))
        return reader.parquet(self._path("chg", table)).filter(self._is_visible)

    def raw_snapshot(self, table: str) -> DataFrame:
        """Read a table's snapshot, inferring the schema from its files."""
        return self.spark.read.parquet(self._path("src", table))

    def raw_changes(self, table: str) -> DataFrame:
        """Read a table's change extracts, inferring the schema from their files."""
        return self.spark.read.parquet(self._path("chg", table)).filter(
            self._is_visible
        )

    def latest_changes(self, table: str) -> DataFrame:
        """Return the latest change record for each primary key."""
        return get_latest_records(
            self.changes(table), primary_key(table), "extracted_at"
        )

    def current(self, table: str) -> DataFrame:
        """Return the snapshot with all changes applied; most unchanged rows skip the shuffle."""
        key = primary_key(table)
        snapshot = self.snapshot(table)
        extracts = self.changes(table)
        changes = select_shared_columns(self.latest_changes(table), snapshot)

        def apply_changes(df: DataFrame) -> DataFrame:
            if table in TABLES_WITH_DUPLICATES:
                return upsert(df, changes, key).drop(MERGE_ACTION)
            return replace_by_key(df, changes, key)

        return transform_matching_rows(
            snapshot, MaterializedRows(extracts, extracts.count()), key, apply_changes
        )

    def snapshot_stream(self, table: str) -> DataFrame:
        """Read a table's snapshot files as a stream."""
        return self._stream("src", table, SOURCE_SCHEMAS[table])

    def change_stream(self, table: str) -> DataFrame:
        """Read a table's change extract files as a stream."""
        return self._stream("chg", table, change_schema(table))

    def _path(self, prefix: str, table: str) -> str:
        return f"{self.location}/{prefix}_{table}.parquet"

    def _stream(self, prefix: str, table: str, schema: StructType) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file stream source accepts a single file only when its path is a glob pattern.
        return reader.parquet(self._path(f"{{{prefix}}}", table))
