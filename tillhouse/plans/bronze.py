"""Bronze layer: raw source rows as delivered, with lineage columns for the ingesting run.

Each table has a merge log, `<table>_merged`, that records the merged ids and extract times. The
log is stored separately so that its entries persist after the rows are deleted.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.frames import derive_columns, union_all
from tillhouse.operators.merge import (
    get_latest_records,
    select_shared_columns,
    build_upsert_rows,
)
from tillhouse.plans.audit import Run, Stage
from tillhouse.sources.feed import Feed
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import SOURCE_TABLES, TABLES_WITH_DUPLICATES, primary_key
from tillhouse.sources.scratch import (
    MaterializedRows,
    materialize_counted,
    working_space,
)
from tillhouse.sources.tables import RowCounts, Table

INITIAL_BATCH = "initial_load"
INCREMENTAL_BATCH = "incremental"
LOAD_PROCESS = "load_bronze"


def load_bronze(
    feed: Feed,
    lake: Lake,
    run: Run,
    source_batch: str = INITIAL_BATCH,
    tables: Sequence[str] = SOURCE_TABLES,
) -> dict[str, RowCounts]:
    """Overwrite the bronze tables with the snapshot, keeping every row and column."""

    def load_table(table: str) -> RowCounts:
        if (merge_log := _get_merge_log(lake, table)).exists():
            merge_log.replace(merge_log.read().limit(0))
        return lake.bronze[table].replace(
            with_lineage(feed.raw_snapshot(table), run, source_batch)
        )

    with Stage(lake, run, LOAD_PROCESS, "bronze") as stage:
        stage.steps({table: partial(load_table, table) for table in tables})
    return stage.counts


def sync_bronze(
    feed: Feed, lake: Lake, run: Run, tables: Sequence[str] = SOURCE_TABLES
) -> dict[str, RowCounts]:
    """Upsert `unmerged_changes` into bronze, writing only those rows and skipping unchanged tables.

    Metadata columns missing from a bronze table are added and read as null for all other rows.
    """

    def merge_table(table: str) -> RowCounts:
        key = primary_key(table)
        target_df = lake.bronze.read(table)
        with unmerged_changes(feed, lake, table) as pending:
            if not pending.size:
                return RowCounts()
            changes = select_shared_columns(pending.rows, target_df)
            upserts = build_upsert_rows(
                target_df, changes, key, may_repeat=table in TABLES_WITH_DUPLICATES
            )
            patch_df = derive_columns(
                upserts, source_updated_at=timestamp_literal(run.load_time)
            )
            return lake.bronze[table].patch(
                with_lineage(patch_df, run, INCREMENTAL_BATCH), key
            )

    with Stage(lake, run, "sync_bronze", "bronze") as stage, working_space(lake.spark):
        stage.steps({table: partial(merge_table, table) for table in tables})
    return stage.counts


@contextmanager
def unmerged_changes(feed: Feed, lake: Lake, table: str) -> Iterator[MaterializedRows]:
    """Yield the latest change per id, unless one at least as recent has already been merged.

    This stops redelivered or out-of-order changes from reverting a merge, edit or deletion. The
    changes are appended to the merge log when the `with` block exits without an error.
    """
    key = primary_key(table)
    merge_log = _get_merge_log(lake, table)
    raw_changes = feed.raw_changes(table)
    changes = get_latest_records(raw_changes, key, "extracted_at")
    if merge_log.exists():
        min_extracted_at = raw_changes.selectExpr("min(extracted_at)").scalar()
        merged = (
            merge_log.read()
            .toDF("merged_id", "merged_at")
            .filter(col("merged_at") >= min_extracted_at)
        )
        is_outdated = expr(f"merged_id = {key} AND merged_at >= extracted_at")
        changes = changes.join(merged, is_outdated, "left_anti")
    pending = materialize_counted(changes)
    yield pending
    if pending.size:
        merge_log.append(pending.rows.select(key, "extracted_at"))


def get_bronze_watermark(lake: Lake, after: datetime | None = None) -> datetime | None:
    """Return the latest extract time merged into bronze, with `after` as a lower bound."""
    merge_logs = [
        log for table in SOURCE_TABLES if (log := _get_merge_log(lake, table)).exists()
    ]
    if not merge_logs:
        return after
    extract_times = union_all(log.read().select("extracted_at") for log in merge_logs)
    newer_times = (
        extract_times.filter(f"extracted_at > {timestamp_literal(after)}")
        if after
        else extract_times
    )
    return newer_times.selectExpr("max(extracted_at)").first()[0] or after


def with_lineage(df: DataFrame, run: Run, source_batch: str) -> DataFrame:
    """Add lineage columns for the ingestion timestamp, source batch and run id."""
    stamped_df = run.stamp(df, "bronze_ingestion_timestamp", "bronze_run_id")
    return stamped_df.withColumn("bronze_source_batch", lit(source_batch))


def _get_merge_log(lake: Lake, table: str) -> Table:
    return lake.bronze[f"{table}_merged"]
