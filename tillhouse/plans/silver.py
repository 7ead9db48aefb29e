"""Silver layer: cleaned tables, the best promotion per order line and the enriched sales table."""

from functools import partial

from pyspark.sql import DataFrame, Row

from tillhouse.operators.frames import derive_columns, union_all
from tillhouse.operators.joins import lookup, anti_join
from tillhouse.operators.merge import with_merge_action, find_mismatched_rows
from tillhouse.operators.sieve import bloom_semi_join
from tillhouse.plans.audit import Run, Stage
from tillhouse.plans.stale_months import StaleMonthTracker
from tillhouse.session import run_in_parallel, create_local_df
from tillhouse.silver.cleaning import STAMP_COLUMNS, clean
from tillhouse.silver.sales import LINE_HASH, get_resolved_promotions
from tillhouse.silver.touched import (
    find_changed_ids,
    subset_silver,
    find_affected_lines,
)
from tillhouse.silver.view import (
    PROMOTION_RESOLUTION,
    SALES_ENRICHED,
    Silver,
    clean_name,
)
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import BIGINT, SOURCE_TABLES, primary_key, schema
from tillhouse.sources.scratch import (
    MaterializedRows,
    materialize,
    materialize_counted,
    working_space,
)
from tillhouse.sources.tables import RowCounts

SILVER_TABLES = (*map(clean_name, SOURCE_TABLES), SALES_ENRICHED, PROMOTION_RESOLUTION)
# Single-row table with the version of each bronze and silver table as of the last completed build
# or refresh. Empty during a build.
BRONZE_VERSIONS = "bronze_versions"
REFRESH_PROCESS = "refresh_silver"


def build_silver(
    lake: Lake, run: Run, process: str = "build_silver"
) -> dict[str, RowCounts]:
    """Rebuild all silver tables from bronze and return the row counts for each."""
    bronze_versions = lake.bronze.versions(SOURCE_TABLES)
    stored_silver = Silver.stored(lake.silver)
    write = partial(write_silver, lake, run)

    def build_cleaned(table: str) -> RowCounts:
        return write_cleaned(lake, run, table, lake.bronze.read(table))

    with Stage(lake, run, process, "silver") as stage, working_space(lake.spark):
        if lake.silver[BRONZE_VERSIONS].exists():
            _record_versions(lake)
        StaleMonthTracker(lake).add_all()
        stage.steps(
            {
                clean_name(table): partial(build_cleaned, table)
                for table in SOURCE_TABLES
            }
        )
        stage.step(
            SALES_ENRICHED,
            lambda: write(
                SALES_ENRICHED, _with_line_hash(_sort_by_order_date(stored_silver))
            ),
        )
        stage.step(
            PROMOTION_RESOLUTION,
            lambda: write(
                PROMOTION_RESOLUTION, _get_resolved_promotions(stored_silver.lines())
            ),
        )
        _record_versions(lake, bronze_versions)
    return stage.counts


def update_silver(lake: Lake, run: Run) -> dict[str, RowCounts]:
    """Refresh silver from bronze, writing only changed records and the order lines they affect.

    The result matches `build_silver`, which runs instead if silver has no complete build yet. The
    tables used for change detection are patched last, so a rerun detects the same changes.

    A redelivered record affects no lines if the values they depend on are unchanged. The stored
    cleaned tables can only confirm this if silver is unmodified since its last build or refresh.
    """
    recorded_versions = _read_recorded_versions(lake)
    if recorded_versions is None:
        return build_silver(lake, run, REFRESH_PROCESS)
    bronze_versions = lake.bronze.versions(SOURCE_TABLES)
    changed_tables = [
        table
        for table in SOURCE_TABLES
        if bronze_versions[table] != recorded_versions[table]
    ]
    if not changed_tables:
        return {}
    current_silver = Silver.from_raw(lake.bronze.read)
    is_silver_consistent = _matches_recorded_versions(lake, recorded_versions)

    def get_changed_ids(table: str) -> MaterializedRows:
        ids = lake.bronze[table].keys_since(
            recorded_versions[table], primary_key(table)
        )
        if ids is None:
            new_df = current_silver.clean(table).drop("record_hash")
            old_df = lake.silver.read(clean_name(table))
            ids = (
                find_mismatched_rows(new_df, old_df, new_df.columns)
                .select(primary_key(table))
                .distinct()
            )
        return materialize_counted(ids)

    def get_changed_rows(table: str) -> DataFrame:
        bronze_df = lake.bronze[table].read_since(recorded_versions[table])
        return clean(
            table,
            lookup(bronze_df, changed_ids[table].rows, primary_key(table), "left_semi"),
        )

    def get_ids_affecting_lines(table: str) -> MaterializedRows:
        if not is_silver_consistent:
            return changed_ids[table]
        old_df = bloom_semi_join(
            lake.silver.read(clean_name(table)), changed_ids[table], primary_key(table)
        )
        return materialize_counted(
            find_changed_ids(old_df, get_changed_rows(table), primary_key(table))
        )

    def patch_table(name: str, ids: DataFrame, rows: DataFrame) -> RowCounts:
        [key] = ids.columns
        upserts = with_merge_action(run.stamp(rows, *STAMP_COLUMNS), "updated")
        deletes = with_merge_action(anti_join(ids, rows, key), "deleted")
        return lake.silver[name].patch(union_all([upserts, deletes]), key)

    def patch_cleaned(table: str) -> RowCounts:
        return patch_table(
            clean_name(table), changed_ids[table].rows, get_changed_rows(table)
        )

    with Stage(lake, run, REFRESH_PROCESS, "silver") as stage, working_space(
        lake.spark
    ):
        id_sets = run_in_parallel(
            lake.spark, (partial(get_changed_ids, table) for table in changed_tables)
        )
        changed_ids = dict(zip(changed_tables, id_sets))
        old_lines = lake.silver.read(SALES_ENRICHED)
        id_sets = run_in_parallel(
            lake.spark,
            (partial(get_ids_affecting_lines, table) for table in changed_tables),
        )
        line_ids = materialize_counted(
            find_affected_lines(
                dict(zip(changed_tables, id_sets)), old_lines, current_silver
            )
        )
        new_lines = _with_line_hash(
            materialize(_sort_by_order_date(subset_silver(current_silver, line_ids)))
        )
        StaleMonthTracker(lake).add(
            bloom_semi_join(old_lines, line_ids, "order_item_id"), new_lines
        )
        line_updates = {
            PROMOTION_RESOLUTION: _get_resolved_promotions(new_lines),
            SALES_ENRICHED: new_lines,
        }
        for name, rows in line_updates.items():
            stage.step(name, partial(patch_table, name, line_ids.rows, rows))
        stage.steps(
            {
                clean_name(table): partial(patch_cleaned, table)
                for table in changed_tables
            }
        )
        _record_versions(lake, bronze_versions)
    return stage.counts


def is_consistent(lake: Lake) -> bool:
    """Return whether the silver tables are unchanged since the last completed build or refresh."""
    recorded_versions = _read_recorded_versions(lake)
    return recorded_versions is not None and _matches_recorded_versions(
        lake, recorded_versions
    )


def write_cleaned(lake: Lake, run: Run, table: str, raw_df: DataFrame) -> RowCounts:
    """Clean one source table and overwrite its silver table."""
    return write_silver(lake, run, clean_name(table), clean(table, raw_df))


def write_silver(lake: Lake, run: Run, name: str, rows: DataFrame) -> RowCounts:
    """Overwrite one silver table, adding audit columns for the processing time and run id."""
    return lake.silver[name].replace(run.stamp(rows, *STAMP_COLUMNS))


def _sort_by_order_date(silver: Silver) -> DataFrame:
    """Sort enriched lines by date within partitions to enable data skipping on date-range reads.

    The hash would dominate the sort and scratch space, so `_with_line_hash` adds it afterwards.
    """
    return (
        silver.enriched_lines()
        .drop("fact_record_hash")
        .sortWithinPartitions("order_date_only")
    )


def _get_resolved_promotions(stored_lines: DataFrame) -> DataFrame:
    return get_resolved_promotions(stored_lines, are_stored=True)


def _with_line_hash(lines: DataFrame) -> DataFrame:
    return derive_columns(lines, fact_record_hash=LINE_HASH)


def _read_recorded_versions(lake: Lake) -> Row | None:
    versions_table = lake.silver[BRONZE_VERSIONS]
    return versions_table.read().first() if versions_table.exists() else None


def _matches_recorded_versions(lake: Lake, recorded_versions: Row) -> bool:
    return (
        lake.silver.versions(SILVER_TABLES).items()
        <= recorded_versions.asDict().items()
    )


def _record_versions(lake: Lake, *bronze_versions: dict[str, int]) -> None:
    versions_schema = schema(**dict.fromkeys([*SOURCE_TABLES, *SILVER_TABLES], BIGINT))
    rows = [
        versions | lake.silver.versions(SILVER_TABLES) for versions in bronze_versions
    ]
    lake.silver[BRONZE_VERSIONS].replace(
        create_local_df(lake.spark, rows, versions_schema)
    )
