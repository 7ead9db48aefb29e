"""Gold layer: full loads and incremental merges of the star schema from silver.

A merge compares silver with gold and writes only the differences, so an interrupted merge can be
completed by rerunning it.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.gold import fact
from tillhouse.gold.dimensions import Dimension
from tillhouse.gold.model import DIMENSIONS, FACT_TABLE, SCD2_DIMENSIONS
from tillhouse.plans.audit import Run, Stage, Step
from tillhouse.plans.bronze import get_bronze_watermark
from tillhouse.plans.progress import LoadInputs, LoadProgress
from tillhouse.plans.silver import SILVER_TABLES, is_consistent
from tillhouse.session import run_in_parallel, create_local_df
from tillhouse.silver.view import Silver
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import SOURCE_SCHEMAS
from tillhouse.sources.scratch import materialize_counted, working_space
from tillhouse.sources.tables import RowCounts


def create_gold(lake: Lake, run: Run) -> dict[str, RowCounts]:
    """Overwrite the nine gold tables, leaving them empty except for their Unknown members."""
    empty_silver = Silver.from_raw(
        lambda table: create_local_df(lake.spark, [], SOURCE_SCHEMAS[table])
    )
    return load_gold(empty_silver, lake, run, clustered=False)


def load_gold_from_stored_silver(
    lake: Lake, run: Run, clustered: bool = True
) -> dict[str, RowCounts]:
    """Run `load_gold` on stored silver, recording its versions as the baseline for later merges.

    If the last silver job was interrupted, order lines are repriced from the cleaned tables.
    """
    inputs = LoadInputs(get_bronze_watermark(lake), lake.silver.versions(SILVER_TABLES))
    stored_silver = Silver.stored(lake.silver)
    silver = stored_silver if is_consistent(lake) else Silver(stored_silver.clean)
    return load_gold(silver, lake, run, clustered, inputs)


def load_gold(
    silver: Silver,
    lake: Lake,
    run: Run,
    clustered: bool = True,
    inputs: LoadInputs = LoadInputs(),
) -> dict[str, RowCounts]:
    """Overwrite all nine gold tables and return the row counts for each.

    With `clustered`, the fact table is clustered for reads by date, customer and product, at the
    cost of one extra shuffle.
    """
    progress = LoadProgress(lake)
    progress.reset()
    with Stage(lake, run, "load_gold", "gold") as stage, working_space(lake.spark):
        load_steps = _build_dimension_steps(
            _load_dimension, silver, lake, run, DIMENSIONS
        )
        tasks = [partial(fact.line_numbering, silver), partial(stage.steps, load_steps)]
        numbering, _ = run_in_parallel(lake.spark, tasks)
        build_fact = partial(
            fact.first_load, silver, numbering, lake.gold.read, run.load_time, clustered
        )
        stage.step(FACT_TABLE, lambda: lake.gold[FACT_TABLE].replace(build_fact()))
        max_keys = {d.key: stage.counts[d.table].inserted - 1 for d in SCD2_DIMENSIONS}
        progress.finish(
            run, inputs, **max_keys, sales_key=stage.counts[FACT_TABLE].inserted
        )
    return stage.counts


def load_dimensions(
    silver: Silver, lake: Lake, run: Run, dimensions: Sequence[Dimension] = DIMENSIONS
) -> dict[str, RowCounts]:
    """Rebuild dimensions with new surrogate keys; the fact table must be loaded afterwards."""
    with Stage(lake, run, "load_dimensions", "gold") as stage:
        stage.steps(
            _build_dimension_steps(_load_dimension, silver, lake, run, dimensions)
        )
    return stage.counts


def merge_gold(
    silver: Silver, lake: Lake, run: Run, inputs: LoadInputs = LoadInputs()
) -> dict[str, RowCounts]:
    """Merge the dimensions before the fact table to preserve referential integrity.

    `silver` may omit dimension members and order lines that are known to be unchanged.
    """

    def find_pending() -> fact.PendingChanges:
        fact_df = lake.gold[FACT_TABLE].read_unreconciled()
        return fact.find_pending_changes(
            fact_df, silver.lines(), silver.has_stored_lines
        )

    progress = LoadProgress(lake)
    with Stage(lake, run, "merge_gold", "gold") as stage, working_space(lake.spark):
        progress.start(run, inputs)
        merge_steps = _build_dimension_steps(
            merge_dimension, silver, lake, run, DIMENSIONS
        )
        pending, _ = run_in_parallel(
            lake.spark, [find_pending, partial(stage.steps, merge_steps)]
        )
        stage.step(FACT_TABLE, partial(merge_fact, pending, lake, run))
        inserted_count = stage.counts[FACT_TABLE].inserted
        progress.finish(run, inputs, sales_key=pending.highest_key + inserted_count)
    return stage.counts


def merge_dimensions(
    silver: Silver, lake: Lake, run: Run, dimensions: Sequence[Dimension] = DIMENSIONS
) -> dict[str, RowCounts]:
    """Merge changes into the given dimensions, preserving the surrogate keys that facts use."""
    with Stage(lake, run, "merge_dimensions", "gold") as stage, working_space(
        lake.spark
    ):
        stage.steps(
            _build_dimension_steps(merge_dimension, silver, lake, run, dimensions)
        )
    return stage.counts


def merge_dimension(
    dimension: Dimension, cleaned: DataFrame, lake: Lake, run: Run
) -> RowCounts:
    """Merge cleaned source rows into one dimension, skipping the write if nothing is pending."""
    table = lake.gold[dimension.table]
    target_df = table.read()
    pending = materialize_counted(dimension.pending(target_df, cleaned))
    if not pending.size:
        return RowCounts()
    upserts = dimension.merge(target_df, pending, run.load_time)
    return (
        table.patch(upserts, dimension.key)
        if dimension.updates_rows
        else table.append(upserts)
    )


def merge_fact(pending: fact.PendingChanges, lake: Lake, run: Run) -> RowCounts:
    """Upsert the fact rows for pending order lines as a patch, without rewriting other rows."""
    if not pending.lines.size:
        return RowCounts()
    upserts = fact.build_upsert_rows(pending, lake.gold.read, run.load_time)
    return lake.gold[FACT_TABLE].patch(upserts, "order_item_id")


def _load_dimension(
    dimension: Dimension, cleaned: DataFrame, lake: Lake, run: Run
) -> RowCounts:
    return lake.gold[dimension.table].replace(dimension.load(cleaned, run.load_time))


def _build_dimension_steps(
    action: Callable[[Dimension, DataFrame, Lake, Run], RowCounts],
    silver: Silver,
    lake: Lake,
    run: Run,
    dimensions: Sequence[Dimension],
) -> dict[str, Step]:
    def run_step(dimension: Dimension) -> RowCounts:
        return action(dimension, silver.clean(dimension.source), lake, run)

    return {dimension.table: partial(run_step, dimension) for dimension in dimensions}
