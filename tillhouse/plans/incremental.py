"""Incremental loads: apply all pending changes at once, or replay a backlog extract by extract."""

from pyspark.sql import DataFrame

from tillhouse.gold.model import CUSTOMER, FACT_TABLE, PRODUCT
from tillhouse.operators.frames import aggregate_by, union_all
from tillhouse.plans.audit import Run
from tillhouse.plans.bronze import get_bronze_watermark, sync_bronze
from tillhouse.plans.gold import merge_gold
from tillhouse.plans.progress import LoadInputs, LoadProgress, LoadState
from tillhouse.plans.silver import SILVER_TABLES, update_silver
from tillhouse.silver.backlog import Backlog
from tillhouse.silver.view import Silver
from tillhouse.sources.feed import Feed
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import working_space
from tillhouse.sources.tables import RowCounts


def load_increment(
    feed: Feed, lake: Lake, run: Run, resume: bool = False
) -> dict[str, RowCounts]:
    """Propagate all pending changes through bronze, silver and gold, writing only affected rows.

    Rerunning a load is always safe. With `resume`, a run that had reached gold is completed with
    its original changes, and anything delivered since is deferred to the next load.
    """
    state = LoadProgress(lake).state()
    if not (resume and any(attempt.run_id == run.run_id for attempt in state.attempts)):
        sync_bronze(feed, lake, run)
    return _propagate_bronze_changes(lake, run, state)


def get_load_metrics(lake: Lake) -> DataFrame:
    """Count current and historical SCD2 versions, fact rows, and the last load's fact inserts."""
    load_history = LoadProgress(lake).additions()
    previous_max_key = load_history.selectExpr(
        "max_by(fact_rows - fact_rows_inserted, entry)"
    ).first()[0]
    conditions = {
        CUSTOMER.table: {
            "current customers": "is_current",
            "historical customers": "!is_current",
        },
        PRODUCT.table: {
            "current products": "is_current",
            "historical products": "!is_current",
        },
        FACT_TABLE: {
            "fact rows": "true",
            "new fact rows": f"sales_key > {previous_max_key or 0}",
        },
    }
    return union_all(
        aggregate_by(
            lake.gold.read(table),
            **{name: f"count_if({predicate})" for name, predicate in metrics.items()},
        ).unpivot([], None, "metric", "value")
        for table, metrics in conditions.items()
    )


def replay_extracts(feed: Feed, lake: Lake, run_id: str) -> DataFrame:
    """Run one gold merge per extract, oldest first, and return the log of all replayed loads.

    Each load uses its extract time as the load time, so dimension history shows when records
    changed rather than when they were loaded. The replay starts after the latest extract of any
    completed load. A regular load that failed after writing to gold is completed first; one that
    wrote nothing to gold is ignored. Each load processes only the rows its extract affects. Bronze
    and silver aren't rewritten for intermediate states that will never be queried; a regular load
    brings them up to date afterwards.
    """
    progress = LoadProgress(lake)
    state = progress.state()
    regular_attempts = [attempt for attempt in state.attempts if not attempt.is_replay]
    if (
        regular_attempts
        and not state.attempts[-1].is_replay
        and progress.has_written_since(regular_attempts[0])
    ):
        _propagate_bronze_changes(
            lake,
            Run(regular_attempts[-1].run_id, regular_attempts[-1].load_time),
            state,
        )
        state = progress.state()

    if extract_times := feed.extract_times(after=state.extracted_at):
        with working_space(lake.spark):
            backlog = Backlog(feed)
            for extracted_at in extract_times:
                inputs = LoadInputs(extracted_at, is_replay=True)
                merge_gold(
                    backlog.changes(extracted_at),
                    lake,
                    Run(run_id, extracted_at),
                    inputs,
                )
    return progress.additions().filter("is_replay").drop("entry", "is_replay")


def _propagate_bronze_changes(
    lake: Lake, run: Run, state: LoadState
) -> dict[str, RowCounts]:
    update_silver(lake, run)
    watermark = get_bronze_watermark(lake, state.extracted_at)
    changes = Silver.changed_since(lake.silver, state.silver_versions)
    return merge_gold(
        changes, lake, run, LoadInputs(watermark, lake.silver.versions(SILVER_TABLES))
    )
