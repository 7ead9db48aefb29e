"""CLI with one subcommand per job, for use from a shell, `spark-submit` or a scheduler."""

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.errors import MartError
from tillhouse.gold.measures import evaluate_measures
from tillhouse.gold.model import FACT_TABLE, GOLD_TABLES
from tillhouse.models import forecast, loss_risk, segments, uplift
from tillhouse.plans import (
    bronze,
    edits,
    gold,
    incremental,
    maintenance,
    quality,
    workflow,
)
from tillhouse.plans.audit import Run
from tillhouse.plans.publish import publish_model
from tillhouse.plans.setup import set_up
from tillhouse.plans.silver import build_silver
from tillhouse.quality import integrity
from tillhouse.queries.catalog import get_all_queries
from tillhouse.reports import baskets, cohorts, estimates, products, sales
from tillhouse.session import configure_session, tune_shuffle_partitions
from tillhouse.silver.view import Silver
from tillhouse.sources.feed import Feed
from tillhouse.sources.lake import LAYER_NAMES, Lake
from tillhouse.sources.schemas import SOURCE_TABLES
from tillhouse.streaming import landing, pricing, records

REPORTS = {
    report.__name__: report
    for report in (
        sales.channel_totals,
        sales.monthly_channel_kpi,
        sales.net_sales_by_day,
        sales.net_sales_by_region,
        sales.channel_revenue_share,
        sales.cancelled_returned_orders,
        sales.customer_sales_summary,
        sales.promotion_impact,
        sales.source_discount_reconciliation,
        products.net_sales_by_product_rollup,
        products.sales_measures_cube,
        products.top_products,
        products.top_categories,
        baskets.product_affinity,
        cohorts.cohort_retention,
        estimates.distinct_orders,
        estimates.order_value_quantiles,
        estimates.frequent_products,
        forecast.forecast,
        forecast.backtest,
        uplift.promotion_uplift,
        loss_risk.score_recent_orders,
        segments.segment_customers,
    )
}
MAX_DISPLAY_ROWS = 50

_OPTIONS: dict[str, dict[str, Any]] = {
    "--source": {"required": True, "help": "folder with the src_ and chg_ tables"},
    "--lake": {"required": True, "help": "folder that holds the four layers"},
    **{
        f"--{name}": {"help": f"place the {name} layer elsewhere"}
        for name in LAYER_NAMES
    },
    "--run-id": {"help": "default: a new UUID"},
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "shop time of the load; default: now",
    },
    "--snapshot-time": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "shop time at which the snapshot was taken",
    },
    "--source-batch": {
        "default": bronze.INITIAL_BATCH,
        "help": "name stamped on the rows",
    },
    "--resume": {
        "action": "store_true",
        "help": "finish this run without taking newer changes",
    },
    "--report-only": {
        "action": "store_true",
        "help": "don't fail on failed quality rules",
    },
    "--database": {"help": "also create views in this database of Spark's catalog"},
    "--by": {
        "nargs": "*",
        "default": (),
        "help": "attributes such as dim_product.brand",
    },
    "--table": {"choices": SOURCE_TABLES, "default": "order_items"},
    "--factor": {
        "type": Decimal,
        "required": True,
        "help": "e.g. 1.10 for ten percent more",
    },
    "--interval": {
        "help": "keep polling at this pace, e.g. '1 minute'; default: stop when done"
    },
    "--files-per-batch": {"type": int, "help": "most files that one micro-batch takes"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "query": {
        "choices": get_all_queries(),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "report": {"choices": REPORTS, "metavar": "NAME", "help": "one of %(choices)s"},
}
_LAKE_OPTIONS = (
    "--lake",
    *(f"--{name}" for name in LAYER_NAMES),
    "--run-id",
    "--load-time",
)
_LOAD_OPTIONS = ("--source", *_LAKE_OPTIONS)
_STREAM_OPTIONS = (*_LOAD_OPTIONS, "--interval", "--files-per-batch")


class Context:
    """Parsed CLI options and the job dependencies lazily built from them."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    @cached_property
    def feed(self) -> Feed:
        feed = Feed(self.spark, self.options.source, **self._given("files_per_batch"))
        tune_shuffle_partitions(self.spark, feed.size())
        return feed

    @cached_property
    def lake(self) -> Lake:
        return Lake.under(self.spark, self.options.lake, **self._given(*LAYER_NAMES))

    @cached_property
    def run(self) -> Run:
        return Run(**self._given("run_id", "load_time"))

    @cached_property
    def silver(self) -> Silver:
        return Silver.stored(self.lake.silver)

    def _given(self, *names: str) -> dict[str, Any]:
        return {
            name: value
            for name in names
            if (value := getattr(self.options, name, None))
        }


class Command(NamedTuple):
    """A subcommand's help text, accepted options and handler."""

    summary: str
    options: Sequence[str]
    call: Callable[[Context], Any]


COMMANDS = {
    "set-up": Command(
        "create the layers and check the sources",
        _LOAD_OPTIONS,
        lambda c: set_up(c.feed, c.lake, c.run),
    ),
    "load-bronze": Command(
        "copy the snapshot into bronze",
        (*_LOAD_OPTIONS, "--source-batch"),
        lambda c: bronze.load_bronze(c.feed, c.lake, c.run, c.options.source_batch),
    ),
    "build-silver": Command(
        "rebuild silver from bronze",
        _LAKE_OPTIONS,
        lambda c: build_silver(c.lake, c.run),
    ),
    "create-gold": Command(
        "replace the star schema with an empty one",
        _LAKE_OPTIONS,
        lambda c: gold.create_gold(c.lake, c.run),
    ),
    "load-gold": Command(
        "replace the star schema from silver",
        _LAKE_OPTIONS,
        lambda c: gold.load_gold_from_stored_silver(c.lake, c.run),
    ),
    "initial-load": Command(
        "set up, then load bronze, silver and gold",
        _LOAD_OPTIONS,
        lambda c: workflow.initial_load(c.feed, c.lake, c.run),
    ),
    "sync-bronze": Command(
        "merge the changes into bronze",
        _LOAD_OPTIONS,
        lambda c: bronze.sync_bronze(c.feed, c.lake, c.run),
    ),
    "incremental-load": Command(
        "carry the changes through bronze and silver into gold",
        (*_LOAD_OPTIONS, "--resume"),
        lambda c: incremental.load_increment(c.feed, c.lake, c.run, c.options.resume),
    ),
    "catch-up": Command(
        "run one load per extract of a backlog",
        _LOAD_OPTIONS,
        lambda c: workflow.catch_up(c.feed, c.lake, c.run),
    ),
    "check-quality": Command(
        "run the gate rules on gold",
        (*_LAKE_OPTIONS, "--report-only"),
        lambda c: quality.check_quality(
            c.lake, c.run, enforce=not c.options.report_only
        ),
    ),
    "quality-summary": Command(
        "show the stored gate results of the given run, or of all",
        _LAKE_OPTIONS,
        lambda c: quality.quality_summary(c.lake, c.options.run_id),
    ),
    "check-catalogue": Command(
        "run the catalogue rules on gold",
        _LAKE_OPTIONS,
        lambda c: quality.check_catalogue(c.lake, c.run),
    ),
    "check-keys": Command(
        "check the primary keys of the gold tables",
        _LAKE_OPTIONS,
        lambda c: integrity.key_uniqueness(
            {name: c.lake.gold.read(name) for name in GOLD_TABLES}
        ),
    ),
    "check-relationships": Command(
        "check the fact's foreign keys",
        _LAKE_OPTIONS,
        lambda c: integrity.referential_integrity(c.lake.gold.read),
    ),
    "list-failed-lines": Command(
        "store the lines that break a gate rule",
        _LAKE_OPTIONS,
        lambda c: quality.store_failed_lines(
            c.lake.gold.read(FACT_TABLE), c.lake, c.run
        ),
    ),
    "publish": Command(
        "publish the star schema for reporting tools",
        (*_LAKE_OPTIONS, "--database"),
        lambda c: publish_model(c.lake, c.run, c.options.database),
    ),
    "run-all": Command(
        "initial load, incremental load, quality checks and publication",
        (*_LOAD_OPTIONS, "--snapshot-time", "--report-only"),
        lambda c: workflow.run_mart(
            c.feed, c.lake, c.run, c.options.snapshot_time, not c.options.report_only
        ),
    ),
    "measures": Command(
        "evaluate the sales measures on gold",
        (*_LAKE_OPTIONS, "--by", "--output"),
        lambda c: evaluate_measures(c.lake.gold.read, c.options.by),
    ),
    "report": Command(
        "run a report or a model on stored silver",
        ("report", *_LAKE_OPTIONS, "--output"),
        lambda c: REPORTS[c.options.report](c.silver),
    ),
    "optimize": Command(
        "rewrite gold for selective reads",
        _LAKE_OPTIONS,
        lambda c: maintenance.optimize_layout(c.lake, c.run),
    ),
    "list-expirable": Command(
        "list the folders that may be deleted",
        _LAKE_OPTIONS,
        lambda c: maintenance.expirable_folders(c.lake),
    ),
    "repair-late-members": Command(
        "re-point sales whose customer, product or store came late",
        _LOAD_OPTIONS,
        lambda c: maintenance.repair_late_members(c.feed, c.lake, c.run),
    ),
    "repair-drift": Command(
        "refresh the amounts that merges don't watch",
        _LAKE_OPTIONS,
        lambda c: maintenance.repair_drift(c.silver, c.lake, c.run),
    ),
    "refresh-monthly-sales": Command(
        "update the stored monthly summary",
        _LAKE_OPTIONS,
        lambda c: maintenance.refresh_monthly_sales(c.lake, c.run),
    ),
    "reprice-products": Command(
        "multiply the list price of active products in bronze",
        (*_LAKE_OPTIONS, "--factor", "--output"),
        lambda c: edits.reprice_active_products(c.lake, c.run, c.options.factor),
    ),
    "purge-cancelled": Command(
        "delete cancelled orders and their lines from bronze",
        _LAKE_OPTIONS,
        lambda c: edits.purge_cancelled_orders(c.lake, c.run),
    ),
    "recompute-totals": Command(
        "set each bronze order's total to the sum of its lines",
        (*_LAKE_OPTIONS, "--output"),
        lambda c: edits.recompute_order_totals(
            c.lake.bronze.read("order_items"), c.lake, c.run
        ),
    ),
    "backfill-edit-times": Command(
        "give bronze rows without an edit time that of the snapshot",
        (*_LAKE_OPTIONS, "--table", "--snapshot-time"),
        lambda c: edits.backfill_source_updated_at(
            c.lake, c.run, c.options.table, c.options.snapshot_time
        ),
    ),
    "stream-changes": Command(
        "land a table's changes in bronze exactly once",
        (*_STREAM_OPTIONS, "--table", "--snapshot-time"),
        lambda c: landing.ingest_changes(
            c.feed,
            c.lake,
            c.run.run_id,
            c.options.table,
            c.options.snapshot_time,
            c.options.interval,
        ),
    ),
    "stream-quality": Command(
        "quarantine bad order line changes",
        _STREAM_OPTIONS,
        lambda c: landing.monitor_order_items(c.feed, c.lake, c.options.interval),
    ),
    "stream-orders": Command(
        "keep the cleaned orders current",
        _STREAM_OPTIONS,
        lambda c: records.upsert_orders(c.feed, c.lake, c.options.interval),
    ),
    "stream-customers": Command(
        "keep the full history of customers",
        (*_STREAM_OPTIONS, "--snapshot-time"),
        lambda c: records.track_customer_history(
            c.feed, c.lake, c.options.snapshot_time, c.options.interval
        ),
    ),
    "stream-prices": Command(
        "match and price changed order lines",
        _STREAM_OPTIONS,
        lambda c: pricing.price_changed_lines(c.feed, c.lake, c.options.interval),
    ),
    "stream-daily-sales": Command(
        "keep daily sales by channel",
        _STREAM_OPTIONS,
        lambda c: pricing.aggregate_daily_sales(c.feed, c.lake, c.options.interval),
    ),
    "query": Command(
        "run one query on the source files, keeping no tables",
        ("query", "--source", "--output"),
        lambda c: get_all_queries()[c.options.query](c.spark, c.options.source),
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job. Exit with a non-zero status if it fails."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tillhouse {options.command}").getOrCreate()
    configure_session(spark, options.partition_size)
    try:
        result = COMMANDS[options.command].call(Context(spark, options))
    except MartError as error:
        raise SystemExit(f"tillhouse: {error}") from error
    _handle_result(result, getattr(options, "output", None))


def _handle_result(result: Any, output_path: str | None) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.orderBy(result.columns).show(MAX_DISPLAY_ROWS, truncate=False)
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif isinstance(result, dict):
        for table, counts in sorted(result.items()):
            print(f"{table}: {counts.inserted} inserted, {counts.updated} updated")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run the sales mart's jobs."
    )
    parser.add_argument("--partition-size", help="shuffle size per task, e.g. 8m")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.summary, description=command.summary
        )
        for option in command.options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
