"""Temporary pipeline environment for running queries."""

from datetime import datetime

from pyspark.sql import SparkSession

from tillhouse.plans.audit import Run
from tillhouse.plans.bronze import load_bronze
from tillhouse.plans.gold import load_gold, load_gold_from_stored_silver, merge_gold
from tillhouse.plans.incremental import load_increment
from tillhouse.plans.silver import build_silver
from tillhouse.session import configure_session, tune_shuffle_partitions
from tillhouse.silver.view import Silver
from tillhouse.sources.feed import Feed
from tillhouse.sources.lake import Lake

SNAPSHOT_TIME = datetime(2026, 1, 1)
INCREMENT_TIME = datetime(2026, 3, 1)


class Trial:
    """A sandbox with a feed, an empty temporary lake, and initial and incremental load runs."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.feed = open_feed(spark, source_dir)
        self.lake = Lake.temporary(spark)
        self.first_run = Run(load_time=SNAPSHOT_TIME)
        self.later_run = Run(load_time=INCREMENT_TIME)
        self.snapshot = Silver.from_raw(self.feed.snapshot)
        self.current = Silver.from_raw(self.feed.current)

    def with_gold(self, clustered: bool = False) -> "Trial":
        """Load gold directly from the snapshot, for jobs that read neither bronze nor silver."""
        load_gold(self.snapshot, self.lake, self.first_run, clustered)
        return self

    def with_silver(self) -> "Trial":
        """Load the snapshot into bronze and build silver from it."""
        load_bronze(self.feed, self.lake, self.first_run)
        build_silver(self.lake, self.first_run)
        return self

    def with_all_layers(self) -> "Trial":
        """Run the initial load for bronze, silver and gold."""
        load_gold_from_stored_silver(
            self.with_silver().lake, self.first_run, clustered=False
        )
        return self

    def with_increment(self) -> "Trial":
        """Run `with_all_layers`, followed by one incremental load of all extracts."""
        load_increment(self.feed, self.with_all_layers().lake, self.later_run)
        return self

    def with_priced_lines(self) -> "Trial":
        """Price the current lines once, for jobs that reuse them after a merge."""
        self.current = self.current.priced_once()
        return self

    def with_merged_gold(self) -> "Trial":
        """Build the same gold tables as `with_increment` without writing bronze or silver."""
        merge_gold(self.current, self.with_gold().lake, self.later_run)
        return self


def open_feed(spark: SparkSession, source_dir: str) -> Feed:
    """Open the feed, configure adaptive execution and tune shuffle partitions to the feed size."""
    feed = Feed(configure_session(spark), source_dir)
    tune_shuffle_partitions(spark, feed.size())
    return feed


def snapshot(spark: SparkSession, source_dir: str) -> Silver:
    """Return a view of the snapshot, cleaned and priced on demand, for read-only queries."""
    return Silver.from_raw(open_feed(spark, source_dir).snapshot)
