"""Shared micro-batch utilities for the streaming jobs.

Change extracts may arrive arbitrarily late and must not be dropped, so a watermark cannot be used
to evict state from Spark's state store. The jobs persist their state in tables instead. Each
micro-batch writes only the affected rows under its batch ID, which makes replays after a failure
idempotent: tables that already committed the batch skip it. Joins in a micro-batch also get
adaptive skew handling, which stateful streaming operators lack.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.frames import aggregate_by
from tillhouse.operators.merge import get_latest_records
from tillhouse.session import create_local_df
from tillhouse.sources.tables import Table

# Sentinel extract time that sorts snapshot rows before every change.
MIN_EXTRACT_TIME = timestamp_literal(datetime.min)


def start(
    stream: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that processes available files and stops, or polls at `trigger_interval` if set.

    The checkpoint is stored in the table's directory, since neither is usable without the other.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{table.location}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def seed_table(table: Table, rows: DataFrame) -> None:
    """Initialize the table with `rows` if it does not already exist."""
    if not table.exists():
        table.replace(rows)


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the stream's schema."""
    return create_local_df(stream.sparkSession, [], stream.schema)


def filter_extracted_since(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return stored rows at or after the batch's earliest extract, using Parquet data skipping."""
    return stored_df.filter(
        col("extracted_at") >= batch_df.selectExpr("min(extracted_at)").scalar()
    )


def filter_newer_than_stored(
    batch_df: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Return the batch's latest record per key, unless the stored record is at least as recent."""
    stored_times = filter_extracted_since(stored_df, batch_df).selectExpr(
        key, "extracted_at AS held_since"
    )
    joined_df = get_latest_records(batch_df, key, "extracted_at").join(
        stored_times, key, "left"
    )
    return joined_df.filter("(held_since >= extracted_at) IS NOT TRUE").drop(
        "held_since"
    )


def add_to_totals(
    table: Table, batch_totals: DataFrame, group_cols: Sequence[str], batch_id: int
) -> None:
    """Add a batch's totals to a small table of running totals with the same columns."""
    sum_exprs = {
        name: f"sum({name})" for name in batch_totals.columns if name not in group_cols
    }
    stored_df = table.read()
    table.replace(
        aggregate_by(batch_totals.unionByName(stored_df), group_cols, **sum_exprs).to(
            stored_df.schema
        ),
        batch_id,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a micro-batch and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
