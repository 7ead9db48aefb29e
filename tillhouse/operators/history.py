"""Version history for type 2 slowly changing dimensions (SCD2)."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.frames import derive_columns
from tillhouse.operators.joins import lookup
from tillhouse.operators.merge import with_merge_action


def close_versions(
    history: DataFrame,
    superseded: DataFrame,
    key: str,
    end_time: datetime,
    open_condition: str = "is_current",
) -> DataFrame:
    """Return the open version of each key in `superseded`, end-dated and marked as updated."""
    to_close = lookup(history.filter(open_condition), superseded, key, "left_semi")
    closed = derive_columns(
        to_close,
        effective_to=timestamp_literal(end_time),
        is_current="false",
        updated_at=timestamp_literal(end_time),
    )
    return with_merge_action(closed, "updated")


def versions(
    snapshots: DataFrame, key: str, time_column: str, tracked_column: str
) -> DataFrame:
    """Convert successive snapshots of each record into versions with validity intervals.

    A snapshot starts a version if it is the first or its `tracked_column` differs from the previous
    one. A null in `time_column` means an unbounded start. Duplicates are dropped before the window,
    leaving at most one row per key per extract.
    """
    window = f"OVER (PARTITION BY {key} ORDER BY {time_column} NULLS FIRST)"
    is_first = f"row_number() {window} = 1"
    changes = derive_columns(
        snapshots.distinct(),
        opens=f"{is_first} OR NOT {tracked_column} <=> lag({tracked_column}) {window}",
    ).filter("opens")
    return derive_columns(
        changes,
        version_number=f"row_number() {window}",
        effective_from=time_column,
        effective_to=f"lead({time_column}) {window}",
        is_current=f"lead({time_column}) {window} IS NULL",
    ).drop("opens", time_column)


def valid_at(as_of: str) -> str:
    """Build a predicate for versions valid at `as_of`. Null matches the version with no start."""
    has_started = f"effective_from IS NULL OR effective_from <= {as_of}"
    return f"({has_started}) AND (effective_to <= {as_of}) IS NOT TRUE"


def join_as_of(df: DataFrame, history: DataFrame, key: str, as_of: str) -> DataFrame:
    """Left join each row to the version of its key that was valid at `as_of`."""
    join_condition = expr(f"{key} = version_of AND {valid_at(as_of)}")
    return lookup(
        df, history.withColumnRenamed(key, "version_of"), join_condition
    ).drop("version_of")
