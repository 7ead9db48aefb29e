"""Initial load and incremental merge logic for each dimension type.

All types implement three steps. `load` builds the table from a cleaned source table. On incremental
runs, `pending` detects new or changed members and `merge` returns the rows to upsert. Keys are
never reused or reassigned, and merges are idempotent: the same source yields no further changes.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.functions.dates import date_key, timestamp_literal
from tillhouse.functions.text import UNKNOWN_LABEL
from tillhouse.operators.frames import derive_columns, union_all
from tillhouse.operators.history import close_versions
from tillhouse.operators.joins import is_broadcastable, lookup
from tillhouse.operators.merge import with_merge_action
from tillhouse.operators.numbering import (
    compute_range_bounds,
    highest_key,
    add_row_numbers,
)
from tillhouse.operators.ranks import make_row_numberer
from tillhouse.operators.sieve import apply_bloom_filter
from tillhouse.session import create_local_df
from tillhouse.sources.scratch import MaterializedRows

UNKNOWN_KEY = -1


@dataclass(frozen=True, eq=False)
class Dimension(ABC):
    """A gold dimension table loaded from the `source` table. The first column is its key."""

    name: str
    source: str
    schema: StructType
    # Whether a merge can update existing rows, as opposed to being insert-only.
    updates_rows: ClassVar[bool] = False

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def fact_key(self) -> str:
        """The fact table's foreign key column for this dimension."""
        return self.key

    @abstractmethod
    def load(self, source_df: DataFrame, load_time: datetime) -> DataFrame:
        """Build the dimension rows for the initial load."""

    @abstractmethod
    def pending(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Return the members that are new or changed compared with the target table."""

    @abstractmethod
    def merge(
        self, target_df: DataFrame, pending: MaterializedRows, load_time: datetime
    ) -> DataFrame:
        """Return the rows to upsert for the pending members, each tagged with its merge action."""


def build_calendar(orders_df: DataFrame) -> DataFrame:
    """Build one row per day from the first to the last order date, with calendar attributes."""
    date_range = "sequence(min(order_date_only), max(order_date_only))"
    return orders_df.selectExpr(f"explode({date_range}) AS full_date").selectExpr(
        f"{date_key('full_date')} AS date_key",
        "full_date",
        "day(full_date) AS day_number",
        "date_format(full_date, 'EEEE') AS day_name",
        "weekofyear(full_date) AS week_number",
        "month(full_date) AS month_number",
        "date_format(full_date, 'MMMM') AS month_name",
        "quarter(full_date) AS quarter_number",
        "year(full_date) AS year_number",
        "weekday(full_date) >= 5 AS is_weekend",
    )


class CalendarDimension(Dimension):
    """A date dimension with one row per day, keyed by yyyyMMdd. It has no Unknown member."""

    @property
    def fact_key(self) -> str:
        return f"order_{self.key}"

    def load(self, source_df: DataFrame, load_time: datetime) -> DataFrame:
        return build_calendar(source_df).to(self.schema)

    def pending(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        return lookup(build_calendar(source_df), target_df, self.key, "left_anti")

    def merge(
        self, target_df: DataFrame, pending: MaterializedRows, load_time: datetime
    ) -> DataFrame:
        return with_merge_action(pending.rows.to(self.schema), "inserted")


@dataclass(frozen=True, eq=False)
class KeyedDimension(Dimension):
    """A dimension with consecutive surrogate keys and an Unknown member for unmatched facts.

    The second column is the natural key, which joins to `line_column` on the sales lines.
    """

    line_column: str
    unknown: Mapping[str, Any]

    @property
    def natural_key(self) -> str:
        return self.schema.names[1]

    @property
    def is_live(self) -> str:
        """The SQL predicate for each natural key's current row, excluding the Unknown member."""
        return f"{self.key} != {UNKNOWN_KEY}"

    def members(self, source_df: DataFrame) -> DataFrame:
        """Return one row per dimension member in the source."""
        return source_df.filter(f"{self.natural_key} IS NOT NULL")

    def key_map(self, dim_df: DataFrame) -> DataFrame:
        """Return a lookup from each `line_column` value to its current surrogate key."""
        current_df = dim_df.filter(self.is_live)
        return current_df.selectExpr(
            f"{self.natural_key} AS {self.line_column}", self.key
        )

    def load(self, source_df: DataFrame, load_time: datetime) -> DataFrame:
        metadata = {
            self.key: UNKNOWN_KEY,
            "created_at": load_time,
            "updated_at": load_time,
        }
        unknown_df = create_local_df(
            source_df.sparkSession, [{**self.unknown, **metadata}], self.schema
        )
        members_df = self.members(source_df)
        keyed_df = make_row_numberer(members_df, self.natural_key, self.key)(members_df)
        return self._new_rows(keyed_df, load_time).unionByName(unknown_df)

    def pending(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        current_df = target_df.filter(self.is_live)
        return lookup(
            self.members(source_df), current_df, self._compared_on(), "left_anti"
        )

    def merge(
        self, target_df: DataFrame, pending: MaterializedRows, load_time: datetime
    ) -> DataFrame:
        return self._inserted(target_df, pending, load_time)

    def _compared_on(self) -> list[str]:
        return [self.natural_key]

    def _first_values(self, load_time_expr: str) -> dict[str, str]:
        return {"created_at": load_time_expr, "updated_at": load_time_expr}

    def _new_rows(self, keyed_df: DataFrame, load_time: datetime) -> DataFrame:
        return derive_columns(
            keyed_df, **self._first_values(timestamp_literal(load_time))
        ).to(self.schema)

    def _inserted(
        self,
        target_df: DataFrame,
        pending: MaterializedRows,
        load_time: datetime,
        needs_key: str = "true",
    ) -> DataFrame:
        keyed_df = add_row_numbers(
            pending.rows.filter(needs_key).drop(self.key),
            self.natural_key,
            self.key,
            after=highest_key(target_df, self.key),
            cuts=compute_range_bounds(pending.rows, self.natural_key, pending.size),
        )
        return with_merge_action(self._new_rows(keyed_df, load_time), "inserted")


@dataclass(frozen=True, eq=False)
class LabelDimension(KeyedDimension):
    """An insert-only dimension built from the distinct values of an order column.

    `flags` takes the label column's name and returns SQL expressions for additional columns.
    """

    flags: Callable[[str], Mapping[str, str]] | None = None

    def members(self, source_df: DataFrame) -> DataFrame:
        labels_df = (
            source_df.selectExpr(f"{self.line_column} AS {self.natural_key}")
            .filter(f"{self.natural_key} != '{UNKNOWN_LABEL}'")
            .distinct()
        )
        return (
            derive_columns(labels_df, **self.flags(self.natural_key))
            if self.flags
            else labels_df
        )


class SCD2Dimension(KeyedDimension):
    """SCD Type 2: a change expires the current version and inserts one with a new surrogate key."""

    updates_rows = True

    @property
    def is_live(self) -> str:
        return f"is_current AND {super().is_live}"

    def merge(
        self, target_df: DataFrame, pending: MaterializedRows, load_time: datetime
    ) -> DataFrame:
        candidates_df = (
            target_df
            if is_broadcastable(target_df)
            else apply_bloom_filter(target_df, pending, self.natural_key)
        )
        expired_df = close_versions(
            candidates_df, pending.rows, self.natural_key, load_time, self.is_live
        )
        return union_all([self._inserted(target_df, pending, load_time), expired_df])

    def _compared_on(self) -> list[str]:
        return [self.natural_key, "fingerprint"]

    def _first_values(self, load_time_expr: str) -> dict[str, str]:
        scd_columns = {
            "effective_from": load_time_expr,
            "effective_to": "NULL",
            "is_current": "true",
        }
        return super()._first_values(load_time_expr) | scd_columns


@dataclass(frozen=True, eq=False)
class SCD1Dimension(KeyedDimension):
    """SCD Type 1: a change overwrites the member's attributes and keeps its surrogate key.

    `null_equivalents` maps each tracked attribute to the SQL literal that replaces null when
    comparing for changes.
    """

    null_equivalents: Mapping[str, str]
    updates_rows = True

    def pending(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        tracked_exprs = ", ".join(
            f"coalesce({name}, {default})"
            for name, default in self.null_equivalents.items()
        )
        current_df = target_df.filter(self.is_live).selectExpr(
            self.natural_key,
            self.key,
            "created_at",
            f"struct({tracked_exprs}) AS loaded",
        )
        joined_df = lookup(self.members(source_df), current_df, self.natural_key)
        return joined_df.filter(f"NOT loaded <=> struct({tracked_exprs})").drop(
            "loaded"
        )

    def merge(
        self, target_df: DataFrame, pending: MaterializedRows, load_time: datetime
    ) -> DataFrame:
        matched_df = pending.rows.filter(f"{self.key} IS NOT NULL")
        return union_all(
            [
                with_merge_action(
                    derive_columns(
                        matched_df, updated_at=timestamp_literal(load_time)
                    ).to(self.schema),
                    "updated",
                ),
                self._inserted(
                    target_df, pending, load_time, needs_key=f"{self.key} IS NULL"
                ),
            ]
        )
