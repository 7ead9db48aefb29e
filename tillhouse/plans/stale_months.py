"""Track the months whose silver sales have changed since the last monthly summary refresh."""

from pyspark.sql import DataFrame

from tillhouse.operators.merge import find_mismatched_rows
from tillhouse.session import create_local_df
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import BOOLEAN, DATE, schema

STALE_MONTHS = "stale_months"

_SCHEMA = schema(month=DATE, is_every_month=BOOLEAN)
_SUMMARY_INPUT_COLUMNS = ["order_id", "order_date_only", "calculated_net_amount"]


class StaleMonthTracker:
    """A silver table of stale months, created with the summary. Loads update it before writing."""

    def __init__(self, lake: Lake):
        self._spark = lake.spark
        self._table = lake.silver[STALE_MONTHS]

    def add(self, old_lines: DataFrame, new_lines: DataFrame) -> None:
        """Mark the old and new months as stale for lines whose summary input columns changed."""
        if self._table.exists():
            changed_lines = find_mismatched_rows(
                new_lines, old_lines, _SUMMARY_INPUT_COLUMNS
            )
            months = changed_lines.selectExpr(
                "trunc(order_date_only, 'month') AS month"
            ).distinct()
            self._table.append(months.to(_SCHEMA))

    def add_all(self) -> None:
        """Mark all months as stale for a full rebuild of silver."""
        if self._table.exists():
            self._table.append(
                create_local_df(self._spark, [{"is_every_month": True}], _SCHEMA)
            )

    def clear(self) -> None:
        """Clear the stale months once the summary is in sync with silver."""
        self._table.replace(create_local_df(self._spark, [], _SCHEMA))

    def condition(self) -> str:
        """Return a stale-month predicate, using `order_date_only` ranges for Parquet pushdown."""
        stale_months = (
            self._table.read().distinct().collect() if self._table.exists() else None
        )
        if stale_months is None or any(row.is_every_month for row in stale_months):
            return "true"
        predicates = (
            (
                f"order_date_only BETWEEN DATE '{row.month}' AND last_day(DATE '{row.month}')"
                if row.month
                else "order_date_only IS NULL"
            )
            for row in stale_months
        )
        return " OR ".join(predicates) or "false"
