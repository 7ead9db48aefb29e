"""Track gold load progress so that incremental loads and replays skip data already processed."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import MapType

from tillhouse.gold.model import GOLD_TABLES, SCD2_DIMENSIONS
from tillhouse.operators.frames import aggregate_by, union_all
from tillhouse.plans.audit import Run
from tillhouse.session import create_local_df
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import BIGINT, BOOLEAN, STRING, TIMESTAMP, schema

LOAD_PROGRESS = "load_progress"

_ADDED_COUNT_COLUMNS = {d.key: f"{d.name}_versions" for d in SCD2_DIMENSIONS}
_ADDED_COUNT_COLUMNS["sales_key"] = "fact_rows_inserted"
_SCHEMA = schema(
    entry=BIGINT,
    is_finished=BOOLEAN,
    run_id=STRING,
    load_time=TIMESTAMP,
    extracted_at=TIMESTAMP,
    is_replay=BOOLEAN,
    silver_versions=MapType(STRING, BIGINT),
    gold_writes=BIGINT,
    **dict.fromkeys(_ADDED_COUNT_COLUMNS, BIGINT),
)


class LoadInputs(NamedTuple):
    """The inputs of a load: its extract watermark, silver table versions and replay flag."""

    extracted_at: datetime | None = None
    silver_versions: dict[str, int] | None = None
    is_replay: bool = False


class LoadState(NamedTuple):
    """The watermark and silver versions of completed loads, and any unfinished attempts since."""

    extracted_at: datetime | None
    silver_versions: dict[str, int]
    attempts: list[Row]


class LoadProgress:
    """A gold control table that logs the start and end of each load since the initial load.

    An end entry stores the maximum surrogate keys. Keys are contiguous, so the difference between
    two entries is the number of rows a load inserted, even if it took several attempts.
    """

    def __init__(self, lake: Lake):
        self._lake = lake
        self._table = lake.gold[LOAD_PROGRESS]

    def state(self) -> LoadState:
        """Return the state that the next load starts from."""
        last_finished_entry = "max(IF(is_finished, entry, 0))"
        extracted_at, versions, attempts = aggregate_by(
            self._rows(),
            extracted_at="max(extracted_at) FILTER (WHERE is_finished)",
            versions="max_by(silver_versions, entry) FILTER (WHERE is_finished AND NOT is_replay)",
            attempts=f"filter(collect_list(struct(*)), row -> row.entry > {last_finished_entry})",
        ).first()
        return LoadState(
            extracted_at, versions or {}, sorted(attempts, key=lambda row: row.entry)
        )

    def has_written_since(self, attempt: Row) -> bool:
        """Return whether any gold table has changed since `attempt` started."""
        return self._gold_writes() != attempt.gold_writes

    def additions(self) -> DataFrame:
        """Count the SCD2 versions and fact rows each completed load inserted, in `entry` order."""
        window = "OVER (PARTITION BY is_finished ORDER BY entry)"
        count_exprs = (
            f"{key} - lag({key}, 1, 0) {window} AS {name}"
            for key, name in _ADDED_COUNT_COLUMNS.items()
        )
        finished_loads = self._rows().filter("is_finished")
        return finished_loads.selectExpr(
            "entry",
            "is_replay",
            "extracted_at",
            *count_exprs,
            "sales_key AS fact_rows",
            "run_id",
        )

    def reset(self) -> None:
        """Clear the load history before a full reload of gold."""
        if self._table.exists():
            self._table.replace(self._entries())

    def start(self, run: Run, inputs: LoadInputs) -> None:
        """Record the start of a load, before it writes."""
        self._add(run, inputs, is_finished=False, gold_writes=self._gold_writes())

    def finish(self, run: Run, inputs: LoadInputs, **max_keys: int) -> None:
        """Record a completed load, looking up any maximum dimension keys not in `max_keys`."""
        missing_dimensions = [d for d in SCD2_DIMENSIONS if d.key not in max_keys]
        if missing_dimensions:
            dimensions_df = union_all(
                self._lake.gold[d.table].read_unreconciled() for d in missing_dimensions
            )
            max_key_exprs = {
                d.key: f"greatest(max({d.key}), 0)" for d in missing_dimensions
            }
            max_keys |= aggregate_by(dimensions_df, **max_key_exprs).first().asDict()
        self._add(run, inputs, is_finished=True, **max_keys)

    def _add(self, run: Run, inputs: LoadInputs, **fields: int) -> None:
        entry = {
            "entry": self._table.version() + 1,
            **vars(run),
            **inputs._asdict(),
            **fields,
        }
        self._table.append(self._entries(entry))

    def _gold_writes(self) -> int:
        return sum(self._lake.gold.versions(GOLD_TABLES).values())

    def _rows(self) -> DataFrame:
        return self._table.read() if self._table.exists() else self._entries()

    def _entries(self, *entries: dict) -> DataFrame:
        return create_local_df(self._lake.spark, entries, _SCHEMA)
