"""Audit logging for ETL runs, stages and steps."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillhouse.functions.dates import timestamp_literal
from tillhouse.session import run_in_parallel, create_local_df
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import BIGINT, STRING, TIMESTAMP, schema
from tillhouse.sources.tables import RowCounts

SUCCESS = "SUCCESS"
FAILED = "FAILED"

RUN_LOG = "etl_run_log"
RUN_LOG_SCHEMA = schema(
    run_id=STRING,
    process_name=STRING,
    layer_name=STRING,
    target_table=STRING,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    status=STRING,
    rows_inserted=BIGINT,
    rows_updated=BIGINT,
    rows_deleted=BIGINT,
    error_message=STRING,
    created_at=TIMESTAMP,
)

Step = Callable[[], RowCounts]


@dataclass(frozen=True)
class Run:
    """The run id and shop-local load time added to a run's output, stable across task retries."""

    run_id: str = field(default_factory=lambda: str(uuid4()))
    load_time: datetime = field(default_factory=datetime.now)

    def __post_init__(self) -> None:
        if self.load_time.tzinfo is not None:
            raise ValueError("load_time is shop time and must not carry a time zone")

    def stamp(self, df: DataFrame, time_column: str, id_column: str) -> DataFrame:
        """Add the load time and run id as audit columns with the given names."""
        return df.withColumns(
            {
                time_column: expr(timestamp_literal(self.load_time)),
                id_column: lit(self.run_id),
            }
        )


class Stage:
    """Context manager that runs a job's steps and writes one log entry per step on exit.

    A failure between steps is also logged, without a target table.
    """

    def __init__(self, lake: Lake, run: Run, process: str, layer: str):
        self.counts: dict[str, RowCounts] = {}
        self._lake = lake
        self._heading = {
            "run_id": run.run_id,
            "process_name": process,
            "layer_name": layer,
        }
        self._started = datetime.now()
        self._entries: list[dict] = []

    def __enter__(self) -> "Stage":
        return self

    def __exit__(
        self, exc_type: type | None, exc_value: BaseException | None, traceback: object
    ) -> None:
        if exc_value and all(entry["status"] == SUCCESS for entry in self._entries):
            self._record(None, self._started, exc_value)
        entries = [entry | {"created_at": datetime.now()} for entry in self._entries]
        log_df = create_local_df(self._lake.spark, entries, RUN_LOG_SCHEMA)
        self._lake.audit[RUN_LOG].append(log_df.coalesce(1))

    def step(self, target_table: str, step: Step) -> None:
        """Run the step that writes `target_table`, logging and re-raising any failure."""
        start_time = datetime.now()
        try:
            self.counts[target_table] = step()
        except Exception as error:
            self._record(target_table, start_time, error)
            raise
        self._record(target_table, start_time, self.counts[target_table])

    def steps(self, steps: Mapping[str, Step]) -> None:
        """Run independent steps in parallel."""
        run_in_parallel(
            self._lake.spark, (partial(self.step, *item) for item in steps.items())
        )

    def _record(
        self,
        target_table: str | None,
        start_time: datetime,
        outcome: RowCounts | BaseException,
    ) -> None:
        entry = {
            "target_table": target_table,
            "start_time": start_time,
            "end_time": datetime.now(),
        }
        if isinstance(outcome, RowCounts):
            entry |= {
                f"rows_{action}": count for action, count in outcome._asdict().items()
            }
            entry |= {"status": SUCCESS}
        else:
            entry |= {
                "status": FAILED,
                "error_message": f"{type(outcome).__name__}: {outcome}",
            }
        self._entries.append(self._heading | entry)


def read_run_log(lake: Lake, run: Run, process: str | None = None) -> DataFrame:
    """Return a run's log entries, optionally filtered by process."""
    entries = lake.audit.read(RUN_LOG).filter(col("run_id") == run.run_id)
    return entries.filter(col("process_name") == process) if process else entries
