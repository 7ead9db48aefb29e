"""Look up queries by name, along with the reference SQL for their expected results."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    changes,
    gold,
    loads,
    maintenance,
    models,
    quality,
    reports,
    silver,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loads,
    silver,
    gold,
    changes,
    maintenance,
    quality,
    reports,
    models,
    streams,
)
_SQL_FOLDER = resources.files("tillhouse.queries") / "sql"


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_expected_sql(query: Query) -> str | None:
    """Return the DuckDB SQL for a query's expected result, or None if the result is an estimate.

    The SQL reads views named after the source files. It implements the business rules as literally
    as possible and shares no code with the query.
    """
    sql_file = (
        _SQL_FOLDER / query.__module__.rpartition(".")[2] / f"{query.__name__}.sql"
    )
    return (
        with_definitions(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_definitions(statement: str) -> str:
    """Prepend the shared definitions in `sql/definitions.sql` to a SELECT statement."""
    definitions = (_SQL_FOLDER / "definitions.sql").read_text(encoding="utf-8")
    return f"{definitions}SELECT * FROM (\n{statement})"
