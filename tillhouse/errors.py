"""Exceptions for operational failures that require user action, as opposed to bugs."""


class MartError(Exception):
    """Base class for errors that the CLI reports as a one-line message."""


class MissingSourceError(MartError):
    """Raised when source tables are missing or unreadable. `tables` lists all affected tables."""

    def __init__(self, location: str, tables: list[str]):
        super().__init__(
            f"Source tables missing or unreadable in {location}: {', '.join(tables)}"
        )
        self.tables = tables


class MissingTableError(MartError):
    """Raised when a job requires a table that no upstream job has written."""


class RequiredColumnError(MartError):
    """Raised when a write contains a null in a required `column`. The table is left unchanged."""

    def __init__(self, location: str, column: str):
        super().__init__(
            f"Write to {location} refused: the required column {column} has a null"
        )
        self.column = column


class UnknownAttributeError(MartError):
    """Raised when measures are grouped by an attribute that is not a dimension column."""


class QualityGateError(MartError):
    """Raised when quality gate rules fail, after the results have been persisted.

    `failures` maps each failed rule to its failure count.
    """

    def __init__(self, failures: dict[str, int]):
        details = ", ".join(
            f"{rule} ({count})" for rule, count in sorted(failures.items())
        )
        super().__init__(f"{len(failures)} quality rule(s) failed: {details}")
        self.failures = failures
