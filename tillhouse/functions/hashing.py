"""Row hashes and row comparison for change detection."""

from collections.abc import Iterable


def record_hash(columns: Iterable[str]) -> str:
    """Build the published record hash: SHA-256 of the non-null values joined by '||'."""
    cast_exprs = ", ".join(f"CAST({column} AS STRING)" for column in columns)
    return f"sha2(concat_ws('||', {cast_exprs}), 256)"


def fingerprint(columns: Iterable[str]) -> str:
    """Build the hash that merges use to detect changes between two versions of a record.

    `record_hash` skips nulls, so it cannot detect a value moving into an adjacent null column.
    This hash accounts for null positions and shuffles 8 bytes per row instead of 64.
    """
    return f"xxhash64({', '.join(f'{column}, isnull({column})' for column in columns)})"


def changed_columns(columns: Iterable[str], old: str) -> str:
    """Build a comma-separated list of the columns whose values differ from the `old` struct."""
    diff_exprs = ", ".join(
        f"IF({column} <=> {old}.{column}, NULL, '{column}')" for column in columns
    )
    return f"concat_ws(',', {diff_exprs})"
