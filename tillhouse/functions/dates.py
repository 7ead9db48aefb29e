"""Date expressions. Timestamps are naive store-local time, regardless of the session time zone."""

from datetime import datetime


def date_key(date_expr: str) -> str:
    """Return an expression that converts a date to an integer yyyyMMdd key."""
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def timestamp_literal(timestamp: datetime) -> str:
    """Return a TIMESTAMP_NTZ literal for a naive datetime."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"
