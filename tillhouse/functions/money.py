"""Exact decimal arithmetic for monetary amounts."""


def percent_of(amount: str, percentage: str) -> str:
    """Calculate a percentage of an amount, rounded to cents with ties away from zero (HALF_UP)."""
    return f"CAST({amount} * ({percentage}) * 0.01 AS DECIMAL(18, 2))"


def total(amount: str) -> str:
    """Sum an amount, returning null if all values are null."""
    return f"CAST(sum({amount}) AS DECIMAL(28, 2))"


def sum_or_zero(amount: str) -> str:
    """Sum an amount, returning zero if all values are null."""
    return f"coalesce({total(amount)}, 0)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is zero."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
