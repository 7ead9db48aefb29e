"""Text normalisation. Trimming removes only ASCII spaces, not tabs or non-breaking spaces."""

UNKNOWN_LABEL = "unknown"


def code(column: str) -> str:
    """Trim an identifier, preserving its case."""
    return f"trim({column})"


def label(column: str) -> str:
    """Trim and lowercase a categorical value for comparison and grouping."""
    return f"lower(trim({column}))"


def title(column: str) -> str:
    """Trim a display name and capitalise each space-separated word."""
    return f"initcap(trim({column}))"


def coalesce_unknown(column: str) -> str:
    """Replace nulls in a cleaned label column with 'unknown' for reporting."""
    return f"coalesce({column}, '{UNKNOWN_LABEL}')"
