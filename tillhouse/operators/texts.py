"""Pack several short string columns into one to reduce shuffle size.

Each string in a shuffled row has its own offset, length and padding. For labels and names, this
overhead is larger than the string itself, even after compression.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

PACKED_COLUMN = "packed_texts"

_SEPARATOR = "\x1f"
# Encodes null on its own, a literal escape character before 0, and a literal separator before 1.
_ESCAPE = "\x1b"


def pack_string_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the given string columns with a single delimited column, `PACKED_COLUMN`."""
    escaped = (
        f"coalesce(replace(replace({name}, '{_ESCAPE}', '{_ESCAPE}0'),"
        f" '{_SEPARATOR}', '{_ESCAPE}1'), '{_ESCAPE}')"
        for name in columns
    )
    packed = f"concat_ws('{_SEPARATOR}', {', '.join(escaped)}) AS {PACKED_COLUMN}"
    return df.selectExpr("*", packed).drop(*columns)


def unpack_string_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reverse `pack_string_columns`, restoring the original strings and nulls."""

    def decode_field(position: int) -> str:
        prefix = f"substring_index({PACKED_COLUMN}, '{_SEPARATOR}', {position})"
        field = f"nullif(substring_index({prefix}, '{_SEPARATOR}', -1), '{_ESCAPE}')"
        return f"replace(replace({field}, '{_ESCAPE}1', '{_SEPARATOR}'), '{_ESCAPE}0', '{_ESCAPE}')"

    unpacked = (
        f"{decode_field(position)} AS {name}"
        for position, name in enumerate(columns, 1)
    )
    return df.selectExpr(f"* EXCEPT ({PACKED_COLUMN})", *unpacked)
