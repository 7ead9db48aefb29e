"""Null-count reports for a table's required (NOT NULL) columns."""

from pyspark.sql import DataFrame

from tillhouse.errors import RequiredColumnError
from tillhouse.sources.tables import Table


def count_nulls(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Return the null count and total row count for each of `columns`."""
    count_exprs = (
        f"struct('{name}' AS column_name, count_if({name} IS NULL) AS nulls)"
        for name in columns
    )
    return df.selectExpr(
        f"inline(array({', '.join(count_exprs)}))", "count(*) AS total_rows"
    )


def try_replace(table: Table, input_df: DataFrame) -> DataFrame:
    """Try to overwrite a table; return the input and stored null counts per required column."""
    is_rejected = False
    try:
        table.replace(input_df)
    except RequiredColumnError:
        is_rejected = True
    input_nulls = count_nulls(input_df, table.required).selectExpr(
        "column_name", "nulls AS offered"
    )
    return input_nulls.join(
        count_nulls(table.read(), table.required), "column_name"
    ).selectExpr(
        "column_name",
        "offered AS offered_nulls",
        f"{is_rejected} AS is_refused",
        "total_rows AS stored_rows",
        "nulls AS stored_nulls",
    )
