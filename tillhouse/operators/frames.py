"""Helpers for projections, aggregations and unions written with SQL expressions."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

Transform = Callable[[DataFrame], DataFrame]


def derive_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. Every expression is evaluated against the input row."""
    existing = {name: f"`{name}`" for name in df.columns}
    derived = {name: f"{sql} AS `{name}`" for name, sql in columns.items()}
    return df.selectExpr(*(existing | derived).values())


def move_to_front(df: DataFrame, *columns: str) -> DataFrame:
    """Reorder columns so that the given ones come first."""
    return df.selectExpr(*columns, f"* EXCEPT ({', '.join(columns)})")


def aggregate_by(
    df: DataFrame, by: Iterable[str] = (), /, **aggregates: str
) -> DataFrame:
    """Aggregate by the column names or aliased expressions in `by`, or globally if it is empty."""
    return df.groupBy(*map(expr, by)).agg(*_alias_expressions(aggregates))


def aggregate_grouping_sets(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], /, **aggregates: str
) -> DataFrame:
    """Aggregate with GROUPING SETS. The first set must contain every grouping column."""
    return df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *_alias_expressions(aggregates)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _alias_expressions(expressions: Mapping[str, str]) -> list[Column]:
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]
