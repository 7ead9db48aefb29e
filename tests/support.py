"""Helpers for building small feeds and for comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.queries.catalog import get_expected_sql, with_definitions
from tillhouse.session import create_local_df
from tillhouse.silver.cleaning import clean
from tillhouse.silver.view import Silver
from tillhouse.sources.schemas import SOURCE_SCHEMAS, change_schema

FILE_SCHEMAS = {
    f"src_{table}": columns for table, columns in SOURCE_SCHEMAS.items()
} | {f"chg_{table}": change_schema(table) for table in SOURCE_SCHEMAS}
WEEK_1, WEEK_2, WEEK_3 = (datetime(2026, 1, day, 2) for day in (8, 15, 22))


def make_order(order_id, **overrides):
    defaults = {
        "order_date": datetime(2025, 6, 15, 12),
        "channel": "online",
        "customer_id": 1,
    }
    return {"order_id": order_id, **defaults, **overrides}


def make_order_item(order_item_id, order_id=1, **overrides):
    defaults = {"product_id": 1, "quantity": 1, "unit_price": Decimal(100)}
    return {
        "order_item_id": order_item_id,
        "order_id": order_id,
        **defaults,
        **overrides,
    }


def make_promotion(promotion_id, pct, **overrides):
    defaults = {
        "product_id": 1,
        "start_date": date(2025, 6, 1),
        "end_date": date(2025, 6, 30),
        "discount_pct": None if pct is None else Decimal(pct),
        "channel": "all",
    }
    return {"promotion_id": promotion_id, **defaults, **overrides}


def write_rows(path: Path, name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    table = pyarrow.Table.from_pylist(list(rows), to_arrow_schema(FILE_SCHEMAS[name]))
    pyarrow.parquet.write_table(table, path)


def write_feed(source_dir: Path, **tables) -> str:
    """Write all twelve source files, leaving unspecified tables empty."""
    assert set(tables) <= set(FILE_SCHEMAS)
    for name in FILE_SCHEMAS:
        write_rows(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


def make_cleaned_df(spark, table, rows):
    return clean(table, create_local_df(spark, rows, SOURCE_SCHEMAS[table]))


def make_silver(spark, **tables):
    """Build a Silver view from lists of raw row dicts, keyed by source table name."""
    return Silver(lambda table: make_cleaned_df(spark, table, tables[table]))


def values(df, *columns):
    """Collect a DataFrame as sorted tuples, or as scalars if one column is requested."""
    rows = _sort_rows(map(tuple, df.selectExpr(*(columns or ["*"])).collect()))
    return [row[0] for row in rows] if len(columns) == 1 else rows


def connect_duckdb(source_dir):
    """Return a DuckDB connection with a view for each source file."""
    connection = duckdb.connect(config={"threads": 2})
    for name in FILE_SCHEMAS:
        connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
    return connection


def query_duckdb(source_dir, statement):
    """Run a statement in DuckDB with the shared SQL definitions and return its rows."""
    return connect_duckdb(source_dir).sql(with_definitions(statement)).fetchall()


def assert_matches_sql(actual: pyarrow.Table, query, source_dir) -> None:
    """Assert that column names, types and rows match the result of the query's reference SQL."""
    expected = connect_duckdb(source_dir).sql(get_expected_sql(query)).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _to_tuples(actual)
    expected_rows = _to_tuples(expected)
    if any(pyarrow.types.is_floating(dtype) for dtype in expected.schema.types):
        assert _sort_rows(actual_rows) == [
            _approx_row(row) for row in _sort_rows(expected_rows)
        ]
    else:
        assert Counter(actual_rows) == Counter(expected_rows)


@contextmanager
def settings(spark, overrides):
    """Temporarily override the Spark session configuration within a `with` block."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _column_types(table):
    return list(zip(table.schema.names, table.schema.types))


def _to_tuples(table):
    return [tuple(row.values()) for row in table.to_pylist()]


def _sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _approx_row(row):
    return tuple(
        pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v for v in row
    )
