"""Type casting, text normalisation and change detection hashes for the six source tables.

Cleaning is a row-level transformation: no rows are dropped, merged or repaired, so it needs no
shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.dates import date_key
from tillhouse.functions.hashing import fingerprint, record_hash
from tillhouse.functions.text import code, label, title
from tillhouse.operators.frames import derive_columns
from tillhouse.operators.merge import add_missing_columns
from tillhouse.sources.schemas import (
    SOURCE_SCHEMAS,
    TIMESTAMP,
    attribute_columns,
    schema,
)

HASH_COLUMNS = ("record_hash", "fingerprint")
STAMP_COLUMNS = ("silver_processed_at", "silver_run_id")


def status_flags(status: str) -> dict[str, str]:
    """Return null-safe SQL for the cancelled and returned flags of a cleaned order status."""
    return {
        "is_cancelled": f"{status} <=> 'cancelled'",
        "is_returned": f"{status} <=> 'returned'",
    }


_TEXT_RULES = {
    "customers": {
        "customer_code": code,
        "customer_name": title,
        "email": label,
        "country": title,
        "customer_status": label,
    },
    "products": {
        "product_code": code,
        "product_name": title,
        "category": title,
        "subcategory": title,
        "brand": title,
    },
    "stores": {
        "store_code": code,
        "store_name": title,
        "region": title,
        "country": title,
    },
    "promotions": {"promotion_code": code, "channel": label},
    "orders": {"channel": label, "order_status": label, "payment_method": label},
}

_DERIVED_EXPRESSIONS = {
    "orders": {
        "order_date_only": "date(order_date)",
        "order_date_key": date_key("date(order_date)"),
        **status_flags(label("order_status")),
    },
    "order_items": {"gross_amount": "CAST(quantity * unit_price AS DECIMAL(18, 2))"},
}

# Prefix point-of-sale amounts to distinguish them from those calculated from promotions.
_COLUMN_RENAMES = {
    "discount": "source_discount_amount",
    "line_amount": "source_line_amount",
}

_HASH_INPUT_COLUMNS = {
    "customers": attribute_columns("customers"),
    "products": attribute_columns("products"),
    "stores": attribute_columns("stores"),
    "orders": SOURCE_SCHEMAS["orders"].names,
    "order_items": SOURCE_SCHEMAS["order_items"].names,
}


def clean(table: str, raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Transform source rows to the silver schema, passing through the columns in `keep`.

    Hashes are computed from raw values, so differences in case or whitespace count as changes.
    """
    fields = SOURCE_SCHEMAS[table]
    cast_exprs = [
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields
    ]

    column_exprs = {_COLUMN_RENAMES.get(name, name): name for name in fields.names}
    column_exprs |= {
        name: rule(name) for name, rule in _TEXT_RULES.get(table, {}).items()
    }
    column_exprs |= _DERIVED_EXPRESSIONS.get(table, {})
    if hash_inputs := _HASH_INPUT_COLUMNS.get(table):
        column_exprs["record_hash"] = record_hash(hash_inputs)
        # Tables without text rules need no fingerprint: their columns already show every change.
        if table in _TEXT_RULES:
            column_exprs["fingerprint"] = fingerprint(hash_inputs)

    select_exprs = [f"{sql} AS {name}" for name, sql in column_exprs.items()]
    return raw_df.selectExpr(*cast_exprs, *keep).selectExpr(*select_exprs, *keep)


def clean_row_images(table: str, raw_df: DataFrame) -> DataFrame:
    """Clean snapshot or change rows, keeping `extracted_at` (null for snapshot rows)."""
    row_images = add_missing_columns(raw_df, schema(extracted_at=TIMESTAMP))
    return clean(table, row_images, keep=["extracted_at"])


def recompute_derived_columns(lines: DataFrame) -> DataFrame:
    """Recompute date columns, status flags and gross amount so upstream shuffles can omit them."""
    return derive_columns(
        lines, **_DERIVED_EXPRESSIONS["orders"], **_DERIVED_EXPRESSIONS["order_items"]
    )


def select_business_columns(cleaned_df: DataFrame) -> DataFrame:
    """Drop the hash and audit columns from a cleaned table."""
    return cleaned_df.drop(*HASH_COLUMNS, *STAMP_COLUMNS)
