"""Column types and the declared schemas of the six source tables."""

from pyspark.sql import types

BIGINT = types.LongType()
BOOLEAN = types.BooleanType()
DATE = types.DateType()
INT = types.IntegerType()
STRING = types.StringType()
TIMESTAMP = types.TimestampNTZType()
PERCENT = types.DecimalType(5, 2)
PRICE = types.DecimalType(12, 2)
AMOUNT = types.DecimalType(14, 2)


def schema(
    *base_schemas: types.StructType, **columns: types.DataType
) -> types.StructType:
    """Build a schema from the fields of `base_schemas`, followed by the named columns."""
    fields = [field for base_schema in base_schemas for field in base_schema]
    return types.StructType(
        fields + [types.StructField(*column) for column in columns.items()]
    )


# The first column of each table is its primary key.
SOURCE_SCHEMAS = {
    "customers": schema(
        customer_id=BIGINT,
        customer_code=STRING,
        customer_name=STRING,
        email=STRING,
        country=STRING,
        signup_date=DATE,
        customer_status=STRING,
    ),
    "products": schema(
        product_id=BIGINT,
        product_code=STRING,
        product_name=STRING,
        category=STRING,
        subcategory=STRING,
        brand=STRING,
        price=PRICE,
        is_active=BOOLEAN,
    ),
    "stores": schema(
        store_id=BIGINT,
        store_code=STRING,
        store_name=STRING,
        region=STRING,
        country=STRING,
        open_date=DATE,
    ),
    "promotions": schema(
        promotion_id=BIGINT,
        promotion_code=STRING,
        product_id=BIGINT,
        start_date=DATE,
        end_date=DATE,
        discount_pct=PERCENT,
        channel=STRING,
    ),
    "orders": schema(
        order_id=BIGINT,
        order_date=TIMESTAMP,
        customer_id=BIGINT,
        channel=STRING,
        store_id=BIGINT,
        order_status=STRING,
        payment_method=STRING,
        total_amount=AMOUNT,
    ),
    "order_items": schema(
        order_item_id=BIGINT,
        order_id=BIGINT,
        product_id=BIGINT,
        quantity=INT,
        unit_price=PRICE,
        discount=PRICE,
        line_amount=AMOUNT,
    ),
}
SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# Tables whose snapshots may contain duplicate rows.
TABLES_WITH_DUPLICATES = frozenset({"order_items"})

# NOT NULL columns of stored tables, by layer and table.
REQUIRED_COLUMNS = {
    "gold": {
        "fact_sales": (
            "sales_key",
            "order_id",
            "order_item_id",
            "order_date_key",
            "customer_key",
            "product_key",
            "store_key",
            "promotion_key",
            "channel_key",
            "payment_method_key",
            "order_status_key",
        ),
        "dim_customer": ("customer_key", "customer_id", "effective_from", "is_current"),
        "dim_product": ("product_key", "product_id", "effective_from", "is_current"),
        "dim_store": ("store_key", "store_id", "effective_from", "is_current"),
        "dim_promotion": ("promotion_key", "promotion_id"),
        "dim_date": ("date_key", "full_date"),
        "dim_channel": ("channel_key", "channel_name"),
        "dim_payment_method": ("payment_method_key", "payment_method_name"),
        "dim_order_status": ("order_status_key", "order_status_name"),
    },
    "audit": {
        "etl_run_log": ("run_id", "process_name"),
        "data_quality_results": ("run_id", "rule_name", "table_name", "check_status"),
    },
}


def primary_key(table: str) -> str:
    """Return the primary key column of a source table."""
    return SOURCE_SCHEMAS[table].names[0]


def attribute_columns(table: str) -> list[str]:
    """Return the non-key columns of a source table."""
    return SOURCE_SCHEMAS[table].names[1:]


def change_schema(table: str) -> types.StructType:
    """Return the change extract schema: the full record plus source update and extract times."""
    return schema(
        SOURCE_SCHEMAS[table], source_updated_at=TIMESTAMP, extracted_at=TIMESTAMP
    )
