"""Star schema definition: one fact table at order line grain and its eight dimensions."""

from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from tillhouse.functions.text import UNKNOWN_LABEL
from tillhouse.gold.dimensions import (
    CalendarDimension,
    LabelDimension,
    SCD1Dimension,
    SCD2Dimension,
)
from tillhouse.silver.cleaning import status_flags
from tillhouse.silver.promotions import ALL_CHANNELS
from tillhouse.silver.sales import NO_PROMOTION_CODE, NO_PROMOTION_ID
from tillhouse.sources.schemas import (
    AMOUNT,
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    PERCENT,
    PRICE,
    SOURCE_SCHEMAS,
    STRING,
    TIMESTAMP,
    schema,
)

# Reads a gold table by name, e.g. `lake.gold.read`.
GoldReader = Callable[[str], DataFrame]

UNKNOWN_ID = -1
UNKNOWN_NAME = "Unknown"
MIN_DATE = date(1900, 1, 1)
MAX_DATE = date(9999, 12, 31)

_AUDIT_SCHEMA = schema(created_at=TIMESTAMP, updated_at=TIMESTAMP)
_SCD2_SCHEMA = schema(
    effective_from=TIMESTAMP,
    effective_to=TIMESTAMP,
    is_current=BOOLEAN,
    record_hash=STRING,
    fingerprint=BIGINT,
)


def _make_scd2_dimension(
    name: str, source: str, **unknown_values: object
) -> SCD2Dimension:
    """Define an SCD2 dimension with all source columns; `unknown_values` fill its Unknown row."""
    return SCD2Dimension(
        name,
        source,
        schema(
            schema(**{f"{name}_key": BIGINT}),
            SOURCE_SCHEMAS[source],
            _SCD2_SCHEMA,
            _AUDIT_SCHEMA,
        ),
        line_column=f"{name}_id",
        unknown={
            f"{name}_id": UNKNOWN_ID,
            f"{name}_code": "UNKNOWN",
            f"{name}_name": f"{UNKNOWN_NAME} {name.title()}",
            "effective_from": datetime.combine(MIN_DATE, datetime.min.time()),
            "is_current": True,
            **unknown_values,
        },
    )


def _make_label_dimension(
    name: str, flags: Callable[[str], dict[str, str]] | None = None
) -> LabelDimension:
    """Define a dimension over the distinct values of the orders column `name`."""
    flag_names = list(flags(name)) if flags else []
    columns = {f"{name}_key": BIGINT, f"{name}_name": STRING} | dict.fromkeys(
        flag_names, BOOLEAN
    )
    return LabelDimension(
        name,
        "orders",
        schema(**columns, created_at=TIMESTAMP),
        line_column=name,
        unknown={f"{name}_name": UNKNOWN_LABEL} | dict.fromkeys(flag_names, False),
        flags=flags,
    )


CALENDAR = CalendarDimension(
    "date",
    "orders",
    schema(
        date_key=INT,
        full_date=DATE,
        day_number=INT,
        day_name=STRING,
        week_number=INT,
        month_number=INT,
        month_name=STRING,
        quarter_number=INT,
        year_number=INT,
        is_weekend=BOOLEAN,
    ),
)
CUSTOMER = _make_scd2_dimension(
    "customer",
    "customers",
    email="unknown@email.com",
    country=UNKNOWN_NAME,
    signup_date=MIN_DATE,
    customer_status=UNKNOWN_LABEL,
)
PRODUCT = _make_scd2_dimension(
    "product",
    "products",
    category=UNKNOWN_NAME,
    subcategory=UNKNOWN_NAME,
    brand=UNKNOWN_NAME,
    price=Decimal(0),
    is_active=False,
)
STORE = _make_scd2_dimension(
    "store", "stores", region=UNKNOWN_NAME, country=UNKNOWN_NAME, open_date=MIN_DATE
)
PROMOTION = SCD1Dimension(
    "promotion",
    "promotions",
    schema(
        schema(
            promotion_key=BIGINT,
            promotion_id=BIGINT,
            promotion_code=STRING,
            product_id=BIGINT,
            channel=STRING,
            discount_pct=PERCENT,
            start_date=DATE,
            end_date=DATE,
        ),
        _AUDIT_SCHEMA,
    ),
    line_column="resolved_promotion_id",
    unknown={
        "promotion_id": NO_PROMOTION_ID,
        "promotion_code": NO_PROMOTION_CODE,
        "product_id": UNKNOWN_ID,
        "channel": ALL_CHANNELS,
        "discount_pct": Decimal(0),
        "start_date": MIN_DATE,
        "end_date": MAX_DATE,
    },
    null_equivalents={
        "promotion_code": "''",
        "product_id": str(UNKNOWN_ID),
        "channel": "''",
        "discount_pct": "0",
        "start_date": f"DATE '{MIN_DATE}'",
        "end_date": f"DATE '{MAX_DATE}'",
    },
)
CHANNEL = _make_label_dimension("channel")
PAYMENT_METHOD = _make_label_dimension("payment_method")
ORDER_STATUS = _make_label_dimension("order_status", status_flags)

SCD2_DIMENSIONS = (CUSTOMER, PRODUCT, STORE)
LABEL_DIMENSIONS = (CHANNEL, PAYMENT_METHOD, ORDER_STATUS)
KEYED_DIMENSIONS = (*SCD2_DIMENSIONS, PROMOTION, *LABEL_DIMENSIONS)
DIMENSIONS = (CALENDAR, *KEYED_DIMENSIONS)

FACT_TABLE = "fact_sales"
GOLD_TABLES = (FACT_TABLE, *(dimension.table for dimension in DIMENSIONS))

FACT_KEYS = schema(
    order_date_key=INT, **{dimension.key: BIGINT for dimension in KEYED_DIMENSIONS}
)
FACT_MEASURES = schema(
    quantity=INT,
    unit_price=PRICE,
    gross_amount=AMOUNT,
    discount_pct=PERCENT,
    discount_amount=AMOUNT,
    net_amount=AMOUNT,
    source_discount_amount=AMOUNT,
    source_line_amount=AMOUNT,
    is_cancelled=BOOLEAN,
    is_returned=BOOLEAN,
)
# Keep source ids on the fact so that rows referencing an Unknown member can be repaired later.
FACT_LINEAGE = schema(
    schema(
        source_customer_id=BIGINT,
        source_product_id=BIGINT,
        source_store_id=BIGINT,
        source_promotion_id=BIGINT,
        source_record_hash=STRING,
        fingerprint=BIGINT,
    ),
    _AUDIT_SCHEMA,
)
FACT_SCHEMA = schema(
    schema(sales_key=BIGINT, order_id=BIGINT, order_item_id=BIGINT),
    FACT_KEYS,
    FACT_MEASURES,
    FACT_LINEAGE,
)
