"""Build sales lines: order items with their order, best promotion and computed amounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillhouse.functions.hashing import record_hash
from tillhouse.functions.money import percent_of
from tillhouse.operators.frames import derive_columns
from tillhouse.operators.joins import is_broadcastable, lookup
from tillhouse.operators.sieve import drop_duplicate_rows
from tillhouse.operators.texts import pack_string_columns, unpack_string_columns
from tillhouse.silver.cleaning import select_business_columns, recompute_derived_columns
from tillhouse.silver.promotions import (
    CALENDAR_KEY,
    Shortcut,
    best_promotion,
    join_calendar,
    join_calendar_and_products,
)

NO_PROMOTION_ID = -1
NO_PROMOTION_CODE = "NO_PROMOTION"

# A fact row is reloaded when any of these columns changes.
TRACKED_FIELDS = (
    "order_id",
    "order_item_id",
    "order_date",
    "customer_id",
    "store_id",
    "channel",
    "payment_method",
    "order_status",
    "product_id",
    "quantity",
    "unit_price",
    "resolved_promotion_id",
)
LINE_HASH = record_hash(TRACKED_FIELDS)

_LINE_COLUMNS = (
    "order_id",
    "order_item_id",
    "order_date",
    "order_date_only",
    "order_date_key",
    "customer_id",
    "store_id",
    "channel",
    "payment_method",
    "order_status",
    "is_cancelled",
    "is_returned",
    "product_id",
    "quantity",
    "unit_price",
    "gross_amount",
    "resolved_promotion_id",
    "resolved_promotion_code",
    "discount_pct",
    "calculated_discount_amount",
    "calculated_net_amount",
    "source_discount_amount",
    "source_line_amount",
)


def order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join cleaned order items to cleaned orders; orphaned items don't count as sales."""
    headers = select_business_columns(orders).drop("total_amount")
    return lookup(select_business_columns(items), headers, "order_id", "inner")


def price_lines(
    lines: DataFrame, calendar: DataFrame, key: Sequence[str] = CALENDAR_KEY
) -> DataFrame:
    """Add each line's best `promotion` and the resulting discount and net amounts."""
    return apply_best_offer(join_calendar(lines, calendar, key))


def price_with_products(
    items: DataFrame,
    orders: DataFrame,
    calendar: DataFrame,
    products: DataFrame,
    shortcut: Shortcut | None = None,
) -> DataFrame:
    """Build and price order lines, adding the columns of `products`.

    Each order's string columns are packed into a single column for the shuffles.
    """
    str_cols = [
        name
        for name, dtype in select_business_columns(orders).dtypes
        if dtype == "string"
    ]
    lines = order_lines(items, pack_string_columns(orders, str_cols))
    with_offers = unpack_string_columns(
        join_calendar_and_products(lines, calendar, products, shortcut), str_cols
    )
    return apply_best_offer(recompute_derived_columns(with_offers))


def apply_best_offer(lines: DataFrame) -> DataFrame:
    """Like `price_lines`, but for lines that already have an `offers` column."""
    resolved = lines.selectExpr(
        "* EXCEPT (offers)", f"{best_promotion('offers')} AS promotion"
    )
    return with_amounts(
        derive_columns(
            resolved,
            resolved_promotion_id=f"coalesce(promotion.promotion_id, {NO_PROMOTION_ID})",
            resolved_promotion_code=f"coalesce(promotion.promotion_code, '{NO_PROMOTION_CODE}')",
            discount_pct="coalesce(promotion.discount_pct, 0.00)",
        )
    )


def with_amounts(lines: DataFrame) -> DataFrame:
    """Compute each line's discount and net amounts from `gross_amount` and `discount_pct`.

    The two are rounded separately, so their sum may differ from the gross amount by a cent.
    """
    return derive_columns(
        lines,
        calculated_discount_amount=percent_of("gross_amount", "discount_pct"),
        calculated_net_amount=percent_of("gross_amount", "100 - discount_pct"),
    )


def enrich_sales(
    items: DataFrame,
    orders: DataFrame,
    calendar: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Return priced lines with customer, product and store attributes and a change detection hash.

    Lines are shuffled once by order and once by product. Customers are joined to orders, which have
    several times fewer rows than lines. So are stores, unless they are small enough for a broadcast
    join at the end.
    """
    customer = customers.selectExpr(
        "customer_id",
        "customer_code",
        "customer_name",
        "country AS customer_country",
        "customer_status",
    )
    store = stores.selectExpr(
        "store_id",
        "store_code",
        "store_name",
        "region AS store_region",
        "country AS store_country",
    )
    product = products.selectExpr(
        "product_id",
        "product_code",
        "product_name",
        "category",
        "subcategory",
        "brand",
        "price AS product_list_price",
        "is_active AS product_is_active",
    )
    headers = lookup(orders, customer, "customer_id")
    if is_broadcastable(store):
        priced = price_with_products(items, headers, calendar, product)
        lines = priced.join(broadcast(store), "store_id", "left")
    else:
        lines = price_with_products(
            items, lookup(headers, store, "store_id"), calendar, product
        )
    dimension_columns = (
        name for dim in (customer, product, store) for name in dim.columns[1:]
    )
    return lines.selectExpr(
        *_LINE_COLUMNS,
        *dimension_columns,
        "promotion",
        f"{LINE_HASH} AS fact_record_hash",
    )


def get_resolved_promotions(lines: DataFrame, are_stored: bool = False) -> DataFrame:
    """Return one row per order item that has a resolved promotion, with the promotion's details.

    If `are_stored` is set, the lines are cheap to rescan, so only ids and duplicates are shuffled.
    """
    resolved = lines.filter("promotion IS NOT NULL").selectExpr(
        "order_item_id",
        "order_id",
        "product_id",
        "channel AS order_channel",
        "order_date_only",
        "promotion.promotion_id",
        "promotion.promotion_code",
        "promotion.discount_pct",
        "promotion.start_date",
        "promotion.end_date",
        "promotion.channel AS promotion_channel",
    )
    return (
        drop_duplicate_rows(resolved, "order_item_id")
        if are_stored
        else resolved.distinct()
    )


def compute_line_hashes(lines: DataFrame) -> DataFrame:
    """Hash each order item for change detection, deduplicating before the hash widens the rows."""
    deduplicated = lines.selectExpr(*TRACKED_FIELDS).distinct()
    return deduplicated.selectExpr("order_item_id", f"{LINE_HASH} AS fact_record_hash")
