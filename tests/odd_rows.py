"""Generate a small feed with many edge cases. All names and addresses are synthetic.

Values are sampled from short lists, so nulls, ties, overlaps, orphaned foreign keys and reverted
changes often occur together. Cases unlikely to be sampled are appended as fixed rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import (
    WEEK_1,
    WEEK_2,
    WEEK_3,
    make_order_item,
    make_order,
    make_promotion,
)
from tillhouse.sources.schemas import attribute_columns, primary_key

ROW_COUNTS = {
    "customers": 30,
    "products": 8,
    "stores": 6,
    "promotions": 50,
    "orders": 90,
    "order_items": 350,
}
BIG_ID = 5_000_000_000

_NAMES = [
    "ana o'neil",
    " ANA  O'NEIL ",
    "émile-ÅKE",
    "",
    "  ",
    "a||b",
    "tab\t",
    "\xa0ñu x",
]
_DAYS = [
    date(2025, 11, 25) + timedelta(days)
    for days in (0, 5, 6, 20, 36, 37, 38, 45, 52, 70)
]
_CHANNELS = ["online", " Online", "STORE ", "store\t", "unknown", "", "all", "Ästhet"]
_AMOUNTS = [
    Decimal(text) for text in ("0.00", "0.05", "0.15", "-0.15", "19.99", "250.00")
]
_TIME_OFFSETS = [
    timedelta(0),
    timedelta(hours=2),
    timedelta(seconds=86399),
    timedelta(seconds=3.25),
]

_COLUMN_CHOICES = {
    "customer_code": [
        "",
        " ",
        *(f"{pad}C{n}" for n in range(15) for pad in ("", " ")),
        "c1",
    ],
    "email": [
        "",
        " NONE@till.example",
        "c1",
        *(f"User{n}@mail.example" for n in range(18)),
    ],
    "country": ["spain", " SPAIN", "côte d'ivoire", "unknown"],
    "category": ["toys", "TOYS ", "home & garden", "unknown", "", "Éclairs", "zoo"],
    "customer_status": ["Active", "blocked "],
    "is_active": [True, False],
    "discount_pct": [
        Decimal(text) for text in ("0", "10", "10", "33.33", "100", "150", "-5")
    ],
    "channel": _CHANNELS,
    "order_status": [
        "completed",
        " CANCELLED",
        "canceled",
        "Returned",
        "unknown",
        "cancelled\t",
    ],
    "payment_method": ["card", "Gift Card ", "UNKNOWN", " "],
    "quantity": [1, 1, 2, 7, 0, -3],
    "order_date": [
        datetime(*day.timetuple()[:3]) + offset
        for day in _DAYS
        for offset in _TIME_OFFSETS
    ],
    "start_date": [*_DAYS, date(1900, 1, 1)],
    "end_date": [*_DAYS, *_DAYS[4:], date(9999, 12, 31)],
    **dict.fromkeys(["signup_date", "open_date"], _DAYS),
    **dict.fromkeys(
        ["price", "unit_price", "discount", "line_amount", "total_amount"], _AMOUNTS
    ),
}


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all twelve source files."""
    rng = random.Random(seed)
    ids = {
        primary_key(table): [
            n + (BIG_ID if "order" in table else 0) for n in range(1, row_count + 1)
        ]
        for table, row_count in ROW_COUNTS.items()
    }

    def sample_value(table: str, column: str):
        choices = ids.get(column) or _COLUMN_CHOICES.get(column, _NAMES)
        if (table, column) == ("promotions", "channel"):
            choices = [*choices, " ALL", "all", "all"]
        return None if rng.random() < 0.12 else rng.choice(choices)

    tables = {}
    for table in ROW_COUNTS:
        snapshot, changes = tables[f"src_{table}"], tables[f"chg_{table}"] = [], []
        for row_id in ids[primary_key(table)]:
            original = {primary_key(table): row_id} | {
                c: sample_value(table, c) for c in attribute_columns(table)
            }
            if rng.random() < 0.8:
                snapshot += [original] * (
                    rng.choice([1, 1, 1, 2, 3]) if "items" in table else 1
                )
            row = original
            for extract_time in (WEEK_1, WEEK_2, WEEK_3):
                if rng.random() < 0.25:
                    column = rng.choice(attribute_columns(table))
                    updated = row | {column: sample_value(table, column)}
                    row = rng.choice([updated, updated, updated, row, original])
                    updated_at = rng.choice(
                        [None, datetime(2026, 1, rng.randint(1, 28))]
                    )
                    timestamps = {
                        "source_updated_at": updated_at,
                        "extracted_at": extract_time,
                    }
                    changes += [row | timestamps] * rng.choice([1, 1, 2])

    for name, rows in _make_fixed_rows().items():
        tables[name] += rows
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_fixed_rows() -> dict[str, list[dict]]:
    epoch_fields = {
        "product_id": 100,
        "start_date": date(1969, 12, 31),
        "end_date": date(1970, 1, 1),
    }
    return {
        # A value moves to an adjacent null column, which leaves the published hashes unchanged.
        "src_products": [{"product_id": 100, "brand": "x"}],
        "chg_products": [
            {"product_id": 100, "subcategory": "x", "extracted_at": WEEK_1}
        ],
        "src_orders": [
            make_order(1, customer_id=2),
            make_order(2, order_date=datetime(1969, 12, 31, 23)),
        ],
        "chg_orders": [
            make_order(1, customer_id=None, store_id=2, extracted_at=WEEK_2),
            make_order(3, channel="Kiosk", extracted_at=WEEK_2),
            make_order(4, channel="superseded", extracted_at=WEEK_1),
            make_order(4, order_date=datetime(2026, 3, 9), extracted_at=WEEK_3),
        ],
        "src_customers": [{"customer_id": 100}],
        "src_order_items": [
            make_order_item(1, product_id=100),
            make_order_item(2, order_id=2, product_id=100),
            *[make_order_item(3, order_id=3)] * 3,
        ],
        # An order item that counts as a sale for one week, until its order_id is set to null.
        "chg_order_items": [
            make_order_item(4, extracted_at=WEEK_1),
            make_order_item(4, None, extracted_at=WEEK_2),
        ],
        # Only discount_pct changes on the applied promotions: from null to 0, and from 20 to 25.
        "src_promotions": [
            make_promotion(100, None, product_id=100),
            make_promotion(101, 20, **epoch_fields),
        ],
        "chg_promotions": [
            make_promotion(100, 0, product_id=100, extracted_at=WEEK_3),
            make_promotion(101, 25, **epoch_fields, extracted_at=WEEK_3),
        ],
    }
