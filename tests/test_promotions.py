import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from tests.support import (
    make_cleaned_df,
    make_order_item,
    make_order,
    make_promotion,
    make_silver,
    values,
)
from tillhouse.quality.overlaps import find_overlapping_promotions
from tillhouse.silver.promotions import build_promotion_calendar


def make_priced_lines(spark, orders, items, promotions):
    return make_silver(
        spark, orders=orders, order_items=items, promotions=promotions
    ).lines()


def precedence(row):
    pct = row["discount_pct"]
    return pct is not None, pct or 0, row["start_date"], row["promotion_id"]


def make_overlapping_promotions(count, first_day):
    """Generate promotions for one product with randomly overlapping date ranges and channels."""
    rng = random.Random(count)
    start_dates = [first_day + timedelta(rng.randrange(100)) for _ in range(count)]
    return [
        make_promotion(
            promotion_id,
            rng.choice([None, *range(-2, 60)]),
            start_date=start_date,
            end_date=start_date + timedelta(rng.choice([-1, 0, 0, 1, 3, 9, 40])),
            channel=rng.choice(["all", "online", "store", None]),
        )
        for promotion_id, start_date in enumerate(start_dates)
    ]


@pytest.mark.parametrize(
    ("promotions", "winner"),
    [
        pytest.param(
            [make_promotion(1, 20), make_promotion(2, 10, channel="Online")],
            1,
            id="channel",
        ),
        pytest.param(
            [make_promotion(1, 5), make_promotion(2, 5, start_date=date.min)],
            1,
            id="later start",
        ),
        pytest.param([make_promotion(1, 5), make_promotion(2, 5)], 2, id="higher id"),
        pytest.param(
            [make_promotion(1, -5), make_promotion(2, None)], 1, id="null loses"
        ),
        pytest.param([make_promotion(1, None)], 1, id="null wins alone"),
        pytest.param([make_promotion(1, 5, channel="store")], -1, id="other channel"),
        pytest.param([make_promotion(1, 5, end_date=None)], -1, id="no end"),
        pytest.param(
            [make_promotion(1, 5, end_date=date(9999, 12, 31))], 1, id="endless"
        ),
    ],
)
def test_resolves_promotion_by_precedence(spark, promotions, winner):
    lines_df = make_priced_lines(
        spark, [make_order(1)], [make_order_item(1)], promotions
    )
    assert values(lines_df, "resolved_promotion_id") == [winner]


def test_start_and_end_dates_are_inclusive(spark):
    second = timedelta(seconds=1)
    start = datetime(2025, 6, 1)
    end_exclusive = datetime(2025, 7, 1)
    timestamps = [start - second, start, end_exclusive - second, end_exclusive, None]
    orders = [
        make_order(n, order_date=timestamp) for n, timestamp in enumerate(timestamps)
    ]
    lines_df = make_priced_lines(
        spark,
        orders,
        [make_order_item(n, n) for n in range(5)],
        [make_promotion(1, 10)],
    )
    assert values(lines_df.filter("promotion IS NOT NULL"), "order_id") == [1, 2]


def test_discount_and_net_are_rounded_separately_away_from_zero(spark):
    items = [
        make_order_item(n, quantity=n, unit_price=Decimal("0.05")) for n in (-1, 1)
    ]
    lines_df = make_priced_lines(spark, [make_order(1)], items, [make_promotion(1, 10)])
    assert values(
        lines_df, "string(calculated_discount_amount)", "string(calculated_net_amount)"
    ) == [
        ("-0.01", "-0.05"),
        ("0.01", "0.05"),
    ]


@pytest.mark.parametrize("first_day", [date(2025, 1, 1), date(1969, 11, 15)])
@pytest.mark.parametrize("size", [40, 3000])
def test_calendar_matches_brute_force_ranking(spark, first_day, size):
    promotions = make_overlapping_promotions(size, first_day)
    sales = [
        (first_day + timedelta(offset), channel)
        for offset in range(-3, 145)
        for channel in ("online", "phone", None)
    ]
    orders = [
        make_order(
            n, order_date=datetime(day.year, day.month, day.day), channel=channel
        )
        for n, (day, channel) in enumerate(sales)
    ]

    def get_expected_promotion_id(day, channel):
        matches = [
            p
            for p in promotions
            if p["start_date"] <= day <= p["end_date"]
            and p["channel"] in {"all", channel or "all"}
        ]
        return max(matches, key=precedence)["promotion_id"] if matches else -1

    lines_df = make_priced_lines(
        spark, orders, [make_order_item(n, n) for n in range(len(sales))], promotions
    )
    assert values(lines_df, "order_id", "resolved_promotion_id") == [
        (n, get_expected_promotion_id(*sale)) for n, sale in enumerate(sales)
    ]


def test_calendar_row_size_is_bounded_for_product_with_many_promotions(spark):
    promotions = make_overlapping_promotions(5000, date(2025, 5, 1))
    promotions.append(make_promotion(9000, 1, start_date=date.min, end_date=date.max))
    calendar_df = build_promotion_calendar(
        make_cleaned_df(spark, "promotions", promotions),
        make_cleaned_df(spark, "orders", [make_order(1)]),
    )
    [offer_count] = values(calendar_df, "size(offers)")
    assert offer_count <= 3 * 32


@pytest.mark.parametrize("starts_per_slice", [7, 500])
def test_overlapping_promotions_match_brute_force_comparison(spark, starts_per_slice):
    promotions = make_overlapping_promotions(300, date(2025, 1, 1))
    expected = []
    for loser, winner in combinations(sorted(promotions, key=precedence), 2):
        channels = {loser["channel"], winner["channel"]}
        overlap_start = max(loser["start_date"], winner["start_date"])
        overlap_end = min(loser["end_date"], winner["end_date"])
        if (
            overlap_start <= overlap_end
            and None not in channels
            and len(channels - {"all"}) <= 1
        ):
            overlap_days = (overlap_end - overlap_start).days + 1
            expected.append(
                (winner["promotion_id"], loser["promotion_id"], overlap_days)
            )

    pairs_df = find_overlapping_promotions(
        make_cleaned_df(spark, "promotions", promotions), starts_per_slice
    )
    assert values(pairs_df, "winner_id", "loser_id", "overlap_days") == sorted(expected)
