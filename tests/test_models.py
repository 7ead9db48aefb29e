"""Test the models against simple baselines on holdout data and check for data leakage."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy
import pandas
import pytest

from tests.support import (
    query_duckdb,
    make_order_item,
    make_order,
    make_silver,
    values,
    write_feed,
)
from tillhouse.models.loss_risk import score_recent_orders
from tillhouse.models.segments import assign_segments
from tillhouse.queries import models
from tillhouse.queries.trial import snapshot


class TestForecast:
    @pytest.mark.parametrize(
        ("scale", "limit"), [("sf0.001", 1.15), ("sf0.01", 1.15), ("sf0.1", 0.9)]
    )
    def test_error_is_within_limit_of_eight_week_baseline(
        self, spark, data_root, scale, limit
    ):
        data_dir = str(data_root / scale)
        daily_sales = query_duckdb(
            data_dir,
            """SELECT channel_name, (SELECT max(order_date)::DATE FROM src_orders) - order_day,
                coalesce(sum(net), 0)::DOUBLE
            FROM lines WHERE order_day IS NOT NULL GROUP BY channel_name, order_day""",
        )
        means = {channel: 0.0 for channel, age, _ in daily_sales if age >= 28}
        for channel, age, net in daily_sales:
            if 28 <= age < 84:
                means[channel] += net / 56

        forecast_df = models.net_sales_forecast(spark, data_dir)
        rows = values(forecast_df, "channel_name", "double(actual_net)", "forecast_net")
        assert [row[0] for row in rows] == sorted(list(means) * 28)
        holdout_net = sum(
            net for channel, age, net in daily_sales if age < 28 and channel in means
        )
        assert sum(row[1] for row in rows) == pytest.approx(holdout_net)
        baseline_error = sum(
            abs(actual - means[channel]) for channel, actual, _ in rows
        )
        assert (
            sum(abs(actual - forecast) for _, actual, forecast in rows)
            <= limit * baseline_error
        )

    def test_learns_weekly_seasonality_without_holdout_leakage(self, spark, tmp_path):
        days = [datetime(2025, 1, 6) + timedelta(n) for n in range(140)]

        def write_seasonal_feed(name, holdout_price):
            prices = [Decimal(10)] * 112 + [Decimal(holdout_price)] * 28
            return write_feed(
                tmp_path / name,
                src_orders=[
                    make_order(n, order_date=day) for n, day in enumerate(days)
                ],
                src_order_items=[
                    make_order_item(n, n, quantity=day.isoweekday(), unit_price=price)
                    for n, (day, price) in enumerate(zip(days, prices))
                ],
            )

        expected = pytest.approx([10, 20, 30, 40, 50, 60, 70] * 4)
        backtest_df = models.net_sales_forecast(
            spark, write_seasonal_feed("jump", 9000)
        )
        assert [
            net for _, net in values(backtest_df, "order_day", "forecast_net")
        ] == expected
        outlook_df = models.net_sales_outlook(spark, write_seasonal_feed("flat", 10))
        forecasts = values(outlook_df, "order_day", "forecast_net")
        assert [net for _, net in forecasts] == expected
        assert forecasts[0][0] == date(2025, 5, 26)

    def test_weekday_factors_use_history_older_than_two_years(self, spark, tmp_path):
        days = [datetime(2020, 1, 6) + timedelta(n) for n in range(7 * 260)]
        units = [day.isoweekday() if n < 7 * 150 else 4 for n, day in enumerate(days)]
        data_dir = write_feed(
            tmp_path,
            src_orders=[make_order(n, order_date=day) for n, day in enumerate(days)],
            src_order_items=[
                make_order_item(n, n, quantity=qty) for n, qty in enumerate(units)
            ],
        )
        rows = values(
            models.net_sales_outlook(spark, data_dir), "order_day", "forecast_net"
        )
        assert [net for _, net in rows[:7]] == pytest.approx(
            [100, 200, 300, 400, 500, 600, 700]
        )

    @pytest.mark.parametrize(
        "query", [models.net_sales_forecast, models.net_sales_outlook]
    )
    def test_forecasts_are_finite_on_edge_case_data(self, spark, odd_dir, query):
        forecasts = values(query(spark, odd_dir), "forecast_net")
        assert forecasts and numpy.isfinite(forecasts).all()


def roc_auc(labels, scores):
    is_positive = numpy.array(labels)
    ranks = pandas.Series(scores).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


class TestLossRisk:
    @pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
    def test_auc_and_calibration_match_channel_payment_baseline(
        self, spark, data_root, scale
    ):
        data_dir = str(data_root / scale)
        expected = query_duckdb(
            data_dir,
            """SELECT order_id, lost, coalesce(
                avg(lost::INT) FILTER (age >= 90) OVER (PARTITION BY channel_name, payment),
                avg(lost::INT) FILTER (age >= 90) OVER ())
            FROM (
                SELECT *, is_cancelled OR is_returned AS lost,
                    coalesce(payment_method, 'unknown') AS payment,
                    max(order_day) OVER () - order_day AS age
                FROM orders_in WHERE state = 'snapshot'
            ) QUALIFY age < 90 ORDER BY order_id""",
        )
        actual = values(models.order_loss_risk(spark, data_dir))
        assert [row[:2] for row in actual] == [row[:2] for row in expected]
        (_, labels, scores), (_, _, baseline_scores) = zip(*actual), zip(*expected)
        assert roc_auc(labels, scores) >= roc_auc(labels, baseline_scores) - 0.01
        assert numpy.mean(scores) == pytest.approx(
            numpy.mean(baseline_scores), abs=0.01
        )

    def test_recent_outcomes_do_not_leak_into_risk_scores(self, spark):
        outcomes = [("returned", "card"), (None, "card"), ("shipped", None)]
        train_rows = [
            make_order(
                n,
                order_date=datetime(2025, 1, 1),
                order_status=status,
                payment_method=payment,
            )
            for n, (status, payment) in enumerate(outcomes)
        ]

        def score_with_status(status):
            features = [
                {"payment_method": "card"},
                {"payment_method": "new"},
                {"channel": "new"},
            ]
            test_rows = [
                make_order(10 + n, order_status=status, **fields)
                for n, fields in enumerate(features)
            ]
            undated = make_order(20, order_date=None, order_status=status)
            scored_df = score_recent_orders(
                make_silver(spark, orders=[*train_rows, *test_rows, undated])
            )
            return values(scored_df, "order_id", "risk")

        assert score_with_status("cancelled") == score_with_status("completed")
        assert dict(score_with_status(None)) == pytest.approx(
            {10: 5 / 12, 11: 1 / 3, 12: 1 / 3}
        )

    def test_risks_are_valid_probabilities_on_edge_case_data(self, spark, odd_dir):
        risks = values(
            score_recent_orders(snapshot(spark, odd_dir), test_days=30), "risk"
        )
        assert risks and all(0 < risk < 1 for risk in risks)

    def test_risk_is_zero_when_training_data_has_no_losses(self, spark, odd_dir):
        # Only two edge-case orders are over 90 days old, and neither was cancelled or returned.
        assert set(values(models.order_loss_risk(spark, odd_dir), "risk")) == {0}

    def test_uses_default_risk_without_training_data(self, spark):
        assert values(
            score_recent_orders(make_silver(spark, orders=[make_order(1)])), "risk"
        ) == [0.5]


class TestSegments:
    def test_rfm_profiles_match_reference_sql(self, spark, any_dir):
        expected = query_duckdb(
            any_dir,
            """SELECT customer_id, max(max(order_day)) OVER () - max(order_day),
                count(DISTINCT order_id), coalesce(sum(gross), 0)
            FROM lines SEMI JOIN src_customers USING (customer_id)
            WHERE order_day IS NOT NULL GROUP BY customer_id ORDER BY customer_id""",
        )
        assert (
            values(models.customer_segments(spark, any_dir).drop("segment")) == expected
        )

    @pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
    def test_clusters_are_compact_and_converged(self, spark, data_root, scale):
        self.assert_tight_and_settled(
            models.customer_segments(spark, str(data_root / scale))
        )

    def test_clusters_are_compact_and_converged_for_large_customer_base(self, spark):
        profiles_df = spark.range(60_000).selectExpr(
            "id AS customer_id",
            "int(exp(6 * rand(1))) AS recency_days",
            "bigint(exp(4 * rand(2))) AS orders",
            "orders * exp(3 + rand(3)) AS gross_sales",
        )
        self.assert_tight_and_settled(assign_segments(profiles_df))

    @staticmethod
    def assert_tight_and_settled(segments_df):
        rows = numpy.array(values(segments_df), float)
        log_features = numpy.log1p(rows[:, 1:4].clip(0))
        segments = rows[:, 4].astype(int)
        points = (log_features - log_features.mean(0)) / log_features.std(0)
        assert set(segments) == set(range(5))
        centroids = numpy.array([points[segments == n].mean(0) for n in range(5)])
        squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
        assert (squared_distances.argmin(1) == segments).mean() >= 0.95
        assert ((points - centroids[segments]) ** 2).sum() <= 0.45 * (points**2).sum()

    @pytest.mark.parametrize("prices", [[5], [5, 5, 5], [5, 5, 900]])
    def test_handles_fewer_distinct_profiles_than_segments(
        self, spark, tmp_path, prices
    ):
        data_dir = write_feed(
            tmp_path,
            src_customers=[{"customer_id": n} for n in range(len(prices))],
            src_orders=[make_order(n, customer_id=n) for n in range(len(prices))],
            src_order_items=[
                make_order_item(n, n, unit_price=Decimal(p))
                for n, p in enumerate(prices)
            ],
        )
        segments = values(models.customer_segments(spark, data_dir), "segment")
        assert (len(segments), len(set(segments))) == (len(prices), len(set(prices)))
