"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.frames import derive_columns, aggregate_by
from tillhouse.session import run_in_parallel
from tillhouse.silver.view import Silver
from tillhouse.sources.scratch import materialize

NUM_SEGMENTS = 5
# Number of fits with different seeds; the model with the lowest training cost is kept.
NUM_RESTARTS = 3
MAX_ITERATIONS = 50
# A fit converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.02

_FEATURES = ("recency_days", "orders", "gross_sales")


def segment_customers(silver: Silver) -> DataFrame:
    """Return the RFM profile and segment of each customer with a purchase."""
    return assign_segments(build_rfm_profiles(silver))


def build_rfm_profiles(silver: Silver) -> DataFrame:
    """Compute days since the last purchase, order count and gross sales per known customer."""
    order_totals = aggregate_by(
        silver.clean("order_items"), ["order_id"], gross="sum(gross_amount)"
    )
    customer_totals = aggregate_by(
        silver.clean("orders")
        .filter("order_date IS NOT NULL")
        .join(order_totals, "order_id"),
        ["customer_id"],
        last_day="max(order_date_only)",
        orders="count(*)",
        gross_sales=sum_or_zero("gross"),
    )
    known_customers = materialize(
        customer_totals.join(silver.clean("customers"), "customer_id", "left_semi")
    )
    return known_customers.withColumn(
        "today", known_customers.selectExpr("max(last_day)").scalar()
    ).selectExpr(
        "customer_id",
        "datediff(today, last_day) AS recency_days",
        "orders",
        "gross_sales",
    )


def assign_segments(profiles: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add a `segment` column using k-means on log-transformed, standardised features.

    The log transform keeps shared accounts and trade buyers from dominating the distances.
    """
    log_features = [f"ln(1 + double(greatest({feature}, 0)))" for feature in _FEATURES]
    stats = profiles.selectExpr(
        *(f"array(avg({x}), stddev_pop({x}))" for x in log_features)
    ).first()
    scaled_features = [
        f"({x} - {mean}D) / {sd}D" for x, (mean, sd) in zip(log_features, stats) if sd
    ]
    if not scaled_features:
        return derive_columns(profiles, segment="0")

    features_df = materialize(
        derive_columns(profiles, features=f"array({', '.join(scaled_features)})")
    )
    points = features_df.withColumn("features", array_to_vector("features"))
    fit_tasks = (
        partial(_fit_kmeans, points, segments, seed) for seed in range(NUM_RESTARTS)
    )
    best_model = min(
        run_in_parallel(profiles.sparkSession, fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )
    return best_model.transform(points).drop("features")


def _fit_kmeans(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    return KMeans(
        k=segments,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        seed=seed,
        predictionCol="segment",
    ).fit(points)
