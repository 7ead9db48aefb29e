"""Calibrated quality scoring using kernel ridge regression on document statistics.

See Rahimi and Recht, "Random Features for Large-Scale Kernel Machines" (NIPS 2007). Random Fourier
features of the standardised statistics approximate a Gaussian kernel. The normal equations are
accumulated per partition and aggregated by Spark, so all labels are used and the linear system has
a fixed size. Isotonic regression on leave-one-out scores then maps ridge scores to probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    log1p,
    sqrt,
    stddev_pop,
    struct,
)

from tillhouse.llm.batches import map_columns
from tillhouse.llm.documents import unpack_row
from tillhouse.llm.quality_rules import clean_quality_labels
from tillhouse.llm.text_stats import ratio_or_zero
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

# Ridge scores are clipped to this range and binned at this resolution for calibration.
SCORE_RANGE = (-1.0, 2.0)
BINS_PER_UNIT = 1000


@dataclass(frozen=True)
class RandomFourierFeatures:
    """Random features whose inner products approximate a Gaussian kernel, plus an intercept."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: pa.ListArray) -> np.ndarray:
        samples = statistics.flatten().to_numpy().reshape(-1, len(self.centre))
        cosines = np.cos((samples - self.centre) @ self.frequencies + self.phases)
        return np.column_stack(
            [cosines * np.sqrt(2 / len(self.phases)), np.ones(len(samples))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` on random features, and the knots of the calibration curve."""

    features: RandomFourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, stats_df: DataFrame) -> DataFrame:
        """Add `score`, the probability of quality 1, to the output of `text_stats.add_text_stats`.

        The score depends only on the text: identical texts score the same and null is treated as
        empty. Duplicate rows and rows with a null id are scored like any other.
        """

        def predict_proba(statistics: pa.Array) -> list[pa.Array]:
            # Unlike a matrix product, this sum does not depend on the row's position in its batch.
            scores = np.round((self.features(statistics) * self.weights).sum(axis=1), 9)
            return [pa.array(np.interp(scores, self.knots, self.probabilities))]

        packed = stats_df.select(struct("*").alias("row"), _feature_array())
        return unpack_row(
            map_columns(packed, ["statistics"], "score double", predict_proba), "score"
        )


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    n_components: int = 256,
    bandwidth: float = 3.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit on materialized `text_stats.add_text_stats` rows with a label in `clean_quality_labels`.

    `bandwidth` is the kernel width in standard deviations, computed over all documents.
    With single-class labels every score is close to that class; with no labels it is 0.5.
    """
    features_df = stats_df.select("doc_id", _feature_array())
    feature_map = _fit_fourier_features(features_df, n_components, bandwidth, seed)
    train_df = materialize(
        lookup(features_df, clean_quality_labels(labels), "doc_id", "inner").drop(
            "doc_id"
        )
    )
    gram, moments = _compute_normal_equations(train_df, feature_map)
    # Avoid `np.linalg.inv`: OpenBLAS's threaded LU can deadlock in a process that has forked a JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = (eigenvectors / (eigenvalues + penalty)) @ eigenvectors.T
    weights = inverse @ moments

    def score_leave_one_out(statistics: pa.Array, quality: pa.Array) -> list[pa.Array]:
        features = feature_map(statistics)
        leverage = ((features @ inverse) * features).sum(axis=1)
        scores = (features @ weights - leverage * quality.to_numpy()) / (1 - leverage)
        return [pa.array(np.clip(scores, *SCORE_RANGE)), quality.cast(pa.float64())]

    bins = (
        map_columns(
            train_df,
            ["statistics", "quality"],
            "ridge double, good double",
            score_leave_one_out,
        )
        .groupBy(floor(col("ridge") * BINS_PER_UNIT))
        .agg(count("*"), F.sum("ridge"), F.sum("good"))
        .collect()
    )
    return QualityModel(
        feature_map, weights, *fit_isotonic_curve([row[1:] for row in sorted(bins)])
    )


def fit_isotonic_curve(
    bins: list[tuple[int, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators (PAVA) over ascending bins of (row count, score sum, label sum).

    Returns each pool's mean score and positive rate, both strictly increasing.
    """
    pools: list[np.ndarray] = []
    for pool in map(np.array, bins or [(1, 0.0, 0.5)]):
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, positives = np.transpose(pools)
    return score_sums / counts, positives / counts


def _feature_columns() -> list[Column]:
    """Return log-transformed sizes and square-root-transformed ratios, to reduce right skew."""
    return [
        log1p("n_words"),
        log1p(ratio_or_zero("word_chars", "n_words")),
        log1p(ratio_or_zero("n_words", "n_lines")),
        sqrt(ratio_or_zero("n_symbols", "word_chars")),
        sqrt(ratio_or_zero("n_capitals", "word_chars")),
        sqrt(ratio_or_zero("n_non_letters", "word_chars")),
        sqrt(ratio_or_zero("n_dup_lines", "n_lines")),
        sqrt(ratio_or_zero("n_repeat_words", "n_words")),
    ]


def _feature_array() -> Column:
    return array(*_feature_columns()).alias("statistics")


def _fit_fourier_features(
    features_df: DataFrame, n_components: int, bandwidth: float, seed: int
) -> RandomFourierFeatures:
    columns = [col("statistics")[i] for i in range(len(_feature_columns()))]
    means, stddevs = features_df.select(
        array(*map(avg, columns)), array(*map(stddev_pop, columns))
    ).first()
    length_scales = bandwidth * np.array([max(stddev or 0, 1e-3) for stddev in stddevs])
    rng = np.random.default_rng(seed)
    return RandomFourierFeatures(
        centre=np.array([mean or 0.0 for mean in means]),
        frequencies=rng.standard_normal((len(columns), n_components))
        / length_scales[:, None],
        phases=rng.uniform(0, 2 * np.pi, n_components),
    )


def _compute_normal_equations(
    train_df: DataFrame, feature_map: RandomFourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sums of z z' and z y over all training rows, for features z and label y."""
    n_features = len(feature_map.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, n_features + 1))
        for batch in batches:
            features = feature_map(batch["statistics"])
            sums += features.T @ np.column_stack(
                [features, batch["quality"].to_numpy()]
            )
        indices = np.flatnonzero(np.triu(sums))
        yield pa.record_batch({"cell": indices, "value": sums.flat[indices]})

    partial_sums = train_df.mapInArrow(sum_partition, "cell long, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros((n_features, n_features + 1))
    sums.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    upper = sums[:, :n_features]
    return upper + np.triu(upper, 1).T, sums[:, n_features]
