"""Rule-based quality filtering with thresholds calibrated on labelled documents.

Angelopoulos et al., "Learn then Test" (2021). The rules and their nominal thresholds are fixed
independently of the labels, so all labelled documents form a holdout set. Per stratum, one
`tolerance` scales all thresholds. Tolerances are tested from loosest to strictest with an exact
binomial test on false rejections. Rejections increase monotonically, so this fixed-sequence test
needs no multiple-testing correction; a Bonferroni correction is applied across strata. No Python
runs on executors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.documents import unpack_row
from tillhouse.llm.text_stats import add_text_stats, ratio_or_zero
from tillhouse.operators.frames import aggregate_by
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize, materialize_counted

BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
# Rule name -> (numerator column, denominator column, ratio threshold at a tolerance of 1).
RULES = {
    "symbols": ("n_symbols", "n_words", 0.1),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.3),
    "repeated_words": ("n_repeat_words", "n_words", 0.3),
    "capitals": ("n_capitals", "word_chars", 0.2),
    "non_letters": ("n_non_letters", "word_chars", 0.2),
    "word_length": ("word_chars", "n_words", 10.0),
}
TOLERANCES = [2 ** (step / 4) for step in range(-2, 25)]
_TERMS_PER_STEP = 4096


def apply_quality_rules(
    doc_stats: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate and evaluate the rules on materialized output of `text_stats.add_text_stats`."""
    thresholds = calibrate_thresholds(
        doc_stats, labels, stratum_col, max_false_rejection, confidence
    )
    return evaluate_rules(doc_stats, thresholds, stratum_col)


def drop_rejected(
    docs: DataFrame, labels: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules` unchanged; duplicates pass or fail together."""
    content_hash = xxhash64("doc_id", "text", stratum_col)
    key = struct("doc_id", content_hash.alias("content")).alias("key")
    doc_stats = materialize(
        add_text_stats(docs.select(key, "doc_id", "text", stratum_col)).drop("text")
    )
    rejected_keys = (
        apply_quality_rules(doc_stats, labels, stratum_col)
        .filter("NOT kept")
        .select("key")
    )
    packed = docs.select(key, struct("*").alias("row"))
    return unpack_row(
        lookup(packed, materialize(rejected_keys.distinct()), "key", "left_anti")
    )


def calibrate_thresholds(
    doc_stats: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Select a `tolerance` per `stratum`, with its `good`, `good_rejected` and `bad_kept` counts.

    With probability `confidence`, the false rejection rate among good documents that pass the base
    rule is at most `max_false_rejection` in all strata simultaneously. Of the tolerances that pass
    the binomial test, the one with the fewest errors is selected, taking the median on ties. Strata
    with too few good documents for any tolerance to pass are omitted. Null is its own stratum.
    """
    if not (0 < max_false_rejection < 1 and 0.5 <= confidence < 1):
        raise ValueError("The rate must lie in (0, 1) and the confidence in [0.5, 1).")
    grid = array(*map(lit, TOLERANCES))
    severities = doc_stats.filter(f"NOT ({BASE_FAILURE_CONDITION})").select(
        "doc_id",
        _stratum_key(stratum_col),
        greatest(*_normalised_rule_ratios().values()).alias("severity"),
    )
    num_exceeded = size(F.filter(grid, lambda tolerance: col("severity") > tolerance))
    histogram = materialize(
        lookup(severities, clean_quality_labels(labels), "doc_id", "inner")
        .groupBy("doc_id", "key", "quality")
        .agg(F.max(num_exceeded).alias("exceeded"))
        .groupBy("key", "quality", "exceeded")
        .count()
    )
    strata = materialize_counted(
        aggregate_by(histogram, ["key"], good="sum(quality * count)")
    )
    alpha = (1 - confidence) / max(strata.size, 1)
    max_rejections = max_allowed_failures(col("good"), max_false_rejection, alpha)
    error_counts = aggregate_by(
        histogram.select("*", posexplode(grid).alias("step", "tolerance")),
        ["key", "tolerance"],
        good_rejected="sum(IF(quality = 1 AND exceeded > step, count, 0))",
        bad_kept="sum(IF(quality = 0 AND exceeded <= step, count, 0))",
    )
    total_errors = col("good_rejected") + col("bad_kept")
    candidate = struct("tolerance", "good", "good_rejected", "bad_kept")
    return materialize(
        error_counts.join(
            materialize(strata.rows.withColumn("allowed", max_rejections)), "key"
        )
        .filter("good_rejected <= allowed")
        .withColumn(
            "is_best",
            total_errors == F.min(total_errors).over(Window.partitionBy("key")),
        )
        .filter("is_best")
        .groupBy("key")
        .agg(sort_array(collect_list(candidate)).alias("best"))
        .selectExpr("key.stratum", "best[int(size(best) DIV 2)] AS chosen")
        .select("stratum", "chosen.*")
    )


def evaluate_rules(
    doc_stats: DataFrame, thresholds: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Add `base_failed`, `failed_rules` and `kept` using the output of `calibrate_thresholds`.

    A value equal to its threshold passes. Empty and null texts fail the base rule, which is the
    only rule applied in strata without a tolerance. Rows are evaluated independently of their ids.
    """
    ratios = _normalised_rule_ratios()
    packed = doc_stats.select(
        struct("*").alias("row"),
        _stratum_key(stratum_col),
        expr(BASE_FAILURE_CONDITION).alias("base_failed"),
        *(ratio.alias(name) for name, ratio in ratios.items()),
    )
    failed_rules = (when(col(name) > col("tolerance"), name) for name in ratios)
    evaluated = (
        lookup(packed, thresholds.select(_stratum_key("stratum"), "tolerance"), "key")
        .withColumn("failed_rules", array_compact(array(*failed_rules)))
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
    )
    return unpack_row(evaluated, "base_failed", "failed_rules", "kept")


def clean_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one `quality` per `doc_id`, ignoring non-binary values and resolving conflicts to 0."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))


def max_allowed_failures(trials: Column, rate: float, alpha: float) -> Column:
    """Return the critical value of a lower-tailed binomial test at significance `alpha` <= 0.5.

    This is the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1 if there is none.
    Probabilities are summed in log space and in batches to avoid overflow on large inputs.
    """

    def make_state(log_pmf: Column, log_cdf: Column, critical_value: Column) -> Column:
        return struct(
            log_pmf.alias("term"),
            log_cdf.alias("total"),
            critical_value.alias("allowed"),
        )

    def accumulate_term(acc: Column, failures: Column) -> Column:
        log_pmf = acc["term"] + log(
            (trials - failures) / (failures + 1) * (rate / (1 - rate))
        )
        log_cdf = acc["total"] + log1p(exp(log_pmf - acc["total"]))
        is_significant = acc["total"] <= log(lit(alpha))
        return make_state(
            log_pmf, log_cdf, when(is_significant, failures).otherwise(acc["allowed"])
        )

    def accumulate_batch(acc: Column, batch_start: Column) -> Column:
        batch_end = least(batch_start + (_TERMS_PER_STEP - 1), mean)
        return aggregate(sequence(batch_start, batch_end), acc, accumulate_term)

    mean = floor(trials * rate)
    log_pmf_zero = trials * log1p(lit(-rate))
    batch_starts = sequence(
        lit(0).cast("long"), mean, lit(_TERMS_PER_STEP).cast("long")
    )
    return aggregate(
        batch_starts,
        make_state(log_pmf_zero, log_pmf_zero, lit(-1).cast("long")),
        accumulate_batch,
    )["allowed"]


def _normalised_rule_ratios() -> dict[str, Column]:
    """Return each rule's ratio divided by its nominal threshold."""
    return {
        name: ratio_or_zero(numerator, denominator) / threshold
        for name, (numerator, denominator, threshold) in RULES.items()
    }


def _stratum_key(stratum_col: str) -> Column:
    """Wrap the stratum column in a struct to use as a null-safe join key."""
    return struct(col(stratum_col).alias("stratum")).alias("key")
