from fractions import Fraction
from itertools import accumulate
from math import comb

import pytest
from pyspark.sql.functions import col, expr

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_labels_df,
    prose,
    read_labels,
    read_texts,
    with_conflicting_columns,
)
from tests.support import values
from tillhouse.llm.corpus import load_documents
from tillhouse.llm.quality_rules import (
    max_allowed_failures,
    apply_quality_rules,
    calibrate_thresholds,
    drop_rejected,
    evaluate_rules,
)
from tillhouse.llm.queries import quality_verdicts
from tillhouse.llm.text_stats import COUNT_COLUMNS, add_text_stats
from tillhouse.operators.frames import derive_columns
from tillhouse.sources.scratch import materialize


def test_counts_match_brute_force_and_base_rule_failures_are_rejected(
    spark, corpus_dir
):
    rows = values(quality_verdicts(spark, corpus_dir))
    texts = read_texts(corpus_dir)
    assert [row[:7] for row in rows] == [
        (n, *brute_force.baseline_text_stats(x)) for n, x in texts.items()
    ]
    assert not any(row[6] and row[7] for row in rows)


def test_binomial_bound_is_exact(spark):
    def compute_exact_bound(trials):
        terms = (comb(trials, k) * 19 ** (trials - k) for k in range(trials + 1))
        return (
            sum(Fraction(x, 20**trials) <= Fraction(1, 80) for x in accumulate(terms))
            - 1
        )

    sizes = [0, 1, 85, 86, 200, 1500]
    df = spark.createDataFrame([(n,) for n in [*sizes, 1_000_000]], "n long")
    actual = values(
        df.select(max_allowed_failures(col("n"), 0.05, 0.0125).alias("k")), "k"
    )
    assert actual[:-1] == list(map(compute_exact_bound, sizes))
    assert actual[-1] == pytest.approx(50_000 - 2.2414 * 47_500**0.5, abs=2)


def test_false_rejection_rate_is_bounded_per_stratum_even_if_low_quality_rows_pass(
    spark,
):
    # Half the rows are low quality (40 to 59 symbols). Good prose has up to 19, good code up to 99.
    df = derive_columns(
        spark.range(8040),
        **dict.fromkeys(COUNT_COLUMNS, "0") | {"n_words": "100"},
        doc_id="id",
        quality="int(id % 2)",
        lang="CASE WHEN id < 4000 THEN 'prose' WHEN id >= 8000 THEN 'rare' END",
    )
    symbols_expr = (
        "IF(quality = 0, 40 + id DIV 2 % 20, id DIV 2 % IF(lang IS NULL, 100, 20))"
    )
    stats_df = derive_columns(df, n_symbols=symbols_expr)
    thresholds_df = calibrate_thresholds(stats_df, df.select("doc_id", "quality"))
    assert values(thresholds_df, "stratum", "good") == [(None, 2000), ("prose", 2000)]

    pass_rates_df = (
        evaluate_rules(stats_df, thresholds_df)
        .groupBy("lang", "quality")
        .agg(expr("avg(int(kept))"))
    )
    pass_rates = {
        (lang, quality): rate for lang, quality, rate in pass_rates_df.collect()
    }
    assert (pass_rates["prose", 1], pass_rates["prose", 0]) == (1, 0)
    assert pass_rates[None, 1] >= 0.95 and pass_rates[None, 0] == 1
    assert pass_rates["rare", 1] == pass_rates["rare", 0] == 1


def test_rules_generalize_to_held_out_labels(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    labels = read_labels(corpus_dir)
    stats_df = materialize(
        add_text_stats(load_documents(spark, corpus_dir).repartition(8)).drop("text")
    )
    calibration_df = make_labels_df(
        spark, [pair for pair in labels.items() if pair[0] % 2]
    )
    held_out_df = apply_quality_rules(stats_df, calibration_df).filter(
        "doc_id % 2 = 0 AND NOT base_failed"
    )
    outcomes = [
        (labels[n], kept)
        for n, kept in values(held_out_df, "doc_id", "kept")
        if n in labels
    ]
    assert outcomes.count((1, False)) <= 0.01 * outcomes.count((1, True))
    assert outcomes.count((0, True)) <= 0.05 * outcomes.count((0, False))


def test_drop_rejected_handles_edge_case_ids_labels_and_conflicting_columns(spark):
    good, bad = prose(0), prose(1).replace(" ", "$$ ")
    labelled = [(n, prose(n) if n % 10 else bad) for n in range(100, 200)]
    labels = [(n, int(n % 10 > 0)) for n, _ in labelled] + [
        (None, 1),
        (101, None),
        (110, 1),
    ]
    edge_cases = [
        (None, good),
        (None, bad),
        (1, good),
        (1, good),
        (1, bad),
        (2, None),
        (3, ""),
    ]
    filtered_df = drop_rejected(
        with_conflicting_columns(make_documents_df(spark, labelled + edge_cases)),
        make_labels_df(spark, labels),
    )
    assert values(filtered_df, "doc_id") == [
        None,
        1,
        1,
        *(n for n, _ in labelled if n % 10),
    ]
    assert_conflicting_columns_preserved(filtered_df)
