from zlib import crc32

import numpy
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_labels_df,
    prose,
    read_labels,
    read_texts,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import values
from tillhouse.llm.classifier import fit_quality_model, fit_isotonic_curve
from tillhouse.llm.queries import quality_scores
from tillhouse.llm.text_stats import add_text_stats
from tillhouse.sources.scratch import materialize


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    corpus_dir = str(data_root / "sf0.01")
    labels = read_labels(corpus_dir)
    rows = values(quality_scores(spark, corpus_dir))
    held_out = {
        doc_id for doc_id in read_texts(corpus_dir) if crc32(b"%d" % doc_id) % 3 == 1
    }
    assert [row[:2] for row in rows] == [
        (n, n in held_out) for n in read_texts(corpus_dir)
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for *_, score, predicted in rows
    )
    errors = [
        abs(score - labels[n])
        for n, is_held_out, score, _ in rows
        if is_held_out and n in labels
    ]
    assert numpy.mean(numpy.array(errors) < 0.5) >= 0.97 and numpy.mean(errors) <= 0.05

    flipped_labels = [
        (n, 1 - quality if n in held_out else quality) for n, quality in labels.items()
    ]
    flipped_dir = write_corpus(tmp_path, read_texts(corpus_dir).items(), flipped_labels)
    flipped_rows = values(quality_scores(spark, flipped_dir))
    assert [row[2] for row in flipped_rows] == pytest.approx(
        [row[2] for row in rows], abs=1e-6
    )


def test_isotonic_pools_violators_by_weight():
    knots, probabilities = fit_isotonic_curve(
        [(2, 0.0, 0), (1, 1.0, 1), (3, 6.0, 0), (2, 6.0, 2)]
    )
    assert (list(knots), list(probabilities)) == ([0, 1.75, 3], [0, 0.25, 1])


def test_kernel_learns_nonlinear_decision_boundary(spark):
    sizes = [20, 200, 2000] * 60
    docs = make_documents_df(
        spark, [(n, prose(n, size)) for n, size in enumerate(sizes)]
    )
    stats_df = materialize(add_text_stats(docs))
    labels = make_labels_df(
        spark, [(n, int(size == 200)) for n, size in enumerate(sizes[:165])]
    )
    scored_df = (
        fit_quality_model(stats_df, labels).score(stats_df).filter("doc_id >= 165")
    )
    assert [x > 0.5 for _, x in values(scored_df, "doc_id", "score")] == [
        False,
        True,
        False,
    ] * 5


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (1, None), (None, 0)], 1)]
)
def test_scores_edge_case_rows_with_no_labels_or_single_class(spark, labels, score):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [(1, prose(1, 20_000))] * 2
    stats_df = materialize(
        add_text_stats(with_conflicting_columns(make_documents_df(spark, rows)))
    )
    scored_df = fit_quality_model(stats_df, make_labels_df(spark, labels)).score(
        stats_df
    )
    assert values(scored_df, "score") == [score] * len(rows)
    assert_conflicting_columns_preserved(scored_df, ["n_words", "score"])
