import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_mixed_texts,
    prose,
    with_conflicting_columns,
)
from tests.support import values
from tillhouse.llm.documents import join_on_document_key
from tillhouse.llm.fingerprints import (
    find_similar_pairs,
    count_neighbours,
    fingerprint_documents,
)
from tillhouse.sources.scratch import materialize


def test_fingerprints_match_reference_weighted_simhash(spark):
    actual = values(
        fingerprint_documents(make_documents_df(spark, make_mixed_texts())),
        "doc_id",
        "fingerprint",
    )
    assert [fingerprint % 2**64 for _, fingerprint in actual] == [
        brute_force.simhash(
            brute_force.words((text or "").lower()), 2, lambda x: min(len(x), 32)
        )
        for text in make_mixed_texts()
    ]


@pytest.mark.parametrize(
    ("radius", "key_blocks", "bucket_rows"),
    [(3, 3, 2000), (3, 3, 12), (1, 1, 2000), (0, 1, 2000)],
)
def test_block_tables_find_each_similar_pair_once(
    spark, radius, key_blocks, bucket_rows
):
    fingerprints = brute_force.make_fingerprint_clusters(12, 30)
    df = spark.createDataFrame(
        [(x,) for x in [*fingerprints, *fingerprints[:5], None]], "fingerprint long"
    )
    actual = find_similar_pairs(materialize(df), radius, key_blocks, bucket_rows)
    assert values(actual) == brute_force.close_pairs(fingerprints, radius)


def test_count_neighbours_handles_edge_case_ids_and_conflicting_columns(spark):
    text = prose(1, 2000)
    rows = [(1, text), (1, text), (2, f"{text} more"), (None, text.upper())]
    rows += [(3, prose(2)), (3, None)]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    counts_df = count_neighbours(
        materialize(join_on_document_key(docs, fingerprint_documents(docs)))
    )
    assert values(counts_df, "doc_id", "n_near", "first_near_id") == [
        (None, 3, 1),
        (1, 3, 1),
        (1, 3, 1),
        (2, 3, 1),
        (3, 0, 3),
        (3, 0, 3),
    ]
    assert_conflicting_columns_preserved(counts_df, ["fingerprint", "n_near"])
