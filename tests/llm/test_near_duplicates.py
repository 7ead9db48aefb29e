import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    read_texts,
    with_conflicting_columns,
)
from tests.support import values
from tillhouse.llm.near_duplicates import (
    find_pairs_by_anchor,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillhouse.llm.queries import near_duplicate_components
from tillhouse.sources.scratch import materialize


def brute_force_components(texts):
    """Return (id, fingerprint, minimum id in the connected component) by comparing all pairs."""
    lowercased = {
        doc_id: text.encode().lower().decode() for doc_id, text in texts.items()
    }
    hashes = {
        doc_id: brute_force.simhash(brute_force.words(x), 3)
        for doc_id, x in lowercased.items()
    }
    component_ids = {}
    for root_id in sorted(hashes):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += [
                    n
                    for n in hashes
                    if brute_force.hamming_distance(hashes[n], hashes[doc_id]) <= 2
                ]
    return [
        (doc_id, f"{hashes[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(hashes)
    ]


def test_components_query_matches_brute_force(spark, corpus_dir):
    actual = near_duplicate_components(spark, corpus_dir)
    assert values(actual) == brute_force_components(read_texts(corpus_dir))


def test_near_duplicates_are_grouped_transitively(spark):
    texts = {n: prose(1, 600 + 3 * n) for n in range(60)}
    expected = brute_force_components(texts)
    hashes = {doc_id: int(hex_hash, 16) for doc_id, hex_hash, _ in expected}
    assert (
        max(
            brute_force.hamming_distance(hashes[n], hashes[root_id])
            for n, _, root_id in expected
        )
        > 2
    )
    groups = find_near_duplicate_groups(make_documents_df(spark, texts.items()))
    assert values(groups, "doc_id", "component_id") == [
        (n, root_id) for n, _, root_id in expected
    ]


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(2, 2000), (2, 4), (1, 2000), (3, 2000)]
)
def test_anchors_find_each_similar_pair_once(spark, distance, bucket_rows):
    fingerprints = brute_force.make_fingerprint_clusters(40, 20)
    df = materialize(
        spark.createDataFrame([(x,) for x in fingerprints], "fingerprint long")
    )
    actual = find_pairs_by_anchor(df, distance, bucket_rows)
    assert values(actual) == brute_force.close_pairs(fingerprints, distance)


def test_keeps_one_row_per_group_with_edge_case_ids_and_conflicting_columns(spark):
    a, b, c = map(prose, range(3))
    rows = [
        (None, a),
        (5, a),
        (5, a),
        (9, a),
        (5, b),
        (None, c),
        (None, c),
        (7, None),
        (8, " "),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, c),
        *sorted([(5, a), (5, b)]),
        (7, None),
    ]
    assert_conflicting_columns_preserved(deduplicated_df)
