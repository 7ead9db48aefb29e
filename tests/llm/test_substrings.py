from random import Random

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    read_texts,
    with_conflicting_columns,
)
from tests.support import values
from tillhouse.llm.lempel_ziv import ReferenceIndex
from tillhouse.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from tillhouse.llm.substrings import deduplicate_substrings, find_repeated_factors

TEXT_STRATEGY = st.text("abc", max_size=40)


@settings(max_examples=500, database=None, deadline=None)
@given(TEXT_STRATEGY, TEXT_STRATEGY, st.integers(1, 5), st.none() | st.integers(0, 20))
def test_factors_match_reference_and_cover_all_matching_windows(
    block, text, window, position
):
    text = text if position is None else (block + text)[position:]
    limit = len(block) if position is None else position
    covered = set()
    for start, length, source in ReferenceIndex(block).long_factors(
        text, window, position
    ):
        assert length >= window and source < limit + start
        assert text[start : start + length] == block[source : source + length]
        covered.update(range(start, start + length))
    assert covered == {
        start + n
        for start in range(len(text) - window + 1)
        if 0 <= block.find(text[start : start + window]) < limit + start
        for n in range(window)
    }


def test_finds_repeat_across_factor_boundary():
    assert list(ReferenceIndex("abcd.cdef").long_factors("abcdef", 4)) == [
        (0, 4, 0),
        (2, 4, 5),
    ]


def test_repeated_passages_matches_brute_force_and_sql(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    word_counts = [len(brute_force.words(text)) for text in texts.values()]
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained),
            brute_force.sha256_hex(" ".join(retained)),
        )
        for doc_id, n_words, retained in zip(
            texts, word_counts, brute_force.deduplicate_words(texts.values(), 20)
        )
    ]
    assert values(repeated_passages(spark, corpus_dir)) == expected
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    assert sorted(connection.sql(REPEATED_PASSAGES_SQL).fetchall()) == expected


@pytest.mark.parametrize(("window", "block"), [(1, 2), (9, 4), (14, 256)])
def test_deduplication_matches_brute_force_on_two_word_vocabulary(spark, window, block):
    rng = Random(window)
    texts = [
        " ".join(rng.choices(["a", "bé"], k=rng.randint(0, 60))) for _ in range(150)
    ]
    deduplicated = values(
        deduplicate_substrings(make_documents_df(spark, texts), window, block),
        "doc_id",
        "text",
    )
    assert [
        brute_force.words(text) for _, text in deduplicated
    ] == brute_force.deduplicate_words(texts, window)


def test_deduplicates_repeats_within_a_document(spark):
    cases = [
        (period, 20 + period + extra)
        for period in range(1, 30)
        for extra in (-1, 0, 9, 300)
    ]
    texts = [" ".join(f"{p}/{size}/{n % p}" for n in range(size)) for p, size in cases]
    deduplicated = values(
        deduplicate_substrings(make_documents_df(spark, texts)), "doc_id", "text"
    )
    assert [
        brute_force.words(text) for _, text in deduplicated
    ] == brute_force.deduplicate_words(texts, 20)


def test_frequent_passage_is_retained_only_in_first_document(spark):
    passage = " ".join(brute_force.words(prose(1, 25)))
    docs_df = spark.range(3000).selectExpr(
        "id doc_id", f"concat(id, ' {passage} ', id) text"
    )
    factors = values(find_repeated_factors(docs_df).distinct())
    covered = {
        (doc_id, pos) for doc_id, start, end, *_ in factors for pos in range(start, end)
    }
    assert covered == {
        (doc_id, pos) for doc_id in range(1, 3000) for pos in range(1, 26)
    }
    assert all(
        source_id < doc_id and source_start == start
        for doc_id, start, _, source_id, source_start in factors
    )


def test_handles_whitespace_null_or_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x"),
        (2, " x\n a\tb c  y\nz a b c\n"),
        (3, "a b c"),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, "a b c"), (4, None)])
    deduplicated_df = deduplicate_substrings(
        with_conflicting_columns(docs_df), window=3
    )
    assert values(deduplicated_df, "doc_id", "text", "n_removed", "removed") == [
        (None, "a b c", 0, []),
        (1, "a b c", 0, []),
        (2, " x\n y\nz", 6, [(1, 4), (6, 9)]),
        (3, "", 3, [(0, 3)]),
        (4, None, 0, []),
    ]
    assert_conflicting_columns_preserved(deduplicated_df, ["n_words", "removed"])
