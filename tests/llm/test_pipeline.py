import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import values
from tillhouse.llm import queries
from tillhouse.llm.tokens import load_tokenizer, get_tokenizer_path
from tillhouse.sources.scratch import materialize

QUERIES = [
    queries.balanced_shards,
    queries.repeated_passages,
    queries.packed_pieces,
    queries.quality_scores,
    queries.token_records,
    queries.bpe_round_trip,
    queries.near_duplicate_components,
    queries.quality_verdicts,
    corpus_pipeline.run,
]


def test_packed_output_reflects_every_stage(spark, tmp_path):
    # The token is a fake test credential.
    passage = prose(900, 60)
    token = "0123abcd" * 5
    long_text = prose(901, 3000)
    clean_texts = {n: prose(n) for n in range(80)} | {
        80: long_text,
        81: f"{prose(81)} {passage}",
    }
    dirty_texts = {
        90: prose(90).replace(" ", "### "),
        91: prose(91).replace(" ", "$$$ "),
        92: "too short",
        93: prose(5),
        94: f"{long_text} edited",
        95: f"{passage} {prose(95)}",
        96: f"{prose(96)} token={token}",
    }
    labels = [(n, 1) for n in range(80)] + [(90, 0)]
    packed = corpus_pipeline.run(
        spark, write_corpus(tmp_path, (clean_texts | dirty_texts).items(), labels)
    )

    ids_by_doc = {}
    for doc_id, _, piece_ids in values(packed, "doc_id", "piece", "ids"):
        ids_by_doc[doc_id] = ids_by_doc.get(doc_id, []) + piece_ids
    tokenizer = load_tokenizer(get_tokenizer_path(queries.BYTE_TOKENIZER))
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert texts == clean_texts | {95: prose(95), 96: f"{prose(96)} token=[REDACTED]"}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_columns_for_edge_case_rows(
    spark, no_documents_dir, name, stage
):
    # The password is a fake test credential.
    text = f"{prose(1)} password=hunter22 {prose(2, 30)}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(3)),
        (50, prose(2, 200)),
        (51, text),
        (51, text),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows).selectExpr(
            "* EXCEPT (lang)", "string(NULL) AS lang"
        )
    )
    result = materialize(stage(spark, docs, no_documents_dir))
    assert result.dtypes == docs.dtypes
    assert_conflicting_columns_preserved(result)
    assert result.filter("n_chars != length(text)").isEmpty()
    assert {None, 50, 51} <= set(values(result, "doc_id"))
    unchanged_texts = values(result.filter("doc_id = 50"), "text")
    assert list(map(brute_force.words, unchanged_texts)) == [
        brute_force.words(prose(2, 200))
    ]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_corpus_returns_no_rows(spark, no_documents_dir, query):
    assert query(spark, no_documents_dir).collect() == []
