from collections import Counter
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, read_texts, with_conflicting_columns
from tests.support import values
from tillhouse.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_best_fit,
)
from tillhouse.llm.queries import BYTE_TOKENIZER, packed_pieces
from tillhouse.llm.tokens import load_tokenizer, get_tokenizer_path


def validate_sequence_loads(packed):
    loads = Counter()
    for sequence_id, offset, length in values(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(max_examples=300, database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 15)))
def test_histogram_plan_matches_per_piece_best_fit(histogram):
    loads = Counter()
    for slots in plan_best_fit(histogram, 20):
        for i in range(slots.end_rank - slots.first_rank):
            loads[slots.first_sequence + i // slots.each] += slots.length
    assert sorted(loads.values()) == brute_force.best_fit_loads(
        Counter(histogram).elements(), 20
    )


def test_pieces_match_library_token_ids_and_best_fit_packing(spark, corpus_dir):
    tokenizer = load_tokenizer(get_tokenizer_path(BYTE_TOKENIZER))
    expected = []
    for doc_id, text in read_texts(corpus_dir).items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            checksum = crc32(brute_force.pack_token_ids(ids[start:end]))
            expected.append((doc_id, piece, start, end - start, checksum))
    packed = packed_pieces(spark, corpus_dir)
    assert values(packed.drop("sequence_id", "offset")) == expected
    assert validate_sequence_loads(packed) == brute_force.best_fit_loads(
        [row[3] for row in expected], 2048
    )


def test_packing_handles_skewed_piece_lengths(spark):
    pieces = spark.range(30_000).selectExpr(
        "id doc_id",
        "0 piece",
        "0 start",
        "IF(id % 3 = 0, 7, id % 16 + 1) length",
        "0 ids_crc32",
    )
    loads = validate_sequence_loads(pack_pieces(pieces, 16))
    assert loads[-1] == 16 and [sum(loads)] == values(pieces, "sum(length)")
    with pytest.raises(ValueError, match="1 to 15"):
        pack_pieces(pieces, 15)


def test_edge_case_rows_and_exact_fits_pack_into_full_sequences(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    a, b = load_tokenizer(path).encode("a a").ids
    docs = make_documents_df(
        spark, [(1, "a a a"), (2, "a a a a"), (None, None), (3, "a a"), (3, "a a")]
    )
    sequences = assemble_sequences(
        pack_pieces(tokenize_and_split(with_conflicting_columns(docs), path, 4, 9), 4)
    )
    actual = values(sequences, "ids")
    assert actual == sorted([[a, b, b, 9], [b, b, b, 9], [a, b, 9, a], [a, b, 9, 9]])
