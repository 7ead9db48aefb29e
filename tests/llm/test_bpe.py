import json
import tracemalloc
from hashlib import sha256
from itertools import islice
from pathlib import Path
from random import Random

import numpy
import pyarrow
import pytest
from tokenizers import Tokenizer, models

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_texts,
    with_conflicting_columns,
)
from tests.support import values
from tillhouse.llm.bpe import (
    MergeTable,
    StreamDecoder,
    StreamEncoder,
    Transducer,
    decode_documents,
    encode_documents,
)
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from tillhouse.llm.tokens import library_encoder, load_tokenizer, get_tokenizer_path


@pytest.fixture(params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def path(request):
    return get_tokenizer_path(request.param)


def make_adversarial_texts():
    """Generate deliberately garbled texts to stress-test pre-tokenization and normalization."""
    rng = Random(0)
    edge_cases = [text for text in EDGE_CASE_TEXTS if text is not None]
    fragments = [
        *set("".join(edge_cases)),
        *"   \n\n''.,!",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    fragments += [chr(code) for code in range(0x3001) if chr(code).isspace()]
    fuzzed = ["".join(rng.choices(sorted(fragments), k=40)) for _ in range(1500)]
    long_word = "".join(filter(str.isalpha, prose(1, 3000)))
    runs = [long_word, "!" * 2000 + "'s", "ab" * 1000 + "a", " " * 1500 + "x"]
    return [
        prose(2, 5000),
        "a word that lower case splits: İİİ",
        *edge_cases,
        *fuzzed,
        *runs,
    ]


def test_both_encoders_match_library_on_full_texts(path):
    texts = make_adversarial_texts()
    expected = [
        x.ids
        for x in load_tokenizer(path).encode_batch(texts, add_special_tokens=False)
    ]
    encoder = StreamEncoder(path)
    assert [list(encoder.encode(text)) for text in texts] == expected
    for _ in ("cold cache", "warm cache"):
        ids, offsets = library_encoder(path)(
            pyarrow.array(["skipped", *texts]).slice(1)
        )
        assert [
            token_ids.tolist() for token_ids in numpy.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("size", [1, 2, 7, 30])
def test_token_ids_are_independent_of_slice_size(path, monkeypatch, size):
    monkeypatch.setattr("tillhouse.llm.bpe.SLICE_CHARS", size)
    rng = Random(size)
    runs = ["a", "é", "e\u0301", "'", "l", "!", "7", " ", "\n", "語", "'re"]
    texts = make_adversarial_texts()[:300] + [
        "".join(run * rng.choice([1, 1, 2, 9, 20]) for run in rng.choices(runs, k=20))
        for _ in range(300)
    ]
    expected = [
        x.ids
        for x in load_tokenizer(path).encode_batch(texts, add_special_tokens=False)
    ]
    encoder = StreamEncoder(path)
    assert [list(encoder.encode(text)) for text in texts] == expected


def test_very_long_word_streams_first_tokens_with_bounded_memory(path):
    encoder = StreamEncoder(path)
    word = "lookahead" * 1_000_000
    tracemalloc.start()
    first_ids = list(islice(encoder.encode(word), 500))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        first_ids == load_tokenizer(path).encode(word[:20_000]).ids[:500]
        and peak < 200_000
    )


def test_unrecognized_tokenizer_config_falls_back_to_full_text_encoding(tmp_path):
    spec = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    ids, _ = library_encoder(str(tmp_path / "other.json"))(
        pyarrow.array(["one, two\nthree"])
    )
    assert (
        ids.tolist()
        == Tokenizer.from_str(json.dumps(spec)).encode("one, two\nthree").ids
    )


@pytest.mark.parametrize("seed", range(40))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 12:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 6:
            merges.append(pair)
            tokens.append("".join(pair))
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    table = MergeTable(json.loads(tokenizer.to_str())["model"])
    text = "".join(rng.choices(tokens, k=1500))
    transducer = Transducer(table)
    ids = []
    for symbol in text:
        ids += transducer.feed(symbol)
        assert len(transducer.pending) <= table.buffer_size < 100
    assert ids + transducer.end_word() == tokenizer.encode(text).ids


def test_lookahead_equals_merge_chain_length():
    def make_merge_table(*merges):
        vocabulary = {
            token: n for n, token in enumerate([*"abcde", *map("".join, merges)])
        }
        spec = Tokenizer(models.BPE(vocabulary, list(map(tuple, merges)))).to_str()
        return MergeTable(json.loads(spec)["model"])

    assert make_merge_table("de", "cd", "bc", "ab").lookahead == 4
    assert make_merge_table("ab", "bc", "cd", "de").lookahead == 1
    with pytest.raises(ValueError, match="ahead of"):
        make_merge_table(("ab", "c"), "ab")


def test_stream_decoder_matches_library(path):
    rng = Random(0)
    tokenizer = load_tokenizer(path)
    decoder = StreamDecoder(path)
    candidates = [*range(256), *rng.sample(range(49_000), 50), 49_407, 50_256, 99_999]
    for size in [0, 1, *[30] * 500]:
        ids = rng.choices(candidates, k=size)
        text = "".join(decoder.feed([token]) for token in ids) + decoder.finish()
        assert text == tokenizer.decode(ids, skip_special_tokens=False)


def test_round_trip_query_matches_library(spark, corpus_dir):
    tokenizer = load_tokenizer(get_tokenizer_path(WORD_TOKENIZER))
    expected = []
    for doc_id, text in read_texts(corpus_dir).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded_hash = brute_force.sha256_hex(
            tokenizer.decode(ids, skip_special_tokens=False)
        )
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(brute_force.pack_token_ids(ids)).hexdigest(),
                decoded_hash,
            )
        )
    assert values(bpe_round_trip(spark, corpus_dir)) == expected


def test_byte_level_round_trip_handles_edge_case_ids_and_conflicting_columns(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [(None, text) for text in EDGE_CASE_TEXTS] + [(1, "a")] * 2
        )
    )
    decoded = decode_documents(encode_documents(docs, path), path)
    assert values(decoded, "doc_id", "text", "`odd.name`", "tags[1]") == values(
        docs, "doc_id", "coalesce(text, '')", "'mine'", "2"
    )
    null_ids_df = spark.sql(
        "SELECT CAST(NULL AS array<int>) AS ids UNION ALL SELECT array(int(NULL))"
    )
    assert values(decode_documents(null_ids_df, path), "text") == ["", ""]
