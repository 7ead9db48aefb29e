from pathlib import Path
from random import Random
from struct import unpack_from
from zlib import crc32

import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    prose,
    read_texts,
    with_conflicting_columns,
)
from tests.support import settings, values
from tillhouse.llm.checksums import crc32c
from tillhouse.llm.queries import WORD_TOKENIZER, token_records
from tillhouse.llm.records import (
    map_records,
    read_index,
    read_records,
    read_shuffled,
    write_records,
)
from tillhouse.llm.tokens import load_tokenizer, get_tokenizer_path

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def bitwise_crc32c(message):
    register = 0xFFFFFFFF
    for byte in message:
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ (0x82F63B78 if register & 1 else 0)
    return register ^ 0xFFFFFFFF


def reference_masked_crc32c(message):
    crc = bitwise_crc32c(message)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32


@pytest.fixture
def dataset(spark, tmp_path):
    output_dir = str(tmp_path / "token data")
    docs = make_documents_df(spark, [(n, prose(n, 30)) for n in range(40)])
    with settings(spark, NO_COALESCING):
        write_records(docs, output_dir, get_tokenizer_path(WORD_TOKENIZER), end_id=1)
    return output_dir


def test_crc32c_matches_check_value_and_bitwise_reference():
    assert crc32c([b"123456789"]) == [0xE3069283]
    messages = [
        Random(size).randbytes(size) for size in (4, 5, 255, 256, 257, 258, 512, 3001)
    ]
    assert crc32c(messages) == list(map(bitwise_crc32c, messages))


def test_round_trip_matches_library_token_ids_in_doc_id_order(spark, corpus_dir):
    tokenizer = load_tokenizer(get_tokenizer_path(WORD_TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in read_texts(corpus_dir).items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected.append(
            (doc_id, start, len(ids), crc32(brute_force.pack_token_ids(ids)))
        )
        start += len(ids)
    with settings(spark, NO_COALESCING):
        assert values(token_records(spark, corpus_dir)) == expected


def test_files_can_be_read_sequentially_without_index(dataset):
    files = sorted(Path(dataset).glob("*.records"))
    data = b"".join(file.read_bytes() for file in files)
    offset = 0
    doc_ids = []
    while offset < len(data):
        length, length_crc = unpack_from("<QI", data, offset)
        payload, payload_crc = unpack_from(f"<{length}sI", data, offset + 12)
        assert (length_crc, payload_crc) == (
            reference_masked_crc32c(data[offset : offset + 8]),
            reference_masked_crc32c(payload),
        )
        doc_ids += unpack_from("<q", payload)
        offset += length + 16
    assert len(files) > 1 and doc_ids == list(range(40))


def test_shuffled_reads_are_deterministic_per_seed(spark, dataset):
    index = read_index(spark, dataset)
    first, same_seed, other_seed = (
        read_shuffled(index, dataset, seed).collect() for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed
    assert (
        sorted(first)
        == sorted(other_seed)
        == sorted(read_records(index, dataset).collect())
        != first
    )


def test_map_records_receives_same_token_ids_as_read_records(spark, dataset):
    def map_token_ids(index):
        output_schema = "n_tokens int, seen array<int>"
        return map_records(
            index, dataset, output_schema, lambda ids: [ids.value_lengths(), ids]
        )

    index = read_index(spark, dataset)
    expected = read_records(index, dataset).selectExpr(
        "doc_id", "start", "size(ids)", "ids"
    )
    assert values(map_token_ids(index)) == values(expected)
    assert map_token_ids(index.filter("doc_id < 0")).collect() == []


def test_detects_corruption_and_rejects_overwrite(spark, dataset):
    with pytest.raises(AnalysisException):
        write_records(
            make_documents_df(spark, ["x"]),
            dataset,
            get_tokenizer_path(WORD_TOKENIZER),
            end_id=1,
        )
    # Deliberately corrupt the file in three ways: wrong length, wrong token and truncation.
    file = min(Path(dataset).glob("*.records"))
    data = file.read_bytes()
    for corrupted in (
        b"\xff" + data[1:],
        data[:30] + b"\xff\xff" + data[32:],
        data[:20],
    ):
        file.write_bytes(corrupted)
        with pytest.raises(
            PythonException, match="CorruptRecord: part-000000.records at byte 0"
        ):
            read_records(read_index(spark, dataset), dataset).collect()


def test_records_handle_edge_case_ids_conflicting_columns_and_token_ids_above_uint16(
    spark, tmp_path
):
    output_dir = f"file://{tmp_path}/wide"
    path = get_tokenizer_path(WORD_TOKENIZER)
    docs = make_documents_df(
        spark, [(None, "a"), (0, None), (2**62, "a"), (2**62, "a")]
    )
    write_records(with_conflicting_columns(docs), output_dir, path, end_id=70_000)
    ids = [*load_tokenizer(path).encode("a").ids, 70_000]
    assert values(read_records(read_index(spark, output_dir), output_dir)) == [
        (None, 0, ids),
        (0, 2, [70_000]),
        (2**62, 3, ids),
        (2**62, 5, ids),
    ]
