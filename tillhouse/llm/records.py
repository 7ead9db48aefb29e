"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset is a folder of `part-*.records` files, which hold the documents in ascending id order, and
two Parquet tables: `offsets`, with a row per record, and `files`, with a row per file. `files` is
written last and marks the dataset as complete. Records use little-endian TFRecord framing:

    uint64 length | uint32 masked CRC-32C of length | payload | uint32 masked CRC-32C of payload
    payload: int64 doc_id | uint8 has_id flag | uint8 bytes per token | token ids
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from struct import Struct
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, xxhash64
from pyspark.sql.types import StructType

from tillhouse.llm.batches import SLICE_BYTES, to_token_id_lists, slice_batches
from tillhouse.llm.checksums import masked_crc32c
from tillhouse.llm.tokens import library_encoder, load_tokenizer
from tillhouse.operators.joins import lookup
from tillhouse.operators.numbering import add_running_totals
from tillhouse.sources.scratch import materialize

FILE_NAME_TEMPLATE = "part-%06d.records"

_LENGTH = Struct("<Q")
_CHECKSUM = Struct("<I")
_LABEL = Struct("<q?B")
_HEADER_BYTES = _LENGTH.size + _CHECKSUM.size
_OFFSETS_SCHEMA = "doc_id long, file long, offset long, n_bytes long, tokens_before long, n_tokens long"
_POSITION_SCHEMA = "doc_id long, start long"
_RECORD_SCHEMA = f"{_POSITION_SCHEMA}, ids array<int>"

Batches = Iterator[pa.RecordBatch]


class CorruptRecord(ValueError):
    """Raised when a record fails length or checksum validation."""


def write_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each row and write its token ids, followed by `end_id`, as one record.

    `folder` must be new and accessible to all executors. One file is written per shuffle partition.
    Token ids take two bytes if the vocabulary allows, otherwise four. Rows with a null `doc_id`
    sort first, and ties are broken by text hash. An empty text is encoded as just `end_id`. Other
    columns are not stored. Files become visible only once complete, and retries are idempotent.
    """
    max_token_id = max(end_id, *load_tokenizer(tokenizer_path).get_vocab().values())
    write_partition = partial(
        _write_file, folder, tokenizer_path, end_id, 2 if max_token_id < 1 << 16 else 4
    )
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(write_partition, _OFFSETS_SCHEMA).write.parquet(
        f"{folder}/offsets"
    )

    offsets_df = docs.sparkSession.read.schema(_OFFSETS_SCHEMA).parquet(
        f"{folder}/offsets"
    )
    files_df = offsets_df.groupBy("file").agg(
        count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens")
    )
    add_running_totals(
        materialize(files_df), ["file"], end_token=col("n_tokens")
    ).selectExpr(
        "file", "n_records", "n_tokens", "end_token - n_tokens AS first_token"
    ).write.parquet(
        f"{folder}/files"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the offset index, with one row per record.

    Columns are `doc_id`, `file`, `offset`, `n_bytes`, `n_tokens` and `start` (global token offset).
    """
    offsets_df = spark.read.schema(_OFFSETS_SCHEMA).parquet(f"{folder}/offsets")
    files_df = spark.read.schema("file long, first_token long").parquet(
        f"{folder}/files"
    )
    return lookup(offsets_df, files_df, "file", "inner").selectExpr(
        "doc_id",
        "file",
        "offset",
        "n_bytes",
        "n_tokens",
        "first_token + tokens_before AS start",
    )


def read_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Read `doc_id`, `start` and `ids` for any rows of `read_index`, using large sequential reads.

    Raises `CorruptRecord` in any task that reads a corrupt or truncated record.
    """
    return _cluster_index(index_df).mapInArrow(
        partial(_read_batches, folder), _RECORD_SCHEMA
    )


def map_records(
    index_df: DataFrame,
    folder: str,
    output_schema: str,
    transform: Callable[[pa.Array], Sequence[pa.Array]],
) -> DataFrame:
    """Read records like `read_records`, replacing `ids` with the columns returned by `transform`.

    `output_schema` is the DDL schema of those columns. `transform` runs in the process that reads
    the files, so the token ids never pass through the JVM.
    """
    schema = StructType.fromDDL(f"{_POSITION_SCHEMA}, {output_schema}")

    def read_and_transform(index_batches: Batches) -> Batches:
        for batch in _read_batches(folder, index_batches):
            *position_columns, token_ids = batch.columns
            yield pa.record_batch(
                [*position_columns, *transform(token_ids)], names=schema.names
            )

    return _cluster_index(index_df).mapInArrow(read_and_transform, schema)


def read_shuffled(index_df: DataFrame, folder: str, seed: int) -> DataFrame:
    """Read records like `read_records`, in seeded random order. Only the index is shuffled."""
    shuffled_df = index_df.orderBy(xxhash64(lit(seed), "start"))
    return shuffled_df.mapInArrow(partial(_read_batches, folder), _RECORD_SCHEMA)


def frame_records(payloads: list[bytes]) -> list[bytes]:
    """Frame each payload with its length and checksums. Payloads must be at least four bytes."""
    lengths = [_LENGTH.pack(len(payload)) for payload in payloads]
    parts = zip(lengths, masked_crc32c(lengths), payloads, masked_crc32c(payloads))
    return [
        b"".join(
            [length, _CHECKSUM.pack(length_crc), payload, _CHECKSUM.pack(payload_crc)]
        )
        for length, length_crc, payload, payload_crc in parts
    ]


def _write_file(
    folder: str, tokenizer_path: str, end_id: int, width: int, batches: Batches
) -> Batches:
    """Write one partition to a record file and yield its rows for the `offsets` table."""
    fs, root = _resolve_file_system(folder)
    partition_id = TaskContext.get().partitionId()
    temp_path = f"{root}/.{uuid4().hex}.draft"
    bytes_written = tokens_written = 0
    fs.create_dir(root)
    with fs.open_output_stream(temp_path) as stream:
        for batch in slice_batches(batches):
            token_ids, token_offsets = library_encoder(tokenizer_path)(batch["text"])
            token_ids = np.insert(token_ids, token_offsets[1:], end_id).astype(
                f"<u{width}"
            )
            token_offsets = token_offsets + np.arange(len(token_offsets))
            records = frame_records(
                [
                    _LABEL.pack(doc_id or 0, doc_id is not None, width)
                    + doc_tokens.tobytes()
                    for doc_id, doc_tokens in zip(
                        batch["doc_id"].to_pylist(),
                        np.split(token_ids, token_offsets[1:-1]),
                    )
                ]
            )
            stream.write(b"".join(records))
            byte_offsets = np.array(
                list(accumulate(map(len, records), initial=bytes_written))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file": np.full(len(records), partition_id),
                    "offset": byte_offsets[:-1],
                    "n_bytes": np.diff(byte_offsets),
                    "tokens_before": tokens_written + token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                }
            )
            bytes_written, tokens_written = (
                byte_offsets[-1],
                tokens_written + token_offsets[-1],
            )
    fs.move(temp_path, f"{root}/{FILE_NAME_TEMPLATE % partition_id}")


def _cluster_index(index_df: DataFrame) -> DataFrame:
    """Repartition the index by file and `SLICE_BYTES` byte range, sorted for sequential reads."""
    partitioned_df = index_df.repartition("file", expr(f"offset DIV {SLICE_BYTES}"))
    return partitioned_df.sortWithinPartitions("file", "offset")


def _read_batches(folder: str, batches: Batches) -> Batches:
    fs, root = _resolve_file_system(folder)
    for entries in _batch_entries(
        row for batch in batches for row in batch.to_pylist()
    ):
        records = []
        for file_id, file_entries in groupby(entries, itemgetter("file")):
            with fs.open_input_file(f"{root}/{FILE_NAME_TEMPLATE % file_id}") as file:
                records += _read_entry_bytes(file, list(file_entries))
        payloads = [record[_HEADER_BYTES : -_CHECKSUM.size] for record in records]
        expected_records = frame_records(
            [payload.ljust(_LABEL.size) for payload in payloads]
        )
        for entry, record, expected in zip(entries, records, expected_records):
            if record != expected:
                raise CorruptRecord(
                    f"{FILE_NAME_TEMPLATE % entry['file']} at byte {entry['offset']}"
                )

        doc_ids, token_arrays = [], []
        for payload in payloads:
            doc_id, has_id, width = _LABEL.unpack_from(payload)
            doc_ids.append(doc_id if has_id else None)
            token_arrays.append(
                np.frombuffer(payload, f"<u{width}", offset=_LABEL.size)
            )
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": [entry["start"] for entry in entries],
                "ids": to_token_id_lists(
                    np.concatenate(token_arrays),
                    np.cumsum([0, *map(len, token_arrays)]),
                ),
            }
        )


def _batch_entries(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group index entries into batches that each cover about `SLICE_BYTES` of record data."""
    batch, batch_bytes = [], 0
    for entry in entries:
        batch.append(entry)
        batch_bytes += entry["n_bytes"]
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _read_entry_bytes(file: pa.NativeFile, entries: list[dict]) -> Iterator[bytes]:
    """Yield the bytes of each entry, coalescing contiguous records into a single read."""
    cumulative_bytes = accumulate((entry["n_bytes"] for entry in entries), initial=0)
    entries_with_gaps = [
        (entry["offset"] - bytes_before, entry)
        for entry, bytes_before in zip(entries, cumulative_bytes)
    ]
    for _, group in groupby(entries_with_gaps, itemgetter(0)):
        contiguous_entries = [entry for _, entry in group]
        base_offset = contiguous_entries[0]["offset"]
        data = file.read_at(
            sum(entry["n_bytes"] for entry in contiguous_entries), base_offset
        )
        for entry in contiguous_entries:
            yield data[
                entry["offset"]
                - base_offset : entry["offset"]
                - base_offset
                + entry["n_bytes"]
            ]


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow file system and path."""
    if not re.match(r"\w+:/", folder):
        return LocalFileSystem(), folder
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
