"""Vectorised processing of text and token ids in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20


def map_columns(
    df: DataFrame,
    input_cols: list[str],
    output_ddl: str,
    func: Callable[..., Sequence[pa.Array]],
) -> DataFrame:
    """Replace `input_cols` with the columns `func` computes from them, declared in `output_ddl`."""
    output_schema = StructType.fromDDL(output_ddl)
    dropped_cols = {name.lower() for name in [*input_cols, *output_schema.names]}
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in dropped_cols
    ]
    input_indices = [df.columns.index(name) for name in input_cols]
    schema = StructType(
        [df.schema[i] for i in passthrough_indices] + output_schema.fields
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            outputs = func(*batch.select(input_indices).columns)
            yield pa.record_batch(
                [*batch.select(passthrough_indices).columns, *outputs],
                names=schema.names,
            )

    # `mapInArrow` resolves input columns by name, which fails for names containing dots.
    return df.toDF(*(f"_{i}" for i in range(len(df.columns)))).mapInArrow(
        map_batches, schema
    )


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches until each fits in `SLICE_BYTES` or contains a single row."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
            half = batch.num_rows // 2
            yield from slice_batches(iter([batch.slice(0, half), batch.slice(half)]))
        elif batch.num_rows:
            yield batch


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and value offsets of a string or binary array."""
    filled = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offsets; the zero-copy inverse of `to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_token_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert flat token ids and their `offsets` to a list array matching Spark's `array<int>`."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
    )


def token_ids_to_numpy(id_lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each `array<int>` row to a NumPy array; null rows become empty and null ids -1."""
    lengths = pc.fill_null(id_lists.value_lengths(), 0).to_numpy()
    return np.split(
        pc.fill_null(id_lists.flatten(), -1).to_numpy(), np.cumsum(lengths)[:-1]
    )
