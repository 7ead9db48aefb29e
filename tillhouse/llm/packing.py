"""Best-fit sequence packing of tokenized documents, planned from their length histogram.

Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024); Krell et al., "Efficient
Sequence Packing without Cross-contamination" (2021). Pieces of equal length are interchangeable, so
best-fit decreasing can run on counts and scales with the capacity rather than the corpus size. Each
piece is then assigned to a planned slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, sort_array, struct, when
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.llm.batches import to_token_id_lists, slice_batches
from tillhouse.llm.documents import unpack_row
from tillhouse.llm.ordering import compute_salt_offsets, rank_in_group, salt_bucket
from tillhouse.llm.tokens import library_encoder
from tillhouse.session import create_local_df
from tillhouse.sources.scratch import materialize

_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)


class SlotAssignment(NamedTuple):
    """Assigns pieces of one `length` with ranks in [`first_rank`, `end_rank`) to consecutive
    sequences from `first_sequence`, with `each` pieces per sequence from token offset `filled`.
    """

    length: int
    first_rank: int
    end_rank: int
    each: int
    first_sequence: int
    filled: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start`, `length`, `ids_crc32` (of little-endian 32-bit
    ids) and `ids`; other columns are dropped. Only a document's first piece can be shorter than
    `capacity`. An empty text yields one piece containing only `end_id`. Duplicate rows and null
    ids get no special handling.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive.")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids, offsets = library_encoder(tokenizer_path)(batch["text"])
            ids, doc_lengths = np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
            )
            ends = (
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids_crc32": [
                        crc32(piece) for piece in np.split(ids, bounds[1:-1])
                    ],
                    "ids": to_token_id_lists(ids, bounds),
                }
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, _PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` (consecutive from 0) and `offset` to the output of `tokenize_and_split`.

    Uses the same number of sequences as best-fit decreasing over the individual pieces. Pieces of
    equal length are ranked by a hash of their id and index; duplicate rows get separate slots. Drop
    `ids` beforehand if only the placement is needed.
    """
    spark = pieces.sparkSession
    order_cols = ["doc_id", "piece", "ids_crc32", "start"]
    salted = materialize(pieces).select(
        struct("*").alias("row"),
        "length",
        *order_cols,
        salt_bucket("doc_id", "piece", "ids_crc32"),
    )
    salt_counts = materialize(salted.groupBy("length", "salt").count())
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(salt_counts.groupBy(valid_length).sum("count").collect())
    if None in histogram:
        raise ValueError(f"Every piece must have 1 to {capacity} tokens.")

    schema = StructType(
        [StructField(name, LongType()) for name in SlotAssignment._fields]
    )
    plan = create_local_df(
        spark, map(SlotAssignment._asdict, plan_best_fit(histogram, capacity)), schema
    )
    assigned = (
        rank_in_group(
            salted, compute_salt_offsets(salt_counts, "length"), "length", order_cols
        )
        .join(broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "filled + (rank - first_rank) % each * length AS offset",
        )
    )
    return unpack_row(assigned, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotAssignment]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Sequences with the same layout are run-length encoded. Each length adds at most two runs, and a
    run holds fewer than sqrt(2 * capacity) distinct lengths, which bounds the size of the plan.
    """
    plan: list[SlotAssignment] = []
    runs: list[tuple[int, int, int]] = []
    next_sequence = 0
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while (remaining := num_pieces - rank) > 0:
            best_fit_index = bisect_left(runs, (length,))
            if best_fit_index < len(runs):
                free_space, first_sequence, num_sequences = runs.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = next_sequence
                num_sequences = -(-remaining // (capacity // length))
                next_sequence += num_sequences
            per_sequence = min(free_space // length, remaining)
            num_used = min(num_sequences, remaining // per_sequence)
            plan.append(
                SlotAssignment(
                    length,
                    rank,
                    rank + num_used * per_sequence,
                    per_sequence,
                    first_sequence,
                    capacity - free_space,
                )
            )
            rank += num_used * per_sequence
            insort(runs, (free_space - per_sequence * length, first_sequence, num_used))
            if num_used < num_sequences:
                insort(
                    runs,
                    (free_space, first_sequence + num_used, num_sequences - num_used),
                )
    return plan
