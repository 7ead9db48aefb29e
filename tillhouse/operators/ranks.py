"""Rank rows by an integer id using a broadcast bitmap index instead of a shuffle.

Each 64-bit word covers 64 consecutive ids. The index stores which ids occur and how many rows
precede the word, so an id's rank is that offset plus the set bits up to and including its own. At
16 bytes per word, it can be broadcast for far more ids than an id-to-rank table. If the ids are too
numerous or too sparse, no index is built and the rows are shuffled.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import IntegralType

from tillhouse.operators.frames import derive_columns, aggregate_by
from tillhouse.operators.numbering import (
    MIN_RANGE_ROWS,
    compute_range_bounds,
    add_row_numbers,
    add_running_totals,
)
from tillhouse.sources.scratch import materialize

# These limits cap an index at about 75 MB. A block is one index row, with up to 64 words.
MAX_WORDS = 4_000_000
MAX_BLOCKS = 100_000


def make_row_numberer(
    ids: DataFrame, column: str, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform equivalent to `add_row_numbers` for rows with exactly the ids in `ids`.

    Uses a bitmap index if the ids fit in one and are too numerous for a single task.
    """
    cuts = compute_range_bounds(ids, column)
    is_integer = isinstance(ids.schema[column].dataType, IntegralType)
    index = build_rank_index(ids, column) if cuts and is_integer else None
    if index is None:
        return lambda df: add_row_numbers(df, column, key, cuts=cuts)
    return lambda df: add_row_numbers_from_index(df, column, key, index)


def build_rank_index(df: DataFrame, column: str) -> DataFrame | None:
    """Build the index for `add_row_numbers_from_index`.

    Returns None if the index would be too large or a group of duplicates would not fit in one task.
    """
    if not _is_compact(df, column):
        return None
    words = materialize(_words(df, column, size="count(*)"))
    if not words.filter(f"size > {MIN_RANGE_ROWS}").isEmpty():
        return None
    running_counts = add_running_totals(words, ["word"], so_far=col("size"))
    # A bitmap can't count duplicates, so words that contain them are flagged by clearing all bits.
    bits = "IF(bit_count(bits) = size, bits, 0L)"
    return _build_index_blocks(
        derive_columns(running_counts, bits=bits, before="so_far - size")
    )


def add_row_numbers_from_index(
    df: DataFrame, column: str, key: str, index: DataFrame
) -> DataFrame:
    """Add `key` as `add_row_numbers` does; `df` must have exactly the ids `index` was built from.

    Only rows in words that contain duplicate ids are shuffled. `df` is evaluated twice.
    """
    ranked = with_ranks(df, column, key, index)
    row_number = f"row_number() OVER (PARTITION BY {column} >> 6 ORDER BY {column})"
    unranked = _join_bitmap_words(df, column, index).filter("word_bits = 0")
    return ranked.filter(f"{key} IS NOT NULL").unionByName(
        unranked.selectExpr(*df.columns, f"rows_before + {row_number} AS {key}")
    )


def build_key_index(df: DataFrame, column: str, key: str) -> DataFrame | None:
    """Build the index for `with_ranks` from rows whose `key` is already the rank of their id.

    Returns None if the index would be too large or any id is duplicated.
    """
    if not _is_compact(df, column):
        return None
    words = materialize(_words(df, column, before=f"min({key}) - 1", size="count(*)"))
    return (
        _build_index_blocks(words)
        if words.filter("bit_count(bits) != size").isEmpty()
        else None
    )


def with_ranks(df: DataFrame, column: str, key: str, index: DataFrame) -> DataFrame:
    """Add the rank of each row's id as `key`, or null if the id's bit is not set in the index."""
    prefix_bits = f"shiftleft(word_bits, 63 - int({column} & 63))"
    rank = f"IF({prefix_bits} < 0, rows_before + bit_count({prefix_bits}), NULL)"
    return _join_bitmap_words(df, column, index).selectExpr(
        *df.columns, f"{rank} AS {key}"
    )


def _is_compact(df: DataFrame, column: str) -> bool:
    estimates = (f"approx_count_distinct({column} >> {shift})" for shift in (6, 12))
    num_words, num_blocks = df.selectExpr(*estimates).first()
    return num_words <= MAX_WORDS and num_blocks <= MAX_BLOCKS


def _words(df: DataFrame, column: str, **aggregates: str) -> DataFrame:
    return aggregate_by(
        df,
        [f"{column} >> 6 AS word"],
        bits=f"bit_or({_bit_mask(column)})",
        **aggregates,
    )


def _build_index_blocks(words: DataFrame) -> DataFrame:
    blocks = aggregate_by(
        words,
        ["word >> 6 AS block_number"],
        block_words=f"bit_or({_bit_mask('word')})",
        words="sort_array(collect_list(struct(word, bits, before)))",
    )
    index = derive_columns(blocks, block_bits="words.bits", block_before="words.before")
    return materialize(index.drop("words"))


def _join_bitmap_words(df: DataFrame, column: str, index: DataFrame) -> DataFrame:
    prefix_bits = f"shiftleft(block_words, 63 - int(({column} >> 6) & 63))"
    word_index = f"IF({prefix_bits} < 0, bit_count({prefix_bits}) - 1, NULL)"
    joined = df.join(broadcast(index), expr(f"block_number = ({column} >> 12)"), "left")
    return derive_columns(
        joined,
        word_bits=f"get(block_bits, {word_index})",
        rows_before=f"get(block_before, {word_index})",
    )


def _bit_mask(column: str) -> str:
    return f"shiftleft(1L, int({column} & 63))"
