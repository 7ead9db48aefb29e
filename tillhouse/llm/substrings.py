"""Substring deduplication using relative Lempel-Ziv parsing.

The corpus serves as its own reference: each document is split into overlapping blocks and
factorized against the preceding blocks. Very few of those can produce a long factor, so an index
over all blocks routes each text span only to the ones that can:

1. Each window is keyed by its minimizer, the smallest hash among its n-grams. Adjacent windows
   usually share a minimizer, so the index stores one entry per run of them. Runs with a unique key
   are skipped, and a run that duplicates an earlier one is routed to that run's block.
2. Runs with the same key but different content may still share windows. These few candidates are
   indexed window by window.
3. Each span is co-partitioned with its reference blocks and parsed against their actual words.
   Hashes are used only for routing, so a collision can't cause a false positive.
"""

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    desc,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from tillhouse.llm.batches import (
    from_byte_buffers,
    to_byte_buffers,
    map_columns,
    slice_batches,
)
from tillhouse.llm.documents import deduplicate_by_key, unpack_row, split_words
from tillhouse.llm.lempel_ziv import ReferenceIndex
from tillhouse.operators.frames import aggregate_by

SEED_WORDS = 8
# Salt buckets per reference block: the maximum number of tasks a hot block is spread across.
REFERENCE_SALTS = 32
SPANS_TYPE = "array<struct<start:int,end:int>>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each index entry covers a run of consecutive windows in a document; `windows` is the run length.
_ENTRY_SCHEMA = "key long, content long, doc_id long, start int, windows int"
_LINK_SCHEMA = "doc_id long, start int, windows int, source_id long, source_start int"
_FACTOR_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "source_id": pa.int64(),
        "source_start": pa.int32(),
    }
)
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

Batches = Iterator[pa.RecordBatch]


def deduplicate_substrings(
    docs: DataFrame, window: int = 20, block_size: int = 256
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also starts earlier in the corpus.

    Earlier means in a document with a lower id, or at a lower offset in the same text. Duplicates
    are detected on the original input, and the remaining text keeps its whitespace. Adds `n_words`
    (before removal), `n_removed` and `removed`, the disjoint (`start`, `end`) word spans.
    `block_size`, the number of windows per reference block, affects only performance.

    Rows are deduplicated by id, keeping the longest text. Rows with a null id can't be ordered and
    pass through unchanged. A null text stays null, and a fully duplicated text becomes empty.
    """
    if window < 1 or block_size < 1:
        raise ValueError("The window and the block must be positive.")
    corpus_df = deduplicate_by_key(
        docs.filter("doc_id IS NOT NULL"), col("doc_id").cast("long")
    )
    corpus_df = corpus_df.withColumnRenamed("key", "doc_id")
    factors_df = find_repeated_factors(
        corpus_df.select("doc_id", "row.text"), window, block_size
    )
    spans = sort_array(collect_set(struct("start", "end")))
    annotated_df = corpus_df.join(
        factors_df.groupBy("doc_id").agg(spans.alias("removed")), "doc_id", "left"
    )
    null_id_df = docs.filter("doc_id IS NULL").select(
        struct("*").alias("row"), lit(None).cast(SPANS_TYPE).alias("removed")
    )
    combined_df = unpack_row(
        annotated_df.drop("doc_id").unionByName(null_id_df), "removed"
    )
    output_schema = f"text string, n_words long, n_removed long, removed {SPANS_TYPE}"
    return map_columns(combined_df, ["text", "removed"], output_schema, _remove_spans)


def find_repeated_factors(
    texts: DataFrame, window: int = 20, block_size: int = 256
) -> DataFrame:
    """Find Lempel-Ziv factors of at least `window` words. Document ids must be unique and non-null.

    Each factor has a `doc_id`, `start` and `end`, plus the `source_id` and `source_start` of an
    earlier occurrence. Factors may overlap, and together they cover exactly the repeated windows.
    """
    minimizers_df = texts.select("doc_id", "text").mapInArrow(
        partial(_build_minimizer_entries, window), _ENTRY_SCHEMA
    )
    run_routes_df = _route_to_source_blocks(minimizers_df, block_size)
    candidate_runs_df = (
        run_routes_df.filter("NOT is_copy")
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "windows")).alias("runs"))
    )
    candidates_df = texts.join(candidate_runs_df, "doc_id").select(
        "doc_id", "text", "runs"
    )
    window_routes_df = _route_to_source_blocks(
        candidates_df.mapInArrow(partial(_build_window_entries, window), _ENTRY_SCHEMA),
        block_size,
    )
    routes_df = run_routes_df.union(window_routes_df).filter("is_copy")

    partition_keys = ["source_id", "source_block", "salt"]
    excerpts_df = _extract_excerpts(texts, routes_df, window, block_size).repartition(
        *partition_keys
    )
    sorted_df = excerpts_df.sortWithinPartitions(*partition_keys, desc("is_reference"))
    output_schema = "doc_id long, start int, end int, source_id long, source_start int"
    return sorted_df.mapInArrow(partial(_factorise_excerpts, window), output_schema)


def _route_to_source_blocks(entries_df: DataFrame, block_size: int) -> DataFrame:
    """Return duplicate spans with their source block, and candidate runs to check per window."""
    sorted_df = entries_df.repartition("key").sortWithinPartitions(
        "key", "content", "doc_id", "start"
    )
    links_df = sorted_df.mapInArrow(_link_entries, _LINK_SCHEMA).filter(
        "doc_id IS NOT NULL"
    )
    # `is_copy` is an aggregate to prevent predicate pushdown, so both branches reuse one shuffle.
    return aggregate_by(
        links_df,
        [
            "doc_id",
            f"IF(source_id IS NULL, start, start DIV {block_size}) AS stretch",
            "source_id",
            f"int(source_start DIV {block_size}) AS source_block",
        ],
        start="min(start)",
        windows="max(start + windows) - min(start)",
        is_copy="count(source_start) > 0",
    )


def _extract_excerpts(
    texts: DataFrame, routes_df: DataFrame, window: int, block_size: int
) -> DataFrame:
    """Extract the words of each required reference block and of each span routed to it.

    Each block overlaps the next by enough to contain every run that starts in it.
    """
    reference_sql = (
        f"true, source_id, source_block * {block_size}, {block_size + window}"
    )
    ranges_df = routes_df.selectExpr(
        "source_id",
        "source_block",
        f"pmod(hash(doc_id), {REFERENCE_SALTS}) AS salt",
        f"stack(2, false, doc_id, start, windows, {reference_sql})"
        " AS (is_reference, doc_id, start, windows)",
    )
    doc_ranges_df = ranges_df.groupBy("doc_id").agg(
        collect_set(struct(*ranges_df.drop("doc_id").columns)).alias("wanted")
    )

    def with_words(excerpt):
        words = F.slice(
            "words", excerpt["start"] + 1, excerpt["windows"] + (window - 1)
        )
        return excerpt.withField("words", array_join(words, " ").cast("binary"))

    words_df = texts.join(doc_ranges_df, "doc_id").withColumn(
        "words", split_words(col("text"))
    )
    return words_df.select("doc_id", inline(transform("wanted", with_words)))


def _factorise_excerpts(window: int, batches: Batches) -> Batches:
    """Factorize each span against its reference block, which must precede it in the input."""
    for batch in slice_batches(batches):
        factors = []
        for row in batch.to_pylist():
            words = row["words"].split(b" ")
            if row["is_reference"]:
                reference = ReferenceIndex(words)
                block_start = row["start"]
                continue
            offset_in_block = (
                row["start"] - block_start
                if row["doc_id"] == row["source_id"]
                else None
            )
            for factor in reference.long_factors(words, window, offset_in_block):
                start = row["start"] + factor.start
                span = {"start": start, "end": start + factor.length}
                factors.append(
                    row | span | {"source_start": block_start + factor.source}
                )
        yield pa.RecordBatch.from_pylist(factors, _FACTOR_SCHEMA)


class _WordBatch:
    """The words of a batch of texts, indexed consecutively; text `n` starts at word `firsts[n]`."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = to_byte_buffers(texts)
        self._solid = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._solid[:-1] & self._solid[1:]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._solid & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._solid & ~continues_word[1:]) + 1
        self.firsts = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.firsts)

    @cached_property
    def _hashes(self) -> np.ndarray:
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        dict_array = from_byte_buffers(
            self.data[self._solid], offsets
        ).dictionary_encode()
        distinct_hashes = map(
            xxhash.xxh3_64_intdigest,
            dict_array.dictionary.to_numpy(zero_copy_only=False),
        )
        return np.fromiter(distinct_hashes, np.uint64)[dict_array.indices.to_numpy()]

    def phrase_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word. Hashes that cross a text's end are invalid."""
        word_hashes = np.pad(self._hashes, (0, ngram_size))
        hashes = np.zeros(len(self.starts), np.uint64)
        for shift in range(ngram_size):
            hashes += word_hashes[shift : shift + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes.view(np.int64)


def _build_minimizer_entries(window: int, batches: Batches) -> Batches:
    """Build one index entry per run of windows whose minimizer is the same n-gram occurrence."""
    ngram_size = min(SEED_WORDS, window)
    for batch in slice_batches(batches):
        words = _WordBatch(batch["text"])
        ngram_hashes = words.phrase_hashes(ngram_size)
        minimizers = ngram_hashes.copy()
        for shift in range(1, window - ngram_size + 1):
            np.minimum(
                minimizers[:-shift], ngram_hashes[shift:], out=minimizers[:-shift]
            )
        text_ends = np.repeat(words.firsts[1:], words.counts)
        valid_starts = np.flatnonzero(np.arange(len(minimizers)) + window <= text_ends)
        minimizer_expired = (
            ngram_hashes[valid_starts - 1] == minimizers[valid_starts - 1]
        )
        run_starts = np.flatnonzero(
            _run_start_mask(minimizers[valid_starts])
            | minimizer_expired
            | _run_start_mask(text_ends[valid_starts])
        )
        word_indices = valid_starts[run_starts]
        run_lengths = np.diff(run_starts, append=len(valid_starts))
        # The first and last windows of a run together cover all of its words.
        window_hashes = words.phrase_hashes(window)
        content_hashes = (
            window_hashes[word_indices].byteswap()
            + window_hashes[word_indices + run_lengths - 1]
            + run_lengths
        )
        yield _entries(
            batch,
            words,
            minimizers[word_indices],
            content_hashes,
            word_indices,
            run_lengths,
        )


def _build_window_entries(window: int, batches: Batches) -> Batches:
    """Build one index entry per window in each document's non-overlapping `runs`."""
    for batch in slice_batches(batches):
        words = _WordBatch(batch["text"])
        run_starts, run_lengths = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        run_starts = run_starts + np.repeat(
            words.firsts[:-1], batch["runs"].value_lengths().to_numpy()
        )
        run_offsets = run_starts - (np.cumsum(run_lengths) - run_lengths)
        word_indices = np.sort(
            np.repeat(run_offsets, run_lengths) + np.arange(run_lengths.sum())
        )
        keys = words.phrase_hashes(window)[word_indices]
        yield _entries(
            batch,
            words,
            keys,
            np.zeros_like(keys),
            word_indices,
            np.ones_like(word_indices),
        )


def _entries(
    batch: pa.RecordBatch,
    words: _WordBatch,
    keys: np.ndarray,
    content_hashes: np.ndarray,
    word_indices: np.ndarray,
    run_lengths: np.ndarray,
) -> pa.RecordBatch:
    """Build index entries for the runs starting at `word_indices`, salting hot keys to limit skew.

    Per batch, each unsalted key is emitted with the earliest entry for up to two content hashes,
    which is enough to detect that it has several. If the key has more entries, all of its entries
    are also emitted under one salted key. An n-gram that is common across the corpus therefore
    sends at most two rows per batch to the task handling its unsalted key.
    """
    row_indices = np.searchsorted(words.firsts, word_indices, side="right") - 1
    doc_ids = batch["doc_id"].to_numpy()[row_indices]
    starts = word_indices - words.firsts[row_indices]
    sort_order = np.lexsort((doc_ids, content_hashes, keys))
    keys = keys[sort_order]
    is_new_key = _run_start_mask(keys)
    is_new_content = is_new_key | _run_start_mask(content_hashes[sort_order])
    key_starts = _run_starts(is_new_key)
    content_ranks = np.cumsum(is_new_content)
    emit_unsalted = is_new_content & (content_ranks - content_ranks[key_starts] < 2)
    is_hot_key = np.isin(key_starts, key_starts[~emit_unsalted])
    salted_keys = ~keys + (
        doc_ids[sort_order[key_starts]].astype(np.uint64) * _HASH_MULTIPLIER
    ).view(np.int64)
    output_indices = np.concatenate([sort_order[emit_unsalted], sort_order[is_hot_key]])
    return pa.record_batch(
        {
            "key": np.concatenate([keys[emit_unsalted], salted_keys[is_hot_key]]),
            "content": content_hashes[output_indices],
            "doc_id": doc_ids[output_indices],
            "start": starts[output_indices].astype(np.int32),
            "windows": run_lengths[output_indices].astype(np.int32),
        }
    )


def _link_entries(batches: Batches) -> Batches:
    """Link each duplicate entry to the first entry with the same key and content hash.

    The input is sorted, so only that first entry needs to carry over between batches. If a key has
    several content hashes, the first entry for each is also emitted, with a null source.
    """
    carryover = []
    for batch in slice_batches(batches):
        batch = pa.concat_batches([*carryover, batch])
        is_new_key = _run_start_mask(batch["key"].to_numpy())
        is_new_content = is_new_key | _run_start_mask(batch["content"].to_numpy())
        content_starts = _run_starts(is_new_content)
        carryover = [batch.take(content_starts[-1:])]

        duplicates = np.flatnonzero(~is_new_content)
        key_collisions = np.flatnonzero(is_new_content & ~is_new_key)
        output_indices = np.concatenate(
            [duplicates, np.union1d(key_collisions, content_starts[key_collisions - 1])]
        )
        sources = batch.take(
            pa.array(
                content_starts[output_indices], mask=is_new_content[output_indices]
            )
        )
        links = batch.take(output_indices).select(["doc_id", "start", "windows"])
        links = links.append_column("source_id", sources["doc_id"])
        yield links.append_column("source_start", sources["start"])


def _run_starts(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of the run containing each element."""
    return np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _remove_spans(texts: pa.Array, factors: pa.Array) -> list[pa.Array]:
    """Remove the words covered by each text's sorted factors, along with trailing whitespace."""
    words = _WordBatch(texts)
    output_texts = texts.cast(pa.large_binary()).to_pylist()
    merged_spans = [_merge_spans(spans or []) for spans in factors.to_pylist()]
    for row, spans in enumerate(merged_spans):
        if spans:
            word_offsets = (
                words.starts[words.firsts[row] : words.firsts[row + 1]]
                - words.text_offsets[row]
            )
            span_offsets = np.append(word_offsets, len(output_texts[row]))[
                np.ravel(spans)
            ].tolist()
            retained_ranges = zip([0, *span_offsets[1::2]], [*span_offsets[::2], None])
            retained_text = b"".join(
                output_texts[row][start:end] for start, end in retained_ranges
            )
            output_texts[row] = (
                retained_text.rstrip()
                if spans[-1][1] == len(word_offsets)
                else retained_text
            )
    return [
        pa.array(output_texts, pa.large_binary()).cast(texts.type, safe=False),
        pa.array(words.counts, pa.int64()),
        pa.array(
            [sum(end - start for start, end in spans) for spans in merged_spans],
            pa.int64(),
        ),
        pa.array(merged_spans, _SPANS_ARROW_TYPE),
    ]


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["end"]))
        else:
            merged.append((span["start"], span["end"]))
    return merged
