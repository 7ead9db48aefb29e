"""Shared helpers for word splitting, shingling and document keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    expr,
    greatest,
    inline_outer,
    lit,
    max_by,
    octet_length,
    size,
    split,
    struct,
    to_json,
    xxhash64,
)

from tillhouse.operators.joins import lookup

WHITE_SPACE = r"\x20\x09-\x0D"
# doc_id may be null or duplicated, so per-document results are also keyed by the text hash.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def text_hash() -> Column:
    """Return the `text_hash` column of `DOCUMENT_KEY`."""
    return xxhash64(text_or_empty()).alias("text_hash")


def document_key_struct() -> Column:
    """Return `DOCUMENT_KEY` as a struct, which makes id comparisons null-safe."""
    return struct("doc_id", text_hash())


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, f"[{WHITE_SPACE}]+"), "")


def explode_shingles(
    df: DataFrame, key_cols: list[str], shingle_words: int
) -> DataFrame:
    """Explode `words` into one row per n-gram, with `key_cols` and a space-joined `shingle`.

    Fewer than `shingle_words` words yield a single shingle; no words yield one empty shingle.
    """
    num_shingles = greatest(size("words") - (shingle_words - 1), lit(1))
    word_cols = [f"word_{i}" for i in range(shingle_words)]
    slices = (F.slice("words", i + 1, num_shingles) for i in range(shingle_words))
    exploded = df.select(*key_cols, inline_outer(arrays_zip(*slices)).alias(*word_cols))
    return exploded.select(*key_cols, concat_ws(" ", *word_cols).alias("shingle"))


def join_on_document_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `docs` to `results`, which must have at most one row per `DOCUMENT_KEY`."""
    result_cols = [name for name in results.columns if name not in DOCUMENT_KEY]
    keyed_results = results.select(struct(*DOCUMENT_KEY).alias("key"), *result_cols)
    packed = docs.select(document_key_struct().alias("key"), struct("*").alias("row"))
    return unpack_row(lookup(packed, keyed_results, "key"), *result_cols)


def unpack_row(packed: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `extra_cols`, which replace fields of the same name.

    Operators nest the caller's columns in `row` to avoid name collisions with intermediate columns.
    """
    replaced = {name.lower() for name in extra_cols}
    fields = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    return packed.select(
        *(col("row")[name].alias(name) for name in fields), *extra_cols
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Keep the `row` with the longest text for each `key`, breaking ties by content hash."""
    metadata_json = to_json(expr("struct(* EXCEPT (text))"))
    sort_key = struct(octet_length("text"), xxhash64("text", metadata_json))
    packed = docs.select(
        key.alias("key"), struct("*").alias("row"), sort_key.alias("rank")
    )
    return packed.groupBy("key").agg(max_by("row", "rank").alias("row"))
