"""Weighted SimHash fingerprints and Hamming neighbour search using permuted block tables.

Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (STOC 2002); Manku, Jain and
Das Sarma, "Detecting Near-Duplicates for Web Crawling" (WWW 2007). No Python runs on executors.
"""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    struct,
    xxhash64,
)

from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    explode_shingles,
    text_hash,
    text_or_empty,
    unpack_row,
    split_words,
)
from tillhouse.llm.hamming import (
    FINGERPRINT_BITS,
    BUCKET_ROWS,
    compare_in_buckets,
    hamming_distance,
    to_signed_int64,
    aggregate_simhash,
)
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

MAX_WEIGHT = 32


def fingerprint_documents(docs: DataFrame, shingle_words: int = 2) -> DataFrame:
    """Compute a 64-bit `fingerprint` per distinct `doc_id` (including null) and `text_hash`.

    Terms are lowercased shingles of `shingle_words` words. Each occurrence is weighted by its byte
    length, capped at `MAX_WEIGHT`. This downweights common terms, which tend to be short, and
    unlike IDF keeps fingerprints independent of the corpus. Tied bits are 0, and a text with no
    words has fingerprint 0. Other columns are dropped; use `documents.join_on_document_key` to
    join the result back to the input.
    """
    words = docs.select(
        "doc_id", text_hash(), split_words(lower(text_or_empty())).alias("words")
    )
    terms = explode_shingles(words, DOCUMENT_KEY, shingle_words).select(
        *DOCUMENT_KEY,
        xxhash64("shingle").alias("term_hash"),
        least(octet_length("shingle"), lit(MAX_WEIGHT)).cast("long").alias("weight"),
    )
    return aggregate_simhash(terms, DOCUMENT_KEY)


def hamming_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - hamming_distance(left_col, right_col) / FINGERPRINT_BITS


def find_similar_pairs(
    fingerprints: DataFrame,
    radius: int = 3,
    key_blocks: int = 3,
    max_bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Find all pairs `a` < `b` of non-null `fingerprint`s within Hamming distance `radius`.

    The bits are split into `radius + key_blocks` blocks, so a matching pair agrees on at least
    `key_blocks` of them. One table is built per combination of that many blocks, keyed by the
    leading bits of the permutation that moves them to the front. More key blocks give more tables
    with smaller buckets: the defaults produce 20 tables with keys of about 32 bits.
    """
    num_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or num_blocks > FINGERPRINT_BITS:
        raise ValueError(
            f"The radius and the key blocks must make 1 to {FINGERPRINT_BITS} blocks."
        )
    blocks = pairwise(FINGERPRINT_BITS * i // num_blocks for i in range(num_blocks + 1))
    tables = list(combinations(blocks, key_blocks))

    bucket_keys = array(*(expr(_bucket_key_sql(table)) for table in tables))
    distinct = fingerprints.select("fingerprint").dropna().distinct()
    entries = distinct.select(
        "fingerprint", posexplode(bucket_keys).alias("table_number", "key")
    )
    when_clauses = (
        f"WHEN (a ^ b) & {_block_mask_sql(table)} = 0 THEN {n}"
        for n, table in enumerate(tables)
    )
    dedup_condition = f"table_number = CASE {' '.join(when_clauses)} END"
    return compare_in_buckets(
        entries,
        entries,
        ["table_number", "key"],
        radius,
        max_bucket_rows,
        dedup_condition,
    )


def count_neighbours(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Add `n_near`, the number of other rows whose `fingerprint` is within `radius`, and
    `first_near_id`, the minimum `doc_id` across those neighbours and the row itself.

    Fingerprints are deduplicated before the search. Both columns are null for a null fingerprint.
    `fingerprints` is read twice, so materialize it first.
    """
    fingerprint_groups = materialize(
        fingerprints.groupBy("fingerprint").agg(
            count("*").alias("members"), F.min("doc_id").alias("first_id")
        )
    )
    symmetric_pairs = find_similar_pairs(fingerprint_groups, radius).selectExpr(
        "stack(2, a, b, b, a) AS (own, fingerprint)"
    )
    neighbours = lookup(
        symmetric_pairs, fingerprint_groups, "fingerprint", "inner"
    ).select("own", "members", "first_id")
    totals = (
        fingerprint_groups.union(neighbours)
        .groupBy("fingerprint")
        .agg(
            expr("sum(members) - 1 AS n_near"), F.min("first_id").alias("first_near_id")
        )
    )
    packed = fingerprints.select("fingerprint", struct("*").alias("row"))
    return unpack_row(lookup(packed, totals, "fingerprint"), "n_near", "first_near_id")


def _bucket_key_sql(table: tuple[tuple[int, int], ...]) -> str:
    """Build SQL that shifts the table's fingerprint blocks to the high bits and zeroes the rest."""
    block_exprs, shift = [], FINGERPRINT_BITS
    for low, high in table:
        shift -= high - low
        block_exprs.append(
            f"(((fingerprint & {_block_mask_sql([(low, high)])}) >>> {low}) << {shift})"
        )
    return " | ".join(block_exprs)


def _block_mask_sql(blocks) -> str:
    return f"bigint('{to_signed_int64(sum((1 << high) - (1 << low) for low, high in blocks))}')"
