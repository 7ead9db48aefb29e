"""SimHash near-duplicate detection using the anchor-points algorithm.

Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce" (ICDT
2014). Anchors are the codewords of a covering code. Each fingerprint is indexed under its nearest
anchor and probes all anchors within the covering radius plus the distance threshold. By the
triangle inequality, these include the anchor of every match. The index and probe sides are then
joined on the anchor and compared.

A code over all 64 bits would replicate each fingerprint hundreds of times. This module uses the
product of two perfect 23-bit Golay codes, which is safe because ignoring bits never increases the
distance. It has 2**24 anchors and a replication factor of about 60 at a threshold of 2.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, struct, translate

from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    document_key_struct,
    deduplicate_by_key,
    explode_shingles,
    text_hash,
    text_or_empty,
    unpack_row,
    split_words,
)
from tillhouse.llm.hamming import BUCKET_ROWS, compare_in_buckets, aggregate_simhash
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

# Binary Golay code parameters: length, check bits, covering radius and generator polynomial.
CODE_BITS = 23
CHECK_BITS = 11
COVERING_RADIUS = 3
GENERATOR_POLYNOMIAL = 0b1100_0111_0101

CODE_BLOCKS = 2
# Keeps the broadcast table of bit flips below 400,000 rows.
MAX_DISTANCE = 4


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `fingerprint`, `component_id` and `kept` per distinct `doc_id` and `text_hash`.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the minimum
    id in the connected component, or null if all its ids are null. `kept` flags one representative
    per component: the row with that id, with ties broken by the smallest hash. Texts with no words
    have fingerprint 0 and get no special handling. Other columns are dropped.
    """
    fingerprints = materialize(simhash(docs, shingle_words))
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    fingerprint_groups = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_pairs_by_anchor(fingerprint_groups.select("fingerprint"), max_distance)
    )
    with_root = fingerprint_groups.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_root = with_root.withColumn("root", coalesce("root", "fingerprint"))
    representatives = with_root.groupBy("root").agg(F.min("first").alias("leader"))
    with_representative = lookup(with_root, representatives, "root").select(
        "fingerprint", "leader"
    )
    return lookup(fingerprints, with_representative, "fingerprint").select(
        *DOCUMENT_KEY,
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (sort_key == col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one representative row per `find_near_duplicate_groups` group, with all its columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_keys = groups.filter("NOT kept").select(
        struct(*DOCUMENT_KEY).alias("key")
    )
    unique_docs = deduplicate_by_key(docs, document_key_struct())
    return unpack_row(unique_docs.join(duplicate_keys, "key", "left_anti"))


def simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute a `fingerprint` per `DOCUMENT_KEY` as the bitwise majority of XXH64 shingle hashes.

    Only A-Z are lowercased, and shingles are weighted by term frequency. Tied bits are 0.
    """
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = docs.select("doc_id", text_hash(), split_words(lowercased).alias("words"))
    terms = explode_shingles(words, DOCUMENT_KEY, shingle_words).selectExpr(
        *DOCUMENT_KEY,
        "xxhash64(shingle) AS term_hash",
        "bigint(shingle != '') AS weight",
    )
    return aggregate_simhash(terms, DOCUMENT_KEY)


def find_pairs_by_anchor(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Find all pairs `a` < `b` within `max_distance` bits. `fingerprint`s must be distinct."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {MAX_DISTANCE} bits.")
    index_df = _explode_anchors(fingerprints, 0)
    probe_df = _explode_anchors(fingerprints, max_distance)
    return compare_in_buckets(
        index_df, probe_df, ["anchor"], max_distance, max_bucket_rows
    )


def _explode_anchors(fingerprints: DataFrame, threshold: int) -> DataFrame:
    """Emit a row per fingerprint and `anchor` whose distance beyond the covering radius, summed
    over blocks, is at most `threshold`. The code is perfect, so 0 gives exactly one anchor.

    XORing a block with a mask yields a codeword if and only if both have the same syndrome.
    """
    flip_masks = (
        fingerprints.sparkSession.range(1 << CODE_BITS)
        .selectExpr(
            "id AS flips", f"greatest(bit_count(id) - {COVERING_RADIUS}, 0) AS excess"
        )
        .filter(f"excess <= {threshold}")
        .withColumn("syndrome", expr(_syndrome("flips")))
    )
    exploded = fingerprints.selectExpr(
        "fingerprint", "0L AS anchor", f"{threshold} AS allowance"
    )
    for block_index in range(CODE_BLOCKS):
        block_sql = (
            f"((fingerprint >> {block_index * CODE_BITS}) & {(1 << CODE_BITS) - 1})"
        )
        exploded = (
            exploded.withColumn("syndrome", expr(_syndrome(block_sql)))
            .join(broadcast(flip_masks), "syndrome")
            .filter("excess <= allowance")
            .selectExpr(
                "fingerprint",
                f"(anchor << {CODE_BITS}) | ({block_sql} ^ flips) AS anchor",
                "allowance - excess AS allowance",
            )
        )
    return exploded.drop("allowance")


def _syndrome(block_sql: str) -> str:
    """Build SQL for a block's remainder modulo the generator, using one parity check per bit."""
    remainders = [1]
    while len(remainders) < CODE_BITS:
        shifted = remainders[-1] << 1
        remainders.append(
            shifted ^ GENERATOR_POLYNOMIAL if shifted >> CHECK_BITS else shifted
        )
    parity_masks = (
        sum(
            (remainder >> check_bit & 1) << bit
            for bit, remainder in enumerate(remainders)
        )
        for check_bit in range(CHECK_BITS)
    )
    return " | ".join(
        f"((bit_count({block_sql} & {mask}) & 1) << {n})"
        for n, mask in enumerate(parity_masks)
    )
