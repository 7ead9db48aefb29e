"""Shared SimHash helpers: fingerprint aggregation and bucketed Hamming distance joins."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode, lower, lpad

from tillhouse.operators.frames import aggregate_by
from tillhouse.operators.joins import lookup
from tillhouse.operators.numbering import constant_array
from tillhouse.sources.scratch import materialize_counted

FINGERPRINT_BITS = 64
BUCKET_ROWS = 2000


def aggregate_simhash(terms: DataFrame, key_cols: list[str]) -> DataFrame:
    """Aggregate rows of `term_hash` and `weight` into one SimHash `fingerprint` per key.

    Each bit is the weighted majority of that bit across the term hashes; ties give 0. Weights are
    partially aggregated map-side, so only the per-document sums are shuffled.
    """
    bit_aggs = {
        f"ayes_{bit}": f"sum(weight & -((term_hash >> {bit}) & 1))"
        for bit in range(FINGERPRINT_BITS)
    }
    weight_sums = aggregate_by(terms, key_cols, votes="sum(weight)", **bit_aggs)
    majority_bits = f"transform(array({', '.join(bit_aggs)}), (n, bit) -> bigint(2 * n > votes) << bit)"
    return weight_sums.selectExpr(
        *key_cols, f"aggregate({majority_bits}, 0L, (a, b) -> a | b) AS fingerprint"
    )


def hamming_distance(left_col: str, right_col: str) -> Column:
    """Return the number of bits that differ between two fingerprint columns."""
    return bit_count(col(left_col).bitwiseXOR(col(right_col)))


def as_hex(fingerprint_col: str) -> Column:
    """Format a fingerprint column as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint_col), FINGERPRINT_BITS // 4, "0"))


def to_signed_int64(bits: int) -> int:
    """Reinterpret an unsigned 64-bit value as a signed bigint."""
    return bits - (1 << FINGERPRINT_BITS) if bits >> (FINGERPRINT_BITS - 1) else bits


def compare_in_buckets(
    index_df: DataFrame,
    probe_df: DataFrame,
    bucket_cols: list[str],
    radius: int,
    max_bucket_rows: int = BUCKET_ROWS,
    dedup_condition: str = "true",
) -> DataFrame:
    """Find all distinct fingerprint pairs `a` < `b` within Hamming distance `radius`.

    Both inputs must have distinct `fingerprint`s per bucket. Every matching pair must share a
    bucket, whichever of the two is on the index side and whichever on the probe side. If a pair
    can share several buckets, the SQL predicate `dedup_condition` must be true in exactly one.

    Each probe row is compared with at most `max_bucket_rows` index rows per bucket. Skewed buckets,
    such as those from a very large near-duplicate group, fall back to `_meet_in_the_middle_join`,
    which is also exact.
    """
    bucket_sizes = index_df.groupBy(*bucket_cols).count()
    skewed_buckets = materialize_counted(
        bucket_sizes.filter(col("count") > max_bucket_rows).select(*bucket_cols)
    )

    def get_skewed_fingerprints(df: DataFrame) -> DataFrame:
        return (
            lookup(df, skewed_buckets.rows, bucket_cols, "left_semi")
            .select("fingerprint")
            .distinct()
        )

    non_skewed = lookup(index_df, skewed_buckets.rows, bucket_cols, "left_anti")
    index_side = non_skewed.withColumnRenamed("fingerprint", "a")
    candidates = lookup(
        probe_df.withColumnRenamed("fingerprint", "b"), index_side, bucket_cols, "inner"
    )
    pairs = candidates.filter(hamming_distance("a", "b") <= radius).filter(
        f"a < b AND {dedup_condition}"
    )
    if not skewed_buckets.size:
        return pairs.select("a", "b")
    skewed_pairs = _meet_in_the_middle_join(
        get_skewed_fingerprints(index_df), get_skewed_fingerprints(probe_df), radius
    )
    return pairs.select("a", "b").union(skewed_pairs).distinct()


def _meet_in_the_middle_join(
    left: DataFrame, right: DataFrame, radius: int
) -> DataFrame:
    """Find pairs within `radius` by joining on bit-flip variants, with half the radius per side.

    The number of fingerprints per join key is bounded by the radius alone, which avoids skew.
    """

    def explode_bit_flips(df: DataFrame, alias: str, max_flips: int) -> DataFrame:
        bit_sets = (
            bits
            for n in range(max_flips + 1)
            for bits in combinations(range(FINGERPRINT_BITS), n)
        )
        masks = [to_signed_int64(sum(1 << bit for bit in bits)) for bits in bit_sets]
        exploded = df.withColumn("mask", explode(constant_array(masks, "bigint")))
        return exploded.selectExpr(
            f"fingerprint AS {alias}", "fingerprint ^ mask AS point"
        )

    joined = explode_bit_flips(left, "a", radius // 2).join(
        explode_bit_flips(right, "b", radius - radius // 2), "point"
    )
    return joined.filter("a < b").select("a", "b")
