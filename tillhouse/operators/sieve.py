"""Bloom filters to pre-filter a large table when the other join side is too large to broadcast."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, get

from tillhouse.operators.frames import aggregate_by
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import MaterializedRows, materialize_counted

KEYS_PER_WORD = 4
MAX_WORDS = 1 << 20
# Below this threshold the keys are broadcast anyway, which is cheaper than a Bloom filter.
MANY_KEYS = 20_000


def apply_bloom_filter(
    df: DataFrame, filter_keys: MaterializedRows, key: str
) -> DataFrame:
    """Return rows whose key is in `filter_keys`, plus false positives, without shuffling `df`."""
    return df.filter(build_bloom_predicate(filter_keys, key))


def bloom_semi_join(
    df: DataFrame, filter_keys: MaterializedRows, key: str
) -> DataFrame:
    """Return exactly the rows whose key is in `filter_keys`, which must be distinct."""
    candidates = (
        apply_bloom_filter(df, filter_keys, key)
        if filter_keys.size >= MANY_KEYS
        else df
    )
    return lookup(candidates, filter_keys.rows, key, "left_semi")


def bloom_anti_join(
    df: DataFrame, excluded_keys: MaterializedRows, key: str
) -> DataFrame:
    """Return rows whose key is not among the distinct `excluded_keys`, shuffling few of them."""
    if excluded_keys.size < MANY_KEYS:
        return df.join(broadcast(excluded_keys.rows), key, "left_anti")
    return transform_matching_rows(
        df,
        excluded_keys,
        key,
        lambda candidates: lookup(candidates, excluded_keys.rows, key, "left_anti"),
    )


def transform_matching_rows(
    df: DataFrame,
    filter_keys: MaterializedRows,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform`, which must affect only `filter_keys`; most other rows bypass it."""
    if filter_keys.size < MANY_KEYS:
        return transform(df)
    is_candidate = build_bloom_predicate(filter_keys, key)
    return transform(df.filter(is_candidate)).unionByName(df.filter(~is_candidate))


def drop_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stored table, avoiding a full-row shuffle for most rows with a unique key."""
    counts = aggregate_by(df, [key], copies="count(*)")
    is_candidate = build_bloom_predicate(
        materialize_counted(counts.filter("copies > 1")), key
    )
    return df.filter(is_candidate).distinct().unionByName(df.filter(~is_candidate))


def build_bloom_predicate(filter_keys: MaterializedRows, key: str) -> Column:
    """Build a non-null predicate that is true for all `filter_keys` and false for most other keys.

    Each key sets three bits in an array of at most 8 MB. Exceeding its capacity only sends more
    false positives to the exact join. `key` may be a comma-separated list of columns and must have
    the same type on both sides.
    """
    num_words = min(filter_keys.size // KEYS_PER_WORD + 1, MAX_WORDS)
    word_index = expr(f"int(pmod(xxhash64({key}) >> 18, {num_words}))")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int((xxhash64({key}) >> {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    empty_words = filter_keys.rows.sparkSession.range(num_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    words = aggregate_by(
        empty_words.union(filter_keys.rows.select(word_index, mask)),
        ["word"],
        bits="bit_or(bits)",
    )
    bitmap = words.selectExpr(
        "sort_array(collect_list(struct(word, bits))).bits"
    ).scalar()
    return get(bitmap, word_index).bitwiseAND(mask) == mask
