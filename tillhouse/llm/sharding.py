"""Byte-balanced sharding using minimax contiguous partitioning.

Documents are grouped by identical text, and the groups are assigned cumulative byte offsets in
order of their lowest document id. A binary search finds the minimum capacity at which greedy
packing fits all groups into the given number of shards, which determines the shard boundaries.

The search doesn't need every offset on the driver. Byte ranges that haven't been fetched are
assumed to be splittable anywhere, which gives a lower bound on the capacity. The page of groups
around each candidate boundary is then collected, and the search repeats until every shard boundary
is a group boundary. At that point the lower bound is attained, so it is the true minimum.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tillhouse.llm.documents import text_or_empty, unpack_row
from tillhouse.llm.ordering import compute_salt_offsets, rank_in_group, salt_bucket
from tillhouse.operators.numbering import (
    constant_array,
    assign_key_ranges,
    add_running_totals,
)
from tillhouse.sources.scratch import materialize

PAGE_GROUPS = 128


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Add `size` (UTF-8 bytes plus one), `shard` (from 0) and `slot` (gapless from 0 per shard).

    Identical texts get consecutive slots in the same shard, with null treated as empty. The
    assignment minimizes the largest shard over all contiguous partitions of the ordered groups.
    Shards may be empty if groups are few or very large. Every row, including duplicates, counts
    towards shard size and gets its own slot. A group with only null ids is ordered by its hash.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    salted_df = docs.select(
        struct("*").alias("row"),
        "doc_id",
        unhex(sha2(text_or_empty(), 256)).alias("digest"),
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        salt_bucket("doc_id"),
    )
    bucket_stats_df = materialize(
        salted_df.groupBy("digest", "salt").agg(
            count("*").alias("count"),
            F.sum("size").alias("bytes"),
            F.min("doc_id").alias("id"),
        )
    )
    groups_df = _compute_group_offsets(bucket_stats_df)
    boundaries = find_shard_boundaries(groups_df, shards)

    assigned_df = assign_key_ranges(
        groups_df, "end_byte", boundaries
    ).withColumnRenamed("key_range", "shard")
    shard_starts_df = assigned_df.groupBy("shard").agg(
        expr("min(end_row - copies) AS first_row")
    )
    group_slots_df = assigned_df.join(broadcast(shard_starts_df), "shard").selectExpr(
        "digest", "shard", "end_row - copies - first_row AS first_slot"
    )
    offsets_df = compute_salt_offsets(bucket_stats_df, "digest").join(
        group_slots_df, "digest"
    )
    ranked_df = rank_in_group(salted_df, offsets_df, "digest", ["doc_id"])
    return unpack_row(
        ranked_df.withColumn("slot", expr("first_slot + rank")), "size", "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def find_shard_boundaries(
    groups_df: DataFrame, shards: int, page_groups: int = PAGE_GROUPS
) -> list[int]:
    """Return the byte offsets between shards, given groups with `ordinal`, `bytes` and `end_byte`.

    Each iteration collects at most `page_groups` offsets per boundary.
    """
    pages_df = groups_df.groupBy(expr(f"ordinal DIV {page_groups} AS page")).agg(
        expr("min(end_byte - bytes) AS start_byte"),
        expr("sort_array(collect_list(end_byte)) AS ends"),
    )
    pages_df = materialize(pages_df)
    known = _KnownBoundaries(
        pages_df.selectExpr("coalesce(max(array_max(ends)), 0)").first()[0]
    )
    while True:
        candidates = known.cuts(shards, known.smallest_capacity(shards))
        unverified = sorted(set(candidates) - set(known.boundaries))
        if not unverified:
            return candidates
        next_boundary = get(constant_array(unverified, "bigint"), "key_range")
        boundary_pages_df = assign_key_ranges(
            pages_df, "start_byte", unverified
        ).filter(next_boundary < array_max("ends"))
        known.learn(
            [page.start_byte, *page.ends] for page in boundary_pages_df.collect()
        )


def _compute_group_offsets(bucket_stats_df: DataFrame) -> DataFrame:
    """Return one row per group, with inclusive running totals of groups, bytes and rows."""
    groups_df = bucket_stats_df.groupBy("digest").agg(
        coalesce(F.min("id"), xxhash64("digest")).alias("first_id"),
        F.sum("bytes").alias("bytes"),
        F.sum("count").alias("copies"),
    )
    totals = {"ordinal": lit(1), "end_byte": col("bytes"), "end_row": col("copies")}
    return materialize(
        add_running_totals(materialize(groups_df), ["first_id", "digest"], **totals)
    )


class _KnownBoundaries:
    """Group boundaries fetched so far. Known groups are atomic; other ranges can split anywhere."""

    def __init__(self, total_bytes: int):
        self.total = total_bytes
        self.boundaries = [0, total_bytes]
        self._group_starts: set[int] = set()

    def learn(self, pages: Iterable[list[int]]) -> None:
        for page in pages:
            self._group_starts.update(page[:-1])
            self.boundaries += page
        self.boundaries = sorted(set(self.boundaries))

    def smallest_capacity(self, shards: int) -> int:
        def is_feasible(capacity: int) -> bool:
            offset = 0
            for _ in range(shards):
                offset, _ = self._around(offset + capacity)
            return offset == self.total

        return bisect_left(range(self.total + 1), True, key=is_feasible)

    def cuts(self, shards: int, capacity: int) -> list[int]:
        """Return split points that keep each shard within `capacity`. Any slack is used to balance
        shard sizes, because plain greedy packing would underfill the last shards."""
        min_offsets = [self.total]
        for _ in range(shards - 1):
            min_offsets.append(self._around(min_offsets[-1] - capacity)[1])
        split_points = [0]
        for remaining_shards in range(shards, 1, -1):
            start = split_points[-1]
            target = start + max((self.total - start) // remaining_shards, 1)
            lower, upper = self._around(target)
            nearest = (
                lower if start < lower and target - lower <= upper - target else upper
            )
            max_offset, _ = self._around(start + capacity)
            split_points.append(
                min(max(nearest, min_offsets[remaining_shards - 1]), max_offset)
            )
        return split_points[1:]

    def _around(self, offset: int) -> tuple[int, int]:
        """Return the nearest valid split points at or before, and at or after, `offset`."""
        offset = min(max(offset, 0), self.total)
        index = bisect_right(self.boundaries, offset)
        start = self.boundaries[index - 1]
        if start < offset and start in self._group_starts:
            return start, self.boundaries[index]
        return offset, offset
