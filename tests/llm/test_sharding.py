from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from random import Random
from zlib import crc32

import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    read_texts,
    with_conflicting_columns,
)
from tests.support import values
from tillhouse.llm.queries import balanced_shards
from tillhouse.llm.sharding import assign_shards, find_shard_boundaries, write_shards


def min_shard_capacity(sizes, num_shards):
    """Compute the minimum shard capacity by dynamic programming over all contiguous partitions."""
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def min_capacity(stop, parts):
        if parts == 1:
            return prefix_sums[stop]
        return min(
            max(min_capacity(split, parts - 1), prefix_sums[stop] - prefix_sums[split])
            for split in range(stop + 1)
        )

    return min_capacity(len(sizes), num_shards)


def test_shards_are_contiguous_atomic_gapless_and_optimal(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    rows = balanced_shards(spark, corpus_dir).collect()
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    groups = defaultdict(list)
    loads = Counter()
    slots = defaultdict(list)
    for row in sorted(rows):
        groups[texts[row.doc_id]].append(row)
        loads[row.shard] += row.size
    for group in groups.values():
        assert len({row.shard for row in group}) == 1
        slots[group[0].shard] += sorted(row.slot for row in group)
    assert list(slots) == sorted(slots) and set(slots) <= set(range(16))
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    sizes = [sum(row.size for row in group) for group in groups.values()]
    assert max(loads.values()) == min_shard_capacity(sizes, 16)


@pytest.mark.parametrize("seed", range(3))
def test_shard_boundaries_are_optimal_with_small_page_size(spark, seed):
    rng = Random(seed)
    sizes = [int(10 * rng.paretovariate(0.9 + seed)) for _ in range(300)]
    rows = list(zip(range(1, 301), sizes, accumulate(sizes)))
    groups = spark.createDataFrame(rows, "ordinal long, bytes long, end_byte long")
    boundaries = [0, *find_shard_boundaries(groups, 7, page_groups=3), sum(sizes)]
    assert len(boundaries) == 8 and set(boundaries) <= {0, *accumulate(sizes)}
    assert max(
        end - start for start, end in pairwise(boundaries)
    ) == min_shard_capacity(sizes, 7)


def test_slots_are_gapless_with_skewed_groups(spark):
    docs = spark.range(90_000).selectExpr(
        "id doc_id", "IF(id % 3 = 1, '', md5(string(id))) text"
    )
    shards = (
        assign_shards(docs, 4)
        .groupBy("shard")
        .agg({"slot": "collect_list", "size": "sum"})
    )
    rows = values(shards, "`sum(size)`", "`collect_list(slot)`")
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in rows)
    assert len(rows) == 4 and rows[-1][0] - rows[0][0] <= 33


def test_sharding_handles_edge_case_ids_and_conflicting_columns(spark, tmp_path):
    docs = make_documents_df(
        spark, [(None, "a"), (None, None), (1, ""), (2, "b"), (2, "b"), (2, "c")]
    )
    sharded_df = assign_shards(with_conflicting_columns(docs), 2)
    assert_conflicting_columns_preserved(sharded_df, ["size", "shard", "slot"])
    write_shards(sharded_df, str(tmp_path / "shards"))
    assignments = values(spark.read.parquet(str(tmp_path / "shards")), "shard", "slot")
    assert len(set(assignments)) == 6 and {shard for shard, _ in assignments} == {0, 1}
