"""Compare ranks from a broadcast index with ranks computed by sorting in Python."""

from random import Random

import pytest

from tests.support import values
from tillhouse.operators import ranks
from tillhouse.session import create_local_df
from tillhouse.sources.schemas import BIGINT, schema

BOUNDARY_IDS = [-(2**63), -4097, -4096, -65, -64, -1, 0, 63, 64, 4095, 4096, 2**63 - 1]


def make_ids_df(spark, ids):
    return create_local_df(spark, ({"id": id_} for id_ in ids), schema(id=BIGINT))


def test_rank_index_handles_gaps_duplicates_and_boundary_ids(spark):
    ids = [*Random(1).choices(range(-20_000, 20_000), k=3_000), *BOUNDARY_IDS, 63, 63]
    df = make_ids_df(spark, ids)
    numbered_df = ranks.add_row_numbers_from_index(
        df, "id", "key", ranks.build_rank_index(df, "id")
    )
    assert values(numbered_df, "key", "id") == list(enumerate(sorted(ids), 1))


@pytest.mark.parametrize("number", ["xxhash64(id)", "greatest(id, 100000)"])
def test_sparse_or_heavily_duplicated_ids_are_numbered_without_index(spark, number):
    df = spark.range(130_000).selectExpr(f"{number} AS id")
    assert ranks.build_rank_index(df, "id") is None
    numbered_df = ranks.make_row_numberer(df, "id", "key")(df)
    assert values(numbered_df, "key", "id") == list(enumerate(values(df, "id"), 1))


def test_key_index_matches_only_indexed_ids(spark):
    ids = sorted({*Random(1).sample(range(-20_000, 20_000), 300), *BOUNDARY_IDS})
    key_by_id = {id_: key for key, id_ in enumerate(ids, 1)}
    rows = ({"id": id_, "key": key} for id_, key in key_by_id.items())
    index = ranks.build_key_index(
        create_local_df(spark, rows, schema(id=BIGINT, key=BIGINT)), "id", "key"
    )
    lookup_ids = [None, *BOUNDARY_IDS, *range(-25_000, 25_000)]
    ranked_df = ranks.with_ranks(make_ids_df(spark, lookup_ids), "id", "key", index)
    assert dict(values(ranked_df)) == {id_: key_by_id.get(id_) for id_ in lookup_ids}
