"""Build sales fact rows from sales lines, for the initial load and incremental merges."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.hashing import fingerprint
from tillhouse.gold.dimensions import UNKNOWN_KEY, KeyedDimension
from tillhouse.gold.model import (
    CALENDAR,
    CUSTOMER,
    FACT_KEYS,
    FACT_SCHEMA,
    KEYED_DIMENSIONS,
    LABEL_DIMENSIONS,
    PRODUCT,
    PROMOTION,
    STORE,
    SCD2_DIMENSIONS,
    GoldReader,
)
from tillhouse.operators.frames import (
    Transform,
    derive_columns,
    aggregate_by,
    union_all,
)
from tillhouse.operators.joins import is_broadcastable, lookup
from tillhouse.operators.layout import Axis, sort_by_z_order
from tillhouse.operators.merge import MERGE_ACTION, with_merge_action
from tillhouse.operators.numbering import (
    explode_key_ranges,
    highest_key,
    add_running_totals,
)
from tillhouse.operators.ranks import build_key_index, make_row_numberer, with_ranks
from tillhouse.operators.sieve import (
    bloom_semi_join,
    bloom_anti_join,
    apply_bloom_filter,
)
from tillhouse.operators.texts import pack_string_columns, unpack_string_columns
from tillhouse.session import run_in_parallel
from tillhouse.silver.cleaning import select_business_columns, recompute_derived_columns
from tillhouse.silver.promotions import Shortcut, build_promotion_calendar
from tillhouse.silver.sales import (
    LINE_HASH,
    NO_PROMOTION_ID,
    TRACKED_FIELDS,
    price_with_products,
    with_amounts,
)
from tillhouse.silver.view import Silver
from tillhouse.sources.schemas import AMOUNT, STRING, schema
from tillhouse.sources.scratch import MaterializedRows, materialize, materialize_counted

_ORDER_DIMENSIONS = (CUSTOMER, STORE, *LABEL_DIMENSIONS)
_CLUSTERING_KEYS = (CALENDAR.fact_key, CUSTOMER.key, PRODUCT.key)

# Merges smaller than this fraction of the fact table Bloom-filter it before comparing rows.
_PREFILTER_THRESHOLD = 0.8

# All other sales line columns are derived from these.
_LINE_INPUTS = (
    *TRACKED_FIELDS,
    "discount_pct",
    "source_discount_amount",
    "source_line_amount",
)
_LINE_COLUMNS = (
    *TRACKED_FIELDS,
    "order_date_key",
    "gross_amount",
    "discount_pct",
    "calculated_discount_amount AS discount_amount",
    "calculated_net_amount AS net_amount",
    "source_discount_amount",
    "source_line_amount",
    "is_cancelled",
    "is_returned",
)

# A merge fills in missing amounts; the initial load leaves them null.
_MERGED_AMOUNTS = {
    "gross_amount": "coalesce(gross_amount, 0)",
    "discount_amount": "coalesce(discount_amount, 0)",
    "net_amount": "coalesce(net_amount, 0)",
    "source_discount_amount": "coalesce(source_discount_amount, 0)",
    "source_line_amount": "coalesce(source_line_amount, gross_amount, 0)",
}


class PendingChanges(NamedTuple):
    """The distinct `lines` to upsert and the maximum sales key before the merge."""

    lines: MaterializedRows
    highest_key: int


KeyAssigner = Callable[[DataFrame], DataFrame]
KeyLookups = Mapping[KeyedDimension, Transform]


def line_numbering(silver: Silver) -> KeyAssigner:
    """Return a transform that drops orphaned order items and assigns `sales_key`, starting at 1.

    Orphans are detected from ids alone, so keys are assigned before a join widens the rows.
    If the item ids fit in an index, key assignment also avoids shuffling the items.
    """
    items = silver.clean("order_items")
    order_ids = items.select("order_id").distinct()
    missing = materialize_counted(
        order_ids.join(silver.clean("orders"), "order_id", "left_anti")
    )

    def drop_orphans(rows: DataFrame) -> DataFrame:
        return bloom_anti_join(rows.filter("order_id IS NOT NULL"), missing, "order_id")

    assign_keys = make_row_numberer(drop_orphans(items), "order_item_id", "sales_key")
    return lambda rows: assign_keys(drop_orphans(rows))


def first_load(
    silver: Silver,
    number: KeyAssigner,
    gold: GoldReader,
    load_time: datetime,
    clustered: bool,
) -> DataFrame:
    """Build fact rows for all sales lines against freshly loaded dimensions.

    Broadcastable keys are added after the joins, and hashes and amounts after all shuffles.
    If every key is broadcastable, lines stored in silver are reused without rejoining or repricing.
    """
    tasks = (
        partial(_build_key_lookup, dimension, gold) for dimension in KEYED_DIMENSIONS
    )
    results = run_in_parallel(silver.clean("orders").sparkSession, tasks)
    key_lookups = {
        dimension: func for dimension, func in zip(KEYED_DIMENSIONS, results) if func
    }
    if silver.has_stored_lines and all(results):
        rows = with_amounts(
            recompute_derived_columns(number(silver.lines().select(*_LINE_INPUTS)))
        )
    else:
        rows = _build_priced_lines(silver, number, gold, key_lookups)

    with_key = partial(_with_dimension_key, gold=gold, finders=key_lookups)
    rows = reduce(
        with_key, [d for d in KEYED_DIMENSIONS if d.key not in rows.columns], rows
    )
    rows = rows.fillna(UNKNOWN_KEY, FACT_KEYS.names)
    if clustered:
        orders = silver.clean("orders")
        items = silver.clean("order_items")
        order_dates = orders.fillna(UNKNOWN_KEY, [CALENDAR.fact_key])
        proxy_dfs = [order_dates, with_key(orders, CUSTOMER), with_key(items, PRODUCT)]
        label_cols = [dimension.line_column for dimension in LABEL_DIMENSIONS]
        rows = unpack_string_columns(
            cluster(pack_string_columns(rows, label_cols), proxy_dfs), label_cols
        )
        rows = with_amounts(recompute_derived_columns(rows)).fillna(
            UNKNOWN_KEY, [CALENDAR.fact_key]
        )
    keyed = rows.selectExpr(
        "sales_key", *_LINE_COLUMNS, *(d.key for d in KEYED_DIMENSIONS)
    )
    return _with_lineage(keyed, load_time, created_at=timestamp_literal(load_time)).to(
        FACT_SCHEMA
    )


def find_pending_changes(
    fact_versions: DataFrame, lines: DataFrame, are_stored: bool = False
) -> PendingChanges:
    """Find the `lines` that are missing from the fact table or whose tracked fields changed.

    Duplicates, given as repeated rows or a `copies` column, are collapsed into one row and have
    consecutive sales keys. Source and target are compared by id and fingerprint, so only changed
    lines are shuffled in full. Set `are_stored` to read `lines` without materializing them again.
    """
    copies_expr = "copies" if "copies" in lines.columns else "1 AS copies"
    inputs = lines.selectExpr(*_LINE_INPUTS, copies_expr)
    incoming = (
        MaterializedRows(inputs, inputs.count())
        if are_stored
        else materialize_counted(inputs)
    )
    max_key = highest_key(fact_versions, "sales_key")
    if incoming.size < max_key * _PREFILTER_THRESHOLD:
        fact_versions = apply_bloom_filter(fact_versions, incoming, "order_item_id")
    tracked_hash = fingerprint(TRACKED_FIELDS)
    comparison = aggregate_by(
        union_all(
            [
                fact_versions,
                incoming.rows.selectExpr("order_item_id", f"{tracked_hash} AS due"),
            ]
        ),
        ["order_item_id"],
        loaded="max_by(fingerprint, patch_sequence)",
        first_key="min(sales_key)",
        last_key="max(sales_key)",
        created_at="min(created_at)",
        low="min(due)",
        high="max(due)",
    )
    is_stale = "low IS NOT NULL AND NOT (loaded <=> low AND loaded <=> high)"
    stale = materialize_counted(comparison.filter(is_stale).drop("low", "high"))
    candidates = apply_bloom_filter(incoming.rows, stale, "order_item_id")
    changed = lookup(candidates, stale.rows, "order_item_id", "inner").filter(
        f"NOT loaded <=> {tracked_hash}"
    )
    preserved_cols = ("first_key", "last_key", "created_at")
    deduplicated = aggregate_by(
        changed, [*_LINE_INPUTS, *preserved_cols], copies="sum(copies)"
    )
    pending = with_amounts(recompute_derived_columns(deduplicated)).selectExpr(
        *_LINE_COLUMNS, "copies", *preserved_cols
    )
    return PendingChanges(materialize_counted(pending), max_key)


def build_upsert_rows(
    pending: PendingChanges, gold: GoldReader, load_time: datetime
) -> DataFrame:
    """Build the fact rows to update or insert, referencing current dimension members.

    Each copy of a changed line keeps its `sales_key`; new lines continue the key sequence.
    """
    new_lines = pending.lines.rows.filter("first_key IS NULL")
    inserts = derive_columns(
        add_running_totals(new_lines, ["order_item_id"], so_far=col("copies")),
        first_key=f"{pending.highest_key} + so_far - copies + 1",
        last_key=f"{pending.highest_key} + so_far",
        created_at=timestamp_literal(load_time),
    )
    updates = pending.lines.rows.filter("first_key IS NOT NULL")
    lines = union_all(
        [with_merge_action(updates, "updated"), with_merge_action(inserts, "inserted")]
    )

    is_promoted = col(PROMOTION.line_column) != NO_PROMOTION_ID
    promoted = _with_dimension_keys(lines.filter(is_promoted), gold, [PROMOTION])
    unpromoted = derive_columns(
        lines.filter(~is_promoted), **{PROMOTION.key: str(UNKNOWN_KEY)}
    )
    keyed = _with_dimension_keys(
        _with_order_keys(union_all([promoted, unpromoted]), gold), gold, [PRODUCT]
    )
    rows = _with_lineage(
        explode_key_ranges(keyed, "first_key", "last_key", "sales_key"),
        load_time,
        **_MERGED_AMOUNTS,
    )
    return rows.to(schema(FACT_SCHEMA, **{MERGE_ACTION: STRING}))


def repair_unknown_keys(fact: DataFrame, gold: GoldReader) -> DataFrame:
    """Return fact rows with Unknown keys resolved to late-arriving customers, products or stores.

    Adds a `repairs` array with the `dimension_name` and `member_id` of each changed key.
    Late-arriving members are looked up by id first; if they are few, the fact is not shuffled.
    """
    dimensions = {f"source_{d.natural_key}": d for d in SCD2_DIMENSIONS}
    is_unresolved = {
        id_col: f"({d.key} = {UNKNOWN_KEY} AND {id_col} IS NOT NULL)"
        for id_col, d in dimensions.items()
    }

    def find_late_members(id_col: str, dimension: KeyedDimension) -> DataFrame:
        unresolved_ids = materialize_counted(
            fact.filter(is_unresolved[id_col]).select(id_col).distinct()
        )
        members = dimension.key_map(gold(dimension.table)).toDF(
            id_col, f"found_{dimension.key}"
        )
        members = materialize(bloom_semi_join(members, unresolved_ids, id_col))
        return broadcast(members) if is_broadcastable(members) else members

    late_members = run_in_parallel(
        fact.sparkSession, (partial(find_late_members, *x) for x in dimensions.items())
    )
    rows = fact.filter(" OR ".join(is_unresolved.values()))
    key_exprs, repairs = {}, []
    for (id_col, dimension), members in zip(dimensions.items(), late_members):
        resolved_key = f"found_{dimension.key}"
        rows = lookup(rows, members, id_col)
        is_repaired = f"{is_unresolved[id_col]} AND {resolved_key} IS NOT NULL"
        repair = f"struct('{dimension.name}' AS dimension_name, {id_col} AS member_id)"
        key_exprs[dimension.key] = f"IF({is_repaired}, {resolved_key}, {dimension.key})"
        repairs.append(f"IF({is_repaired}, {repair}, NULL)")
    return derive_columns(
        rows, **key_exprs, repairs=f"array_compact(array({', '.join(repairs)}))"
    ).filter("size(repairs) > 0")


def refresh_stale_amounts(
    fact: DataFrame, lines: DataFrame, load_time: datetime
) -> DataFrame:
    """Return the fact rows that a merge leaves stale, with their amounts refreshed.

    A merge doesn't track the discount percentage or the source amounts. A stored amount is current
    if it matches the line's value (null-safe) or the value a merge would fill in. Dimension keys
    are unchanged; the added `old_net_amount` column holds the previous net amount.

    Amounts are compared by hash first, and only the candidate order items are compared in full.
    """
    amounts = {"discount_pct": "discount_pct"} | _MERGED_AMOUNTS
    raw_amounts = lines.selectExpr(*_LINE_COLUMNS).selectExpr(
        "order_item_id",
        f"{fingerprint(TRACKED_FIELDS)} AS fingerprint",
        f"struct({', '.join(amounts)}) AS raw",
    )
    filled_expr = f"struct({', '.join(f'{sql} AS {name}' for name, sql in amounts.items())}) AS due"
    expected = (
        materialize(raw_amounts)
        .selectExpr("*", "raw.*")
        .selectExpr(*raw_amounts.columns, filled_expr)
    )

    def hash_amounts(prefix: str) -> str:
        return fingerprint(
            f"CAST({prefix}{name} AS {AMOUNT.simpleString()})" for name in amounts
        )

    hash_dfs = [
        fact.selectExpr("order_item_id", f"{hash_amounts('')} AS stored"),
        expected.selectExpr(
            "order_item_id",
            f"{hash_amounts('raw.')} AS own",
            f"{hash_amounts('due.')} AS filled",
        ),
    ]
    comparison = aggregate_by(
        union_all(hash_dfs),
        ["order_item_id"],
        agrees="""IF(count(stored) = 0 OR count(own) = 0, true,
            min(stored) = max(stored) AND min(own) = max(own)
            AND min(stored) IN (min(own), min(filled)))""",
    )
    candidate_ids = materialize_counted(comparison.filter("NOT agrees").drop("agrees"))
    fact, expected = (
        apply_bloom_filter(rows, candidate_ids, "order_item_id")
        for rows in (fact, expected)
    )
    is_current = " AND ".join(f"({x} <=> raw.{x} OR {x} <=> due.{x})" for x in amounts)
    matched = lookup(
        fact, expected.distinct(), ["order_item_id", "fingerprint"], "inner"
    )
    return derive_columns(
        matched.filter(f"NOT ({is_current})"),
        **{name: f"due.{name}" for name in amounts},
        old_net_amount="net_amount",
        updated_at=timestamp_literal(load_time),
    ).to(schema(FACT_SCHEMA, old_net_amount=AMOUNT))


def cluster(rows: DataFrame, like: list[DataFrame] | None = None) -> DataFrame:
    """Z-order fact rows for queries by date, customer or product.

    If `rows` is expensive to compute, `like` gives a cheaper, similarly distributed frame per key.
    """
    sources = like or [rows] * len(_CLUSTERING_KEYS)
    axis_tasks = (
        partial(Axis.of, source, key) for source, key in zip(sources, _CLUSTERING_KEYS)
    )
    return sort_by_z_order(
        rows, run_in_parallel(rows.sparkSession, axis_tasks), "sales_key"
    )


def recluster(fact: DataFrame) -> DataFrame:
    """Apply `cluster` to the stored fact, shuffling hex hashes as binary to halve their size."""
    packed = derive_columns(fact, source_record_hash="unhex(source_record_hash)")
    return derive_columns(
        cluster(packed), source_record_hash="lower(hex(source_record_hash))"
    )


def _build_key_lookup(dimension: KeyedDimension, gold: GoldReader) -> Transform | None:
    """Return a shuffle-free key lookup for a newly loaded dimension, or None if it is too large."""
    key_map = dimension.key_map(gold(dimension.table))
    join_key = dimension.line_column
    if is_broadcastable(key_map):
        return lambda rows: rows.join(broadcast(key_map), join_key, "left")
    index = (
        None
        if dimension in LABEL_DIMENSIONS
        else build_key_index(key_map, join_key, dimension.key)
    )
    if index is None:
        return None
    return lambda rows: with_ranks(rows, join_key, dimension.key, index)


def _build_priced_lines(
    silver: Silver, number: KeyAssigner, gold: GoldReader, finders: KeyLookups
) -> DataFrame:
    """Build priced lines with sales, product and promotion keys, plus any not covered by `finders`.

    Keys are added to orders and promotions before they are joined to the lines, so lines are
    never shuffled by customer, store or promotion, regardless of dimension size.
    """
    items = number(select_business_columns(silver.clean("order_items")))
    orders = silver.clean("orders")
    promotions = silver.clean("promotions")
    keyed_orders = _with_dimension_keys(
        orders, gold, [d for d in _ORDER_DIMENSIONS if d not in finders]
    )
    # The fact has no promotion codes, so null them out to shrink the calendar's shuffles.
    promotion_terms = derive_columns(
        promotions,
        promotion_code="string(NULL)",
        **{PROMOTION.line_column: "promotion_id"},
    )
    keyed_promotions = _with_dimension_key(promotion_terms, PROMOTION, gold, finders)
    calendar = build_promotion_calendar(keyed_promotions, orders, carry=[PROMOTION.key])
    products = PRODUCT.key_map(gold(PRODUCT.table))
    shortcut = None
    if PRODUCT in finders and not is_broadcastable(promotions):
        shortcut = Shortcut.of(promotions, orders, finders[PRODUCT])
    lines = price_with_products(items, keyed_orders, calendar, products, shortcut)
    return derive_columns(lines, **{PROMOTION.key: f"promotion.{PROMOTION.key}"})


def _with_dimension_key(
    rows: DataFrame, dimension: KeyedDimension, gold: GoldReader, finders: KeyLookups
) -> DataFrame:
    if dimension not in finders:
        return _with_dimension_keys(rows, gold, [dimension])
    return finders[dimension](rows).fillna(UNKNOWN_KEY, [dimension.key])


def _with_order_keys(rows: DataFrame, gold: GoldReader) -> DataFrame:
    return _with_dimension_keys(rows, gold, _ORDER_DIMENSIONS).fillna(
        UNKNOWN_KEY, [CALENDAR.fact_key]
    )


def _with_dimension_keys(
    rows: DataFrame, gold: GoldReader, dimensions: Sequence[KeyedDimension]
) -> DataFrame:
    for dimension in dimensions:
        rows = lookup(
            rows, dimension.key_map(gold(dimension.table)), dimension.line_column
        )
    return rows.fillna(UNKNOWN_KEY, [dimension.key for dimension in dimensions])


def _with_lineage(
    rows: DataFrame, load_time: datetime, **extra_columns: str
) -> DataFrame:
    source_ids = {
        f"source_{dimension.natural_key}": dimension.line_column
        for dimension in (*SCD2_DIMENSIONS, PROMOTION)
    }
    return derive_columns(
        rows,
        **source_ids,
        source_record_hash=LINE_HASH,
        fingerprint=fingerprint(TRACKED_FIELDS),
        updated_at=timestamp_literal(load_time),
        **extra_columns,
    )
