"""Build the full row history of a source table as a single DataFrame."""

from pyspark.sql import DataFrame

from tillhouse.operators.frames import aggregate_by, union_all
from tillhouse.sources.feed import Feed
from tillhouse.sources.schemas import TABLES_WITH_DUPLICATES, primary_key


def build_row_history(feed: Feed, table: str) -> DataFrame:
    """Return every row version with its validity interval, for point-in-time filtering.

    `effective_from` is null for snapshot rows, and `effective_to` is null for current rows. Tables
    that contain duplicates are deduplicated, with each row's occurrence count in `copies`.
    """
    key, snapshot, extracts = (
        primary_key(table),
        feed.snapshot(table),
        feed.changes(table),
    )
    first_changes = aggregate_by(extracts, [key], effective_to="min(extracted_at)")
    changes = extracts.distinct().selectExpr(
        *snapshot.columns,
        "extracted_at AS effective_from",
        f"lead(extracted_at) OVER (PARTITION BY {key} ORDER BY extracted_at) AS effective_to",
    )
    if table in TABLES_WITH_DUPLICATES:
        agg_exprs = {
            name: f"any_value({name})" for name in snapshot.columns if name != key
        }
        snapshot = aggregate_by(snapshot, [key], **agg_exprs, copies="count(*)")
        duplicate_counts = snapshot.filter("copies > 1").select(key, "copies")
        changes = changes.join(duplicate_counts, key, "left").fillna(1, ["copies"])
    return union_all([snapshot.join(first_changes, key, "left"), changes])
