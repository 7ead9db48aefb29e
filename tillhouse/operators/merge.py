"""MERGE, UPDATE, DELETE and ADD COLUMN implemented as DataFrame transformations."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.operators.frames import derive_columns, aggregate_by, union_all
from tillhouse.operators.joins import lookup, anti_join

MERGE_ACTION = "merge_action"


def with_merge_action(df: DataFrame, action: str) -> DataFrame:
    """Tag rows as 'inserted', 'updated', 'deleted' or 'kept' so they can be counted on write."""
    return df.selectExpr("*", f"'{action}' AS {MERGE_ACTION}")


def get_latest_records(df: DataFrame, key: str, version: str) -> DataFrame:
    """Return the row with the highest version for each key. Tied rows must be exact duplicates.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    latest_exprs = {
        name: f"max_by(`{name}`, {version})" for name in df.columns if name != key
    }
    return aggregate_by(df, [key], **latest_exprs)


def replace_by_key(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Drop the `target` rows whose key occurs in `source`, then append all of `source`."""
    return union_all([anti_join(target, source, key), source])


def build_upsert_rows(
    target: DataFrame, changes: DataFrame, key: str, may_repeat: bool = True
) -> DataFrame:
    """Return an update for each matched target row and an insert for each unmatched change.

    Matched rows keep their values for columns missing from `changes`. A single outer join does
    this, but Spark can't split a hot key on that join's nullable side. So if `target` may contain
    duplicate keys, updates and inserts are computed separately.
    """
    retained = target.drop(*set(changes.columns) - {key})
    if not may_repeat:
        matched = with_merge_action(retained.join(changes, key, "left_semi"), "updated")
        return changes.join(matched, key, "left").fillna("inserted", [MERGE_ACTION])
    updated = lookup(retained, changes, key, "inner")
    inserted = anti_join(changes, updated, key)
    return union_all(
        [with_merge_action(updated, "updated"), with_merge_action(inserted, "inserted")]
    )


def upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return all rows after the upsert, tagged with their merge action.

    Unlike `replace_by_key`, this preserves duplicates among matched target rows.
    """
    unchanged = with_merge_action(anti_join(target, changes, key), "kept")
    return union_all([unchanged, build_upsert_rows(target, changes, key)])


def find_mismatched_rows(
    new: DataFrame, old: DataFrame, columns: list[str]
) -> DataFrame:
    """Return the distinct values of `columns` whose row counts differ between the two tables."""
    signed = new.selectExpr(*columns, "1 AS sign").union(old.selectExpr(*columns, "-1"))
    return (
        aggregate_by(signed, columns, balance="sum(sign)")
        .filter("balance != 0")
        .drop("balance")
    )


def select_shared_columns(source: DataFrame, target: DataFrame) -> DataFrame:
    """Drop the `source` columns that are not in `target`."""
    return source.drop(*(set(source.columns) - set(target.columns)))


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the columns of `schema` that are missing from `df` as typed nulls."""
    missing = [field for field in schema if field.name not in df.columns]
    return derive_columns(
        df, **{f.name: f"CAST(NULL AS {f.dataType.simpleString()})" for f in missing}
    )


def update_where(df: DataFrame, condition: str, /, **assignments: str) -> DataFrame:
    """Set columns where `condition` is true, tagging those rows 'updated' and the rest 'kept'."""
    update_exprs = {
        name: f"IF({condition}, {sql}, {name})" for name, sql in assignments.items()
    }
    return derive_columns(
        df, **update_exprs, **{MERGE_ACTION: f"IF({condition}, 'updated', 'kept')"}
    )


def delete_where(df: DataFrame, condition: str) -> DataFrame:
    """Drop the rows where `condition` is true; a null condition keeps the row."""
    return df.filter(f"({condition}) IS NOT TRUE")
