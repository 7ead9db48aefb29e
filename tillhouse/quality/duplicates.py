"""Detect duplicate customer accounts that belong to the same person."""

from pyspark.sql import DataFrame

from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import aggregate_by, union_all
from tillhouse.operators.joins import lookup

# Entered by the point-of-sale system for customers who provide no email address.
PLACEHOLDER_EMAIL = "none@till.example"


def find_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Group cleaned accounts linked directly or transitively by a shared email or customer code.

    Accounts that share a value link to the smallest id among them rather than pairwise, so the
    edge count is linear in the number of accounts. `group_id` is the group's smallest id.
    """
    stack_args = f"'email', nullif(email, '{PLACEHOLDER_EMAIL}'), 'code', customer_code"
    identifiers = customers.selectExpr(
        "customer_id", f"stack(2, {stack_args}) AS (kind, value)"
    ).filter("value != ''")
    identifier_stats = aggregate_by(
        identifiers, ["kind", "value"], first="min(customer_id)", users="count(*)"
    )
    edges = lookup(
        identifiers, identifier_stats.filter("users > 1"), ["kind", "value"], "inner"
    )

    non_root_nodes = connected_components(
        edges.selectExpr("customer_id AS a", "first AS b")
    )
    group_sizes = aggregate_by(non_root_nodes, ["root"], group_size="count(*) + 1")
    members = union_all(
        [
            lookup(non_root_nodes, group_sizes, "root"),
            group_sizes.selectExpr("*", "root AS node"),
        ]
    )
    return lookup(
        customers, members.withColumnRenamed("node", "customer_id"), "customer_id"
    ).selectExpr(
        "customer_id",
        "coalesce(root, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
