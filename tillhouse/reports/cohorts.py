"""Customer retention analysis by monthly acquisition cohort."""

from pyspark.sql import DataFrame

from tillhouse.operators.frames import derive_columns, aggregate_by
from tillhouse.operators.joins import lookup
from tillhouse.reports.terms import NET_OR_ZERO
from tillhouse.silver.view import Silver
from tillhouse.sources.scratch import materialize


def cohort_retention(silver: Silver) -> DataFrame:
    """Return monthly active customers and net sales for each cohort.

    A known customer's cohort is the month of their first dated order line. Each cohort is reported
    from that month through the last month with any activity, including months without sales.
    """
    dated_lines = silver.lines().filter("order_date_only IS NOT NULL")
    monthly_sales = aggregate_by(
        dated_lines,
        ["customer_id", "trunc(order_date_only, 'month') AS month"],
        net=NET_OR_ZERO,
    )
    matched_sales = monthly_sales.join(
        silver.clean("customers"), "customer_id", "left_semi"
    )
    cohort_sales = derive_columns(
        matched_sales, cohort_month="min(month) OVER (PARTITION BY customer_id)"
    )
    group_keys = ["cohort_month", "month"]
    cohort_totals = materialize(
        aggregate_by(cohort_sales, group_keys, active="count(*)", net="sum(net)")
    )

    month_spine = (
        cohort_totals.filter("month = cohort_month")
        .withColumn("last_month", cohort_totals.selectExpr("max(month)").scalar())
        .selectExpr(
            "cohort_month",
            "active AS cohort_customers",
            "posexplode(sequence(month, last_month, INTERVAL 1 MONTH)) AS (months_since, month)",
        )
    )
    running_total_sql = (
        "sum(net) OVER (PARTITION BY cohort_month ORDER BY months_since)"
    )
    return lookup(month_spine, cohort_totals, group_keys).selectExpr(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "coalesce(active, 0) AS active_customers",
        "coalesce(active, 0) / cohort_customers AS retention_rate",
        "CAST(coalesce(net, 0) AS DECIMAL(28, 2)) AS net_sales",
        f"CAST({running_total_sql} AS DECIMAL(28, 2)) AS cumulative_net_sales",
    )
