"""Revenue reconciliation between the raw tables and the marts, and source data profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.money import coalesce_zero, total
from martflow.operators import marts
from martflow.operators.joins import join_totals, union_all
from martflow.operators.public import customer_tier
from martflow.session import materialize_to_parquet

# Buckets for the number of days between an order and its payment.
_LAG_BANDS = {
    "same_day": "lag <= 0",
    "within_week": "lag BETWEEN 1 AND 7",
    "within_month": "lag BETWEEN 8 AND 30",
    "later": "lag > 30",
    "undated": "lag IS NULL",
}


def _totals_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count("*").alias("row_count"), total("amount").alias("amount")
    )


def _join_parent_counts(totals: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Join the child ``totals`` to the number of parent rows for each key."""
    parent_counts = parents.groupBy(key).agg(F.count("*").alias("holders"))
    return (
        totals.join(parent_counts, key, "full")
        .withColumns(
            {name: coalesce_zero(name) for name in ("row_count", "amount", "holders")}
        )
        .withColumn("extra", F.expr(f"IF({key} IS NULL, 0, greatest(holders - 1, 0))"))
    )


def _unpivot_report_lines(join_stats: DataFrame, **lines: tuple[str, str]) -> DataFrame:
    stack_args = ", ".join(
        f"'{line}', coalesce(sum({count_sql}), 0), double(coalesce(sum({amount_sql}), 0))"
        for line, (count_sql, amount_sql) in lines.items()
    )
    return join_stats.selectExpr(
        f"stack({len(lines)}, {stack_args}) AS (line, row_count, amount)"
    )


def reconcile(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build a seven-line reconciliation of total payments to the order and customer marts.

    Each of the two joins drops orphaned amounts and multiplies amounts with duplicate parents.
    ``orders`` are staged orders. Both sides of each join are pre-aggregated, and payments are
    read once.
    """
    payment_totals = materialize_to_parquet(_totals_by(payments, "order_id"))
    orders_with_totals = marts.join_order_totals(
        orders, payment_totals.drop("row_count")
    )
    orphan_exprs = ("IF(holders = 0, row_count, 0)", "IF(holders = 0, amount, 0)")
    fan_out_exprs = ("extra", "extra * amount")
    output_exprs = ("holders", "holders * amount")
    order_report = _unpivot_report_lines(
        _join_parent_counts(payment_totals, orders, "order_id"),
        payments=("row_count", "amount"),
        payments_without_order=orphan_exprs,
        repeated_orders=fan_out_exprs,
        orders=output_exprs,
    )
    customer_report = _unpivot_report_lines(
        _join_parent_counts(
            _totals_by(orders_with_totals, "customer_id"), customers, "customer_id"
        ),
        orders_without_customer=orphan_exprs,
        repeated_customers=fan_out_exprs,
        customers=output_exprs,
    )
    return order_report.unionByName(customer_report)


def find_orphans(
    children: DataFrame, parents: DataFrame, key: str, relation: str
) -> DataFrame:
    """Return the row count and amount for each ``key`` value with no parent, including null."""
    return (
        _totals_by(children, key)
        .join(parents.select(key).distinct(), key, "left_anti")
        .select(F.lit(relation).alias("relation"), "*")
        .withColumnRenamed(key, "missing_key")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column's type, row count, null count, exact distinct count and range.

    Each column is scanned separately and first aggregated to its distinct values.
    """
    return union_all(
        df.groupBy(F.col(name).alias("value"))
        .count()
        .selectExpr(
            f"'{name}' AS column_name",
            f"'{dtype}' AS data_type",
            "coalesce(sum(count), 0) AS row_count",
            "coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS null_count",
            "count(value) AS distinct_count",
            "string(min(value)) AS min_value",
            "string(max(value)) AS max_value",
        )
        for name, dtype in df.dtypes
    )


def split_revenue_by_lag(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Split daily revenue by the lag between order date and payment date.

    ``payments`` are staged payments with their ``created`` date. Both sides are aggregated to one
    row per order id and day before the join, so the number of dates limits a hot key's fan-out.
    """
    order_days = (
        orders.filter("order_date IS NOT NULL")
        .groupBy("order_id", "order_date")
        .count()
    )
    daily_payments = payments.groupBy("order_id", "created").agg(
        F.sum("amount").alias("amount")
    )
    joined = order_days.join(daily_payments, "order_id", "left").selectExpr(
        "order_id",
        "order_date",
        "datediff(created, order_date) AS lag",
        "amount * count AS value",
    )
    return joined.groupBy("order_date").agg(
        *(
            total(F.expr(f"IF({cond}, value, NULL)")).alias(band)
            for band, cond in _LAG_BANDS.items()
        ),
        total("value").alias("gross_revenue"),
        F.expr("count(DISTINCT IF(lag > 0, order_id, NULL)) AS restated_orders"),
    )


def preview_tier_changes(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, keep: str
) -> DataFrame:
    """Summarize how customer tiers would change if only payments matching ``keep`` counted.

    Current and proposed amounts are aggregated together, so the staged tables are joined only once.
    """
    value_cols = ("current_value", "proposed_value")
    per_order = payments.groupBy("order_id").agg(
        F.expr("sum(amount) AS current_value"),
        F.expr(f"sum(amount) FILTER (WHERE {keep}) AS proposed_value"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    per_customer = (
        join_totals(orders, per_order, "order_id")
        .groupBy("customer_id")
        .agg(*sum_exprs)
    )
    return (
        join_totals(customers, per_customer, "customer_id")
        .withColumns({name: coalesce_zero(name) for name in value_cols})
        .groupBy(
            customer_tier("current_value").alias("current_tier"),
            customer_tier("proposed_value").alias("proposed_tier"),
        )
        .agg(
            F.expr("count(*) AS customer_count"),
            F.expr("count_if(current_value != proposed_value) AS changed_customers"),
            *sum_exprs,
        )
    )
