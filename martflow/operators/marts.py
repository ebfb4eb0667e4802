"""The four marts. Rows are not filtered or deduplicated; null keys are grouped but never joined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.money import coalesce_zero, sum_of_cents, to_cents
from martflow.operators.joins import join_totals

# Payment methods that are pivoted into columns in the order mart.
PAYMENT_METHODS = ("bank_transfer", "credit_card", "coupon", "gift_card")
METHOD_AMOUNTS = tuple(f"{method}_amount" for method in PAYMENT_METHODS)


def payments_by_method(
    payments: DataFrame, methods: Sequence[str] = PAYMENT_METHODS
) -> DataFrame:
    """Sum payments per order, both for each listed method and across all methods."""
    exprs = {
        f"{method}_amount": f"IF(payment_method = '{method}', cents, 0)"
        for method in methods
    }
    sums = [
        sum_of_cents(expr).alias(name)
        for name, expr in {**exprs, "amount": "cents"}.items()
    ]
    return (
        payments.withColumn("cents", to_cents("amount")).groupBy("order_id").agg(*sums)
    )


def join_order_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Join ``totals`` to orders; unpaid orders get amount 0 and null breakdown columns."""
    breakdown_cols = [
        name for name in totals.columns if name not in ("order_id", "amount")
    ]
    return join_totals(orders, totals, "order_id").select(
        *orders.columns, coalesce_zero("amount").alias("amount"), *breakdown_cols
    )


def orders_mart(
    orders: DataFrame, payments: DataFrame, methods: Sequence[str] = PAYMENT_METHODS
) -> DataFrame:
    """Enrich staged orders with the total paid and the amount per payment method."""
    return join_order_totals(orders, payments_by_method(payments, methods))


def customer_order_stats(orders: DataFrame) -> DataFrame:
    """Compute each customer's first and latest order dates, order count and lifetime value."""
    return orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
        F.count("order_id").alias("number_of_orders"),
        F.sum("amount").alias("lifetime_value"),
    )


def customers_mart(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Enrich staged customers with order statistics; count and value are 0 without orders."""
    return join_totals(
        customers, customer_order_stats(orders), "customer_id"
    ).withColumns(
        {name: coalesce_zero(name) for name in ("number_of_orders", "lifetime_value")}
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Compute order count, distinct customers, revenue and average order value per order date."""
    return _aggregate_order_metrics(orders, "order_date", "gross_revenue")


def order_status_summary(orders: DataFrame) -> DataFrame:
    """Compute order count, distinct customers, total amount and average order value per status."""
    return _aggregate_order_metrics(orders, "status", "total_amount")


def _aggregate_order_metrics(
    orders: DataFrame, group_col: str, total_col: str
) -> DataFrame:
    # A decimal average is limited to six decimal places, so divide the exact sum as a double.
    return orders.groupBy(group_col).agg(
        F.count("order_id").alias("orders_count"),
        F.count_distinct("customer_id").alias("customers_count"),
        F.sum("amount").alias(total_col),
        (F.sum("amount").cast("double") / F.count("*")).alias("avg_order_value"),
    )
