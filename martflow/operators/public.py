"""Public models with stable schemas that downstream projects can depend on.

Select lists are SQL strings so that DataFrames and catalog views can share one definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimum lifetime value, in currency units, for the vip and regular tiers.
VIP_THRESHOLD = 100
REGULAR_THRESHOLD = 40


def _tier_sql(value_col: str, vip: float, regular: float) -> str:
    return f"IF({value_col} >= {vip}BD, 'vip', IF({value_col} >= {regular}BD, 'regular', 'new'))"


def customer_tier(
    value_col: str, vip: float = VIP_THRESHOLD, regular: float = REGULAR_THRESHOLD
) -> Column:
    """Return the tier for the decimal column ``value_col``, with comparisons exact to the cent."""
    return F.expr(_tier_sql(value_col, vip, regular))


def tier_columns(
    vip: float = VIP_THRESHOLD, regular: float = REGULAR_THRESHOLD
) -> tuple[str, ...]:
    """Return the select list of the customer tiers model for the given thresholds."""
    tier_expr = f"{_tier_sql('lifetime_value', vip, regular)} AS customer_tier"
    return ("customer_id", tier_expr, "lifetime_value", "number_of_orders")


ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "status", "amount")
CUSTOMER_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "first_order_date",
    "most_recent_order_date",
    "number_of_orders",
    "lifetime_value",
)
DAILY_COLUMNS = (
    "order_date",
    "orders_count",
    "customers_count",
    "gross_revenue",
    "avg_order_value",
)
STATUS_COLUMNS = (
    "status",
    "orders_count",
    "customers_count",
    "total_amount",
    "avg_order_value",
)
ROLLUP_COLUMNS = (
    "customer_tier",
    "count(*) AS customer_count",
    "CAST(sum(lifetime_value) AS DOUBLE) / nullif(count(lifetime_value), 0) AS avg_lifetime_value",
    "avg(number_of_orders) AS avg_orders_per_customer",
    "1 AS temp",
)


def public_orders(orders: DataFrame) -> DataFrame:
    """Select the public columns of the order mart, which exclude the per-method amounts."""
    return orders.select(*ORDER_COLUMNS)


def public_customers(customers: DataFrame) -> DataFrame:
    """Select the public columns of the customer mart."""
    return customers.select(*CUSTOMER_COLUMNS)


def public_daily_revenue(daily_revenue: DataFrame) -> DataFrame:
    """Select the public columns of the daily revenue mart."""
    return daily_revenue.select(*DAILY_COLUMNS)


def public_order_status_summary(summary: DataFrame) -> DataFrame:
    """Select the public columns of the order status mart."""
    return summary.select(*STATUS_COLUMNS)


def public_customer_tiers(
    customers: DataFrame, vip: float = VIP_THRESHOLD, regular: float = REGULAR_THRESHOLD
) -> DataFrame:
    """Classify each customer as vip, regular or new by lifetime value."""
    return customers.selectExpr(*tier_columns(vip, regular))


def public_customer_rollup(tiers: DataFrame) -> DataFrame:
    """Compute customer count, mean lifetime value and mean order count per tier; no total row."""
    group_col, *agg_exprs = ROLLUP_COLUMNS
    return tiers.groupBy(group_col).agg(*map(F.expr, agg_exprs))
