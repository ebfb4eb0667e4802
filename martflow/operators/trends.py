"""Time series on the order mart: tier history, cohort retention, rolling metrics and payment mix.

Orders are pre-aggregated to one row per customer and day or month. This bounds each customer's
rows in later windows and joins by the number of periods, even for a skewed key such as a guest
account that holds most of the orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.money import coalesce_zero, total
from martflow.operators.marts import METHOD_AMOUNTS
from martflow.operators.public import customer_tier


def _aggregate_customer_spend(
    customers: DataFrame, orders: DataFrame, period: Column
) -> DataFrame:
    """Sum spend per customer and period, excluding unknown customers and null order dates."""
    return (
        orders.filter("order_date IS NOT NULL")
        .groupBy("customer_id", period.alias("period"))
        .agg(F.sum("amount").alias("amount"))
        .join(customers.select("customer_id").distinct(), "customer_id")
    )


def tier_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer tiers; ``valid_to`` is null for the current tier."""
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    return (
        _aggregate_customer_spend(customers, orders, F.col("order_date"))
        .withColumn("opening_value", F.sum("amount").over(customer_window))
        .withColumn("customer_tier", customer_tier("opening_value"))
        .withColumn("previous_tier", F.lag("customer_tier").over(customer_window))
        .filter("customer_tier IS DISTINCT FROM previous_tier")
        .select(
            "customer_id",
            F.col("period").alias("valid_from"),
            F.lead("period").over(customer_window).alias("valid_to"),
            "customer_tier",
            "opening_value",
        )
    )


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by first-order month and month offset."""
    monthly_spend = _aggregate_customer_spend(
        customers, orders, F.trunc("order_date", "month")
    ).withColumn(
        "cohort_month", F.min("period").over(Window.partitionBy("customer_id"))
    )
    cohort_metrics = monthly_spend.groupBy(
        "cohort_month",
        F.expr("int(months_between(period, cohort_month)) AS month_offset"),
    ).agg(F.count("*").alias("active_customers"), F.sum("amount").alias("revenue"))
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_metrics.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "revenue",
    )


def rolling_revenue(
    orders: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute daily rolling revenue and exact distinct customers over the full order date range.

    A customer is counted once per window, on their latest order date in it. An order date stays
    the latest until the customer's next one, so it is enough to count order dates by that gap.
    Only these aggregates, a few per day, are exploded over the following days, not the orders.
    """
    max_window = max(window_days)
    next_date = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    totals_by_gap = (
        orders.filter("order_date IS NOT NULL")
        .groupBy("customer_id", "order_date")
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "gap", F.least(F.datediff(next_date, "order_date"), F.lit(max_window))
        )
        .groupBy("order_date", "gap")
        .agg(F.sum("amount").alias("amount"), F.count("customer_id").alias("buyers"))
    )
    metric_exprs = {
        "gross_revenue": "IF(age = 0, amount, 0)",
        **{f"revenue_{days}d": f"IF(age < {days}, amount, 0)" for days in window_days},
        **{
            f"customers_{days}d": f"IF(age < least(gap, {days}), buyers, 0)"
            for days in window_days
        },
    }
    rolling_metrics = (
        totals_by_gap.selectExpr("*", f"explode(sequence(0, {max_window - 1})) AS age")
        .groupBy(F.expr("date_add(order_date, age) AS order_date"))
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in metric_exprs.items()))
    )
    date_spine = orders.selectExpr(
        "explode(sequence(min(order_date), max(order_date))) order_date"
    )
    return date_spine.join(rolling_metrics, "order_date", "left").withColumns(
        {name: coalesce_zero(name) for name in metric_exprs}
    )


def payment_method_mix(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly revenue by tier and payment method, with the remainder in ``other_amount``.

    Lifetime value is summed from each customer's monthly totals, so orders are scanned only once.
    """
    sums = [total(name).alias(name) for name in ("amount", *METHOD_AMOUNTS)]
    known_customers = (
        customers.select("customer_id").distinct().withColumn("known", F.lit(True))
    )
    tier = F.when(F.col("known"), customer_tier("lifetime_value")).otherwise("unknown")
    return (
        orders.groupBy(
            "customer_id", F.trunc("order_date", "month").alias("order_month")
        )
        .agg(F.count("*").alias("order_rows"), *sums)
        .withColumn(
            "lifetime_value", F.sum("amount").over(Window.partitionBy("customer_id"))
        )
        .join(known_customers, "customer_id", "left")
        .groupBy("order_month", tier.alias("customer_tier"))
        .agg(F.sum("order_rows").alias("order_rows"), *sums)
        .withColumn("other_amount", F.expr(" - ".join(("amount", *METHOD_AMOUNTS))))
    )
