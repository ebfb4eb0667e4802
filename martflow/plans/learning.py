"""Machine learning jobs for customer segmentation, return prediction and forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martflow.functions.money import cast_decimals_to_double
from martflow.operators import learning
from martflow.plans.shop import paid_orders

# Training cutoffs: each model trains only on data from before its cutoff date.
RETURNS_CUTOFF = date(2025, 7, 1)
VALUE_CUTOFF = date(2025, 10, 1)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five recency/frequency/monetary segments instead of fixed tiers."""
    return cast_decimals_to_double(
        learning.segment_customers(paid_orders(spark, data_dir))
    )


def order_return_model(
    spark: SparkSession, data_dir: str, cutoff: date = RETURNS_CUTOFF
) -> DataFrame:
    """Score return probability for orders from ``cutoff`` on, as returns still count as revenue."""
    return learning.return_probabilities(paid_orders(spark, data_dir), cutoff)


def customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = VALUE_CUTOFF
) -> DataFrame:
    """Predict each existing customer's increase in lifetime value over the next quarter."""
    return cast_decimals_to_double(
        learning.forecast_customer_value(paid_orders(spark, data_dir), cutoff)
    )


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the revenue forecast on the last four weeks, returning predictions and actuals."""
    return learning.forecast_daily_revenue(paid_orders(spark, data_dir))


JOBS = (
    customer_segments,
    order_return_model,
    customer_value_forecast,
    daily_revenue_forecast,
)
