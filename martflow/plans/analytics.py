"""Read-only audit, trend and estimation jobs over the shop's raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.money import cast_decimals_to_double
from martflow.operators import audits, estimates, staging, trends
from martflow.operators.joins import union_all
from martflow.plans.shop import paid_orders
from martflow.sources.schemas import RAW_TABLES
from martflow.sources.tables import Sources

# Foreign keys that are skewed by catch-all orders and accounts.
_SKEWED_COLUMNS = (("raw_payments", "orderid"), ("raw_orders", "user_id"))


def _read_stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_customers(Sources(spark, data_dir).read("raw_customers"))


def _read_stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_orders(Sources(spark, data_dir).read("raw_orders"))


def _read_stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_payments(
        Sources(spark, data_dir).read("raw_payments"), "status", "created"
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payment, order revenue and lifetime value totals, itemizing the differences."""
    return audits.reconcile(
        _read_stg_customers(spark, data_dir),
        _read_stg_orders(spark, data_dir),
        _read_stg_payments(spark, data_dir),
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned order and customer foreign keys and the amounts they exclude from the marts."""
    orphan_payments = audits.find_orphans(
        _read_stg_payments(spark, data_dir),
        _read_stg_orders(spark, data_dir),
        "order_id",
        "payment_to_order",
    )
    orphan_orders = audits.find_orphans(
        paid_orders(spark, data_dir),
        _read_stg_customers(spark, data_dir),
        "customer_id",
        "order_to_customer",
    )
    return cast_decimals_to_double(orphan_payments.unionByName(orphan_orders))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and value range of every raw table column."""
    sources = Sources(spark, data_dir)
    return union_all(
        audits.profile_columns(sources.read(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in RAW_TABLES
    )


def daily_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily revenue by payment lag to show how much a rebuild restates it."""
    return cast_decimals_to_double(
        audits.split_revenue_by_lag(
            _read_stg_orders(spark, data_dir), _read_stg_payments(spark, data_dir)
        )
    )


def tier_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how lifetime values and tiers would change if only successful payments were staged."""
    staged = (
        _read_stg_customers(spark, data_dir),
        _read_stg_orders(spark, data_dir),
        _read_stg_payments(spark, data_dir),
    )
    return cast_decimals_to_double(
        audits.preview_tier_changes(*staged, keep="status = 'success'")
    )


def customer_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct when each customer entered and left each tier."""
    history = trends.tier_history(
        _read_stg_customers(spark, data_dir), paid_orders(spark, data_dir)
    )
    return cast_decimals_to_double(history)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-order month."""
    cohorts = trends.cohort_retention(
        _read_stg_customers(spark, data_dir), paid_orders(spark, data_dir)
    )
    return cast_decimals_to_double(cohorts)


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day and 28-day revenue and distinct buyers for each calendar day."""
    return cast_decimals_to_double(trends.rolling_revenue(paid_orders(spark, data_dir)))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break monthly revenue down by customer tier and payment method."""
    mix = trends.payment_method_mix(
        _read_stg_customers(spark, data_dir), paid_orders(spark, data_dir)
    )
    return cast_decimals_to_double(mix)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct buyers per day, per month and overall."""
    return estimates.estimate_distinct_buyers(_read_stg_orders(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly median and tail quantiles of order value, which are robust to outliers."""
    return estimates.estimate_order_value_quantiles(paid_orders(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot keys: orders and accounts with a disproportionate share of payments or orders."""
    sources = Sources(spark, data_dir)
    return union_all(
        estimates.find_frequent_values(sources.read(table), column).select(
            F.lit(f"{table}.{column}").alias("source_column"), "*"
        )
        for table, column in _SKEWED_COLUMNS
    )


JOBS = (
    revenue_reconciliation,
    orphan_keys,
    source_profile,
    daily_revenue_restatement,
    tier_change_preview,
    customer_tier_history,
    cohort_retention,
    rolling_revenue,
    payment_method_mix,
    approx_distinct_customers,
    approx_order_value_quantiles,
    approx_hot_keys,
)
