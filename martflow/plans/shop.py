"""Jobs that build the shop models, individually or together, and run data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow import project
from martflow.functions.money import cast_decimals_to_double
from martflow.operators import checks, marts
from martflow.sources.tables import Sources
from martflow.sources.warehouse import Warehouse


def compute_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Compute a model from the raw tables, or read a source, without storing or publishing it."""
    if name not in project.MODELS:
        return Sources(spark, data_dir).read(name)
    model = project.MODELS[name]
    return model.transform(
        *(compute_model(spark, data_dir, parent) for parent in model.reads)
    )


def paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders mart without materializing it, so that Spark can prune unused columns."""
    return compute_model(spark, data_dir, "orders")


def _create_build(
    spark: SparkSession, data_dir: str, target: str | None
) -> project.Build:
    return project.Build(Sources(spark, data_dir).read, Warehouse(spark, target))


def build_model(
    spark: SparkSession, data_dir: str, name: str, target: str | None = None
) -> DataFrame:
    """Build a model and its dependencies: marts as tables under ``target``, the rest as views."""
    return cast_decimals_to_double(_create_build(spark, data_dir, target).model(name))


def _build_mart_with_view(
    spark: SparkSession, data_dir: str, name: str, target: str | None
) -> DataFrame:
    build = _create_build(spark, data_dir, target)
    build.model(f"public_{name}")
    return cast_decimals_to_double(build.model(name))


def source_scan(
    spark: SparkSession, data_dir: str, name: str = "raw_payments"
) -> DataFrame:
    """Read a source by its logical name, using its declared schema."""
    return Sources(spark, data_dir).read(name)


def materialize_view(
    spark: SparkSession, data_dir: str, name: str = "daily_revenue"
) -> DataFrame:
    """Publish any model, even a mart, as a view over the raw tables to preview before a build."""
    return cast_decimals_to_double(
        project.publish_view(compute_model(spark, data_dir, name), name)
    )


def materialize_table(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    name: str = "stg_payments",
) -> DataFrame:
    """Snapshot a model as a table, even if it is normally materialized as a view."""
    table = Warehouse(spark, target).table(name)
    return cast_decimals_to_double(table.replace(compute_model(spark, data_dir, name)))


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw customers as a staging view with standardized column names."""
    return build_model(spark, data_dir, "stg_customers")


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw orders as a staging view with standardized column names."""
    return build_model(spark, data_dir, "stg_orders")


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw payments as a staging view, converting cents to currency units."""
    return build_model(spark, data_dir, "stg_payments")


def orders_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Materialize the orders mart with each order's total paid and amounts per payment method."""
    return build_model(spark, data_dir, "orders", target)


def customers_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Materialize customer order dates, counts and lifetime value, and publish the public view."""
    return _build_mart_with_view(spark, data_dir, "customers", target)


def daily_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Materialize daily order counts, customer counts and revenue, and publish the public view."""
    return _build_mart_with_view(spark, data_dir, "daily_revenue", target)


def order_status_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Materialize order and customer counts and amounts by status, and publish the public view."""
    return _build_mart_with_view(spark, data_dir, "order_status_summary", target)


def public_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish orders and their payment totals for other projects, as a view of the orders mart."""
    return build_model(spark, data_dir, "public_orders", target)


def public_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the customers mart for other projects and return the public view."""
    return build_model(spark, data_dir, "public_customers", target)


def public_daily_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the daily revenue mart for other projects and return the public view."""
    return build_model(spark, data_dir, "public_daily_revenue", target)


def public_order_status_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the order status mart for other projects and return the public view."""
    return build_model(spark, data_dir, "public_order_status_summary", target)


def public_customer_tiers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each customer's tier as a view of the customers mart."""
    return build_model(spark, data_dir, "public_customer_tiers", target)


def public_customer_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish customer counts and averages per tier as a view of the customer tiers."""
    return build_model(spark, data_dir, "public_customer_rollup", target)


def payments_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments by order id and method, including payments with no matching order."""
    return cast_decimals_to_double(
        marts.payments_by_method(compute_model(spark, data_dir, "stg_payments"))
    )


def customer_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by customer id, including ids missing from the customers table."""
    return cast_decimals_to_double(
        marts.customer_order_stats(paid_orders(spark, data_dir))
    )


def shop_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build all thirteen models and return a summary of each published model."""
    return project.summarize(_create_build(spark, data_dir, target).all_models())


def check_suite(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the models and return the result of every declared data quality check."""
    return checks.run_check_suite(
        _create_build(spark, data_dir, target).all_models(), project.CHECKS
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the staging models."""
    return _find_staging_violations(spark, data_dir, checks.UNIQUE)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staging rows where a required key is null, so that they can be fixed."""
    return cast_decimals_to_double(
        _find_staging_violations(spark, data_dir, checks.NOT_NULL)
    )


def _find_staging_violations(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    staging_names = [
        model.name
        for model in project.MODELS.values()
        if model.layer == project.STAGING
    ]
    models = {name: compute_model(spark, data_dir, name) for name in staging_names}
    staging_checks = [
        check
        for check in project.CHECKS
        if check.model in models and check.kind == kind
    ]
    return checks.find_violations(models, staging_checks)


JOBS = (
    source_scan,
    materialize_view,
    materialize_table,
    stg_customers,
    stg_orders,
    stg_payments,
    orders_mart,
    customers_mart,
    daily_revenue,
    order_status_summary,
    public_orders,
    public_customers,
    public_daily_revenue,
    public_order_status_summary,
    public_customer_tiers,
    public_customer_rollup,
    payments_by_method,
    customer_order_stats,
    shop_build,
    check_suite,
    check_unique,
    check_not_null,
)
