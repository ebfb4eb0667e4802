"""Staging models that standardize the raw tables' column names without filtering any rows.

Select lists are SQL strings so that DataFrames and catalog views can share one definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from martflow.functions.money import from_cents_sql

CUSTOMER_COLUMNS = ("id AS customer_id", "first_name", "last_name")
ORDER_COLUMNS = ("id AS order_id", "user_id AS customer_id", "order_date", "status")
PAYMENT_COLUMNS = (
    "id AS payment_id",
    "orderid AS order_id",
    "paymentmethod AS payment_method",
    f"{from_cents_sql('amount')} AS amount",
)


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Stage customers, keyed by ``customer_id``."""
    return raw_customers.selectExpr(*CUSTOMER_COLUMNS)


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Stage orders, keyed by ``order_id`` with ``customer_id`` as a foreign key."""
    return raw_orders.selectExpr(*ORDER_COLUMNS)


def stg_payments(raw_payments: DataFrame, *also: str) -> DataFrame:
    """Stage payments of any status in currency units, passing through the ``also`` raw columns."""
    return raw_payments.selectExpr(*PAYMENT_COLUMNS, *also)
