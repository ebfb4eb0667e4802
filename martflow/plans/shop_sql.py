"""DuckDB SQL for the shop models and checks. Amounts are summed in cents before conversion."""

from __future__ import annotations

_METHODS = ("bank_transfer", "credit_card", "coupon", "gift_card")

# A method's total is null only if all of the order's payments use it and have null amounts.
_METHOD_CENTS = ", ".join(
    f"""coalesce(sum(amount) FILTER (paymentmethod = '{method}'),
                 max(0) FILTER (paymentmethod IS DISTINCT FROM '{method}')) AS {method}"""
    for method in _METHODS
)
METHOD_AMOUNTS = ", ".join(f"{method} / 100 AS {method}_amount" for method in _METHODS)

# Shared CTEs: payment totals per order id, orders and customers.
SHOP_CTES = f"""
paid AS (SELECT orderid, {_METHOD_CENTS}, sum(amount) AS cents FROM raw_payments GROUP BY orderid),
sale AS (
    SELECT o.*, coalesce(cents, 0) AS cents, {", ".join(_METHODS)}
    FROM raw_orders o LEFT JOIN paid ON orderid = o.id),
buyer AS (
    SELECT user_id, min(order_date) AS first_order_date, max(order_date) AS most_recent_order_date,
           count(id) AS number_of_orders, sum(cents) AS cents
    FROM sale GROUP BY user_id),
account AS (
    SELECT c.id AS customer_id, first_name, last_name, first_order_date, most_recent_order_date,
           coalesce(number_of_orders, 0) AS number_of_orders, coalesce(cents, 0) AS cents
    FROM raw_customers c LEFT JOIN buyer ON user_id = c.id)"""


def tier_sql(cents: str) -> str:
    """Return a SQL expression that maps an amount in cents to a customer tier."""
    return f"['new', 'regular', 'vip'][1 + ({cents} >= 4000)::INT + ({cents} >= 10000)::INT]"


def _order_metrics_sql(group_key: str, total_alias: str) -> str:
    return f"""WITH {SHOP_CTES}
SELECT {group_key}, count(id) AS orders_count, count(DISTINCT user_id) AS customers_count,
       sum(cents) / 100 AS {total_alias}, sum(cents) / 100 / count(*) AS avg_order_value
FROM sale GROUP BY {group_key}"""


RAW_PAYMENTS = "FROM raw_payments"

STG_CUSTOMERS = "FROM raw_customers AS staged(customer_id)"

STG_ORDERS = "FROM raw_orders AS staged(order_id, customer_id)"

STG_PAYMENTS = """SELECT payment_id, order_id, payment_method, amount / 100 AS amount
FROM raw_payments AS staged(payment_id, order_id, payment_method)"""

PAYMENTS_BY_METHOD = f"""WITH {SHOP_CTES}
SELECT orderid AS order_id, {METHOD_AMOUNTS}, cents / 100 AS amount FROM paid"""

ORDERS_MART = f"""WITH {SHOP_CTES}
SELECT order_id, customer_id, order_date, status, cents / 100 AS amount, {METHOD_AMOUNTS}
FROM sale AS mart(order_id, customer_id)"""

PUBLIC_ORDERS = (
    f"SELECT order_id, customer_id, order_date, status, amount FROM ({ORDERS_MART})"
)

CUSTOMER_ORDER_STATS = f"""WITH {SHOP_CTES}
SELECT * EXCLUDE (cents), cents / 100 AS lifetime_value FROM buyer AS stats(customer_id)"""

CUSTOMERS_MART = f"""WITH {SHOP_CTES}
SELECT * EXCLUDE (cents), cents / 100 AS lifetime_value FROM account"""

DAILY_REVENUE = _order_metrics_sql("order_date", "gross_revenue")

ORDER_STATUS_SUMMARY = _order_metrics_sql("status", "total_amount")

CUSTOMER_TIERS = f"""WITH {SHOP_CTES}
SELECT customer_id, {tier_sql("cents")} AS customer_tier, cents / 100 AS lifetime_value,
       number_of_orders
FROM account"""

CUSTOMER_ROLLUP = f"""WITH {SHOP_CTES}
SELECT {tier_sql("cents")} AS customer_tier, count(*) AS customer_count,
       sum(cents) / 100 / count(*) AS avg_lifetime_value,
       sum(number_of_orders) / count(*) AS avg_orders_per_customer, 1 AS temp
FROM account GROUP BY customer_tier"""

# Model name -> (query, layer, column count, amount column, primary key, foreign key).
_MODELS = {
    "stg_customers": (STG_CUSTOMERS, "staging", 3, None, "customer_id", None),
    "stg_orders": (STG_ORDERS, "staging", 4, None, "order_id", "customer_id"),
    "stg_payments": (STG_PAYMENTS, "staging", 4, "amount", "payment_id", "order_id"),
    "orders": (ORDERS_MART, "marts", 9, "amount", "order_id", "customer_id"),
    "customers": (CUSTOMERS_MART, "marts", 7, "lifetime_value", "customer_id", None),
    "daily_revenue": (DAILY_REVENUE, "marts", 5, "gross_revenue", "order_date", None),
    "order_status_summary": (
        ORDER_STATUS_SUMMARY,
        "marts",
        5,
        "total_amount",
        "status",
        None,
    ),
    "public_orders": (PUBLIC_ORDERS, "public", 5, "amount", "order_id", None),
    "public_customers": (
        CUSTOMERS_MART,
        "public",
        7,
        "lifetime_value",
        "customer_id",
        None,
    ),
    "public_daily_revenue": (
        DAILY_REVENUE,
        "public",
        5,
        "gross_revenue",
        "order_date",
        None,
    ),
    "public_order_status_summary": (
        ORDER_STATUS_SUMMARY,
        "public",
        5,
        "total_amount",
        "status",
        None,
    ),
    "public_customer_tiers": (
        CUSTOMER_TIERS,
        "public",
        4,
        "lifetime_value",
        None,
        None,
    ),
    "public_customer_rollup": (CUSTOMER_ROLLUP, "public", 5, None, None, None),
}

BUILD_SUMMARY = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS model, '{layer}' AS layer,
       if('{layer}' = 'marts', 'table', 'view') AS materialized, count(*) AS row_count,
       {column_count} AS column_count, sum({amount_col or "NULL"}::DECIMAL(38, 2))::DOUBLE AS money_total
FROM ({query})"""
    for name, (query, layer, column_count, amount_col, _, _) in _MODELS.items()
)


def _check_result_sql(model: str, column: str, kind: str) -> str:
    violation_clauses = {
        "not_null": f"WHERE {column} IS NULL",
        "unique": f"GROUP BY {column} HAVING count({column}) > 1",
    }
    return f"""SELECT '{model}' AS model, '{column}' AS column_name, '{kind}' AS check_name,
       count(*) AS failures, count(*) = 0 AS passed
FROM (SELECT 1 FROM ({_MODELS[model][0]}) {violation_clauses[kind]})"""


CHECK_RESULTS = "\nUNION ALL\n".join(
    _check_result_sql(model, column, kind)
    for model, (*_, primary_key, foreign_key) in _MODELS.items()
    for column, kind in (
        (primary_key, "unique"),
        (primary_key, "not_null"),
        (foreign_key, "not_null"),
    )
    if column
)

_STAGING_MODELS = {
    name: model for name, model in _MODELS.items() if model[1] == "staging"
}

DUPLICATE_KEYS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS model, '{primary_key}' AS column_name, {primary_key} AS key_value,
       count(*) AS occurrences
FROM ({query}) GROUP BY {primary_key} HAVING count({primary_key}) > 1"""
    for name, (query, *_, primary_key, _) in _STAGING_MODELS.items()
)

NULL_KEY_ROWS = "\nUNION ALL BY NAME\n".join(
    f"SELECT '{name}' AS model, '{key}' AS column_name, * FROM ({query}) WHERE {key} IS NULL"
    for name, (query, _, _, _, *keys) in _STAGING_MODELS.items()
    for key in filter(None, keys)
)
