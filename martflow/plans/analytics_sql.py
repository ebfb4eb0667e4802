"""DuckDB reference queries for the audit and trend jobs, written for clarity rather than scale."""

from __future__ import annotations

from martflow.plans.shop_sql import SHOP_CTES, tier_sql
from martflow.sources.schemas import RAW_TABLES

_UNMATCHED_CTES = """
lost_payment AS (FROM raw_payments p ANTI JOIN raw_orders o ON p.orderid = o.id),
lost_order AS (FROM sale s ANTI JOIN raw_customers c ON s.user_id = c.id)"""

_KNOWN_SALES_CTE = """
known_sale AS (
    FROM sale WHERE order_date IS NOT NULL AND user_id IN (SELECT id FROM raw_customers))"""

_RECONCILIATION_QUERIES = {
    "payments": "SELECT amount AS cents FROM raw_payments",
    "payments_without_order": "SELECT amount AS cents FROM lost_payment",
    "repeated_orders": (
        "FROM sale WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id) > 1"
    ),
    "orders": "FROM sale",
    "orders_without_customer": "FROM lost_order",
    "repeated_customers": (
        "FROM account WHERE customer_id IS NOT NULL "
        "QUALIFY row_number() OVER (PARTITION BY customer_id) > 1"
    ),
    "customers": "FROM account",
}

REVENUE_RECONCILIATION = f"WITH {SHOP_CTES}, {_UNMATCHED_CTES}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{line_item}' AS line, count(*) AS row_count, coalesce(sum(cents), 0) / 100 AS amount
FROM ({query})"""
    for line_item, query in _RECONCILIATION_QUERIES.items()
)

ORPHAN_KEYS = f"""WITH {SHOP_CTES}, {_UNMATCHED_CTES}
SELECT 'payment_to_order' AS relation, orderid AS missing_key, count(*) AS row_count,
       coalesce(sum(amount), 0) / 100 AS amount
FROM lost_payment GROUP BY orderid
UNION ALL
SELECT 'order_to_customer', user_id, count(*), sum(cents) / 100 FROM lost_order GROUP BY user_id"""

SOURCE_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{data_type}' AS data_type,
       count(*) AS row_count, count(*) - count({name}) AS null_count,
       count(DISTINCT {name}) AS distinct_count,
       min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value
FROM {table}"""
    for table, columns in RAW_TABLES.items()
    for name, data_type in columns.items()
)

REVENUE_RESTATEMENT = """WITH pair AS (
    SELECT o.id, order_date, created - order_date AS days, coalesce(amount, 0) AS cents
    FROM raw_orders o LEFT JOIN raw_payments p ON p.orderid = o.id WHERE order_date IS NOT NULL)
SELECT order_date,
       sum(if(days < 1, cents, 0)) / 100 AS same_day,
       sum(if(days > 0 AND days < 8, cents, 0)) / 100 AS within_week,
       sum(if(days > 7 AND days < 31, cents, 0)) / 100 AS within_month,
       sum(if(days > 30, cents, 0)) / 100 AS later,
       sum(if(days IS NULL, cents, 0)) / 100 AS undated,
       sum(cents) / 100 AS gross_revenue,
       count(DISTINCT id) FILTER (days > 0) AS restated_orders
FROM pair GROUP BY order_date"""

TIER_CHANGE_PREVIEW = f"""WITH spent AS (
    SELECT user_id, sum(amount) AS any_status, sum(amount) FILTER (p.status = 'success') AS success
    FROM raw_orders o JOIN raw_payments p ON p.orderid = o.id GROUP BY user_id),
compared AS (
    SELECT coalesce(any_status, 0) AS today, coalesce(success, 0) AS proposed
    FROM raw_customers LEFT JOIN spent ON user_id = id)
SELECT {tier_sql("today")} AS current_tier, {tier_sql("proposed")} AS proposed_tier,
       count(*) AS customer_count, count(*) FILTER (today != proposed) AS changed_customers,
       sum(today) / 100 AS current_value, sum(proposed) / 100 AS proposed_value
FROM compared GROUP BY ALL"""

TIER_HISTORY = f"""WITH {SHOP_CTES}, {_KNOWN_SALES_CTE},
standing AS (
    SELECT DISTINCT user_id, order_date,
           sum(cents) OVER (PARTITION BY user_id ORDER BY order_date) AS so_far
    FROM known_sale),
tiered AS (SELECT *, {tier_sql("so_far")} AS tier FROM standing),
turn AS (
    FROM tiered QUALIFY tier != lag(tier, 1, '') OVER (PARTITION BY user_id ORDER BY order_date))
SELECT user_id AS customer_id, order_date AS valid_from,
       (SELECT min(order_date) FROM turn later
        WHERE later.user_id = turn.user_id AND later.order_date > turn.order_date) AS valid_to,
       tier AS customer_tier, so_far / 100 AS opening_value
FROM turn"""

COHORT_RETENTION = f"""WITH {SHOP_CTES}, {_KNOWN_SALES_CTE},
joined AS (
    SELECT user_id, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM known_sale GROUP BY user_id),
cohort AS (SELECT cohort_month, count(*) AS cohort_size FROM joined GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS month_offset, cohort_size,
       count(DISTINCT user_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(cents) / 100 AS revenue
FROM known_sale JOIN joined USING (user_id) JOIN cohort USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_size"""

ROLLING_REVENUE = f"""WITH {SHOP_CTES},
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS today
    FROM raw_orders)
SELECT today AS order_date,
       sum(if(sale.order_date = today, cents, 0)) / 100 AS gross_revenue,
       sum(if(sale.order_date > today - 7, cents, 0)) / 100 AS revenue_7d,
       coalesce(sum(cents), 0) / 100 AS revenue_28d,
       count(DISTINCT user_id) FILTER (sale.order_date > today - 7) AS customers_7d,
       count(DISTINCT user_id) AS customers_28d
FROM calendar LEFT JOIN sale ON sale.order_date BETWEEN today - 27 AND today
GROUP BY today"""

PAYMENT_METHOD_MIX = f"""WITH {SHOP_CTES},
tiers AS (SELECT DISTINCT customer_id AS user_id, {tier_sql("cents")} AS tier FROM account),
mix AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           coalesce(tier, 'unknown') AS customer_tier, count(*) AS order_rows, sum(cents) AS total,
           coalesce(sum(bank_transfer), 0) AS bank, coalesce(sum(credit_card), 0) AS card,
           coalesce(sum(coupon), 0) AS coupons, coalesce(sum(gift_card), 0) AS gifts
    FROM sale LEFT JOIN tiers USING (user_id) GROUP BY order_month, customer_tier)
SELECT order_month, customer_tier, order_rows, total / 100 AS amount,
       bank / 100 AS bank_transfer_amount, card / 100 AS credit_card_amount,
       coupons / 100 AS coupon_amount, gifts / 100 AS gift_card_amount,
       (total - bank - card - coupons - gifts) / 100 AS other_amount
FROM mix"""
