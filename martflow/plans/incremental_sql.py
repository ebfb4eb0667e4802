"""DuckDB SQL for the orders mart after all incremental batches have been applied."""

from __future__ import annotations

from martflow.plans.shop_sql import METHOD_AMOUNTS, SHOP_CTES

ORDERS_WITH_LAST_BATCH = f"""WITH {SHOP_CTES},
booked AS (SELECT orderid AS id, max(created) AS last_booking FROM raw_payments GROUP BY orderid)
SELECT id AS order_id, user_id AS customer_id, order_date, status, cents / 100 AS amount,
       {METHOD_AMOUNTS},
       least(3, greatest(0, date_diff('month', DATE '2025-09-01',
                                      greatest(order_date, last_booking))))::INT AS last_batch
FROM sale LEFT JOIN booked USING (id)"""
