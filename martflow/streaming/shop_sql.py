"""DuckDB reference queries for the final state of the file ledger and payment findings."""

from __future__ import annotations

from martflow.plans.deployment_sql import CSV_RECORDS

FILE_LEDGER = f"""WITH {CSV_RECORDS}
SELECT file_id, table_name, count(line) - count(reason) AS loaded_rows,
       count(reason) AS rejected_lines,
       CASE WHEN count(content) = 0
              OR table_name NOT IN ('raw_customers', 'raw_orders', 'raw_payments') THEN 'ignored'
            WHEN count(line) = 0 THEN 'empty'
            WHEN rejected_lines = count(line) THEN 'rejected'
            WHEN rejected_lines = 0 THEN 'loaded'
            ELSE 'partial' END AS outcome
FROM csv_files LEFT JOIN csv_record USING (file_id, table_name) GROUP BY file_id, table_name"""

PAYMENT_VIOLATIONS = """SELECT 'unique' AS check_name, 'payment_id' AS column_name, id AS key_value,
       count(*) AS occurrences
FROM raw_payments GROUP BY id HAVING count(id) > 1
UNION ALL
SELECT 'not_null', 'payment_id', id, count(*) FROM raw_payments WHERE id IS NULL GROUP BY id
UNION ALL
SELECT 'not_null', 'order_id', orderid, count(*) FROM raw_payments WHERE orderid IS NULL
GROUP BY orderid"""
