"""Explicit schemas for all source tables. No types are inferred, and all columns are nullable."""

from __future__ import annotations

# Column names and data types of the shop's raw exports, in CSV header order.
RAW_TABLES = {
    "raw_customers": {"id": "bigint", "first_name": "string", "last_name": "string"},
    "raw_orders": {
        "id": "bigint",
        "user_id": "bigint",
        "order_date": "date",
        "status": "string",
    },
    "raw_payments": {
        "id": "bigint",
        "orderid": "bigint",
        "paymentmethod": "string",
        "status": "string",
        "amount": "bigint",
        "created": "date",
    },
}

SCHEMAS = {
    **{
        table: ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
        for table, columns in RAW_TABLES.items()
    },
    "csv_files": "file_id bigint, table_name string, delivered_at timestamp_ntz, content string",
    "change_runs": (
        "change_id bigint, project string, pr_number bigint, base_sha string, head_sha string, "
        "started_at timestamp_ntz, manifest_json string"
    ),
    "file_snapshots": (
        "change_id bigint, side string, file_path string, file_mode string, content string"
    ),
    "file_diffs": "change_id bigint, file_path string, diff_text string",
    "tool_outputs": (
        "output_id bigint, change_id bigint, unique_id string, request_columns string, "
        "exit_code int, stdout string, stderr string, logged_at timestamp_ntz"
    ),
    "artifacts": (
        "artifact_id bigint, project string, published_at timestamp_ntz, "
        "manifest_json string, catalog_json string"
    ),
    "model_edges": "project string, parent_id string, child_id string",
    "column_edges": (
        "project string, parent_id string, parent_column string, "
        "child_id string, child_column string"
    ),
    "review_comments": (
        "comment_id bigint, project string, pr_number bigint, status string, "
        "created_at timestamp_ntz, body string"
    ),
}
