"""DuckDB reference queries for the CSV load, deployment and quarantined build jobs."""

from __future__ import annotations

from martflow.plans.shop_sql import BUILD_SUMMARY, CHECK_RESULTS
from martflow.sources.schemas import RAW_TABLES

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

_LINES_CTES = rf"""
split_file AS (
    SELECT file_id, table_name,
           string_split(replace(regexp_replace(content, '^\x{{FEFF}}', ''), e'\r\n', e'\n'), e'\n')
               AS lines
    FROM csv_files),
numbered AS (
    SELECT file_id, table_name, lines[1] AS header, unnest(lines) AS line,
           generate_subscripts(lines, 1)::INT AS line_number
    FROM split_file),
csv_line AS (
    SELECT *,
           CASE WHEN regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN list_transform(
               regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1),
               lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) END AS fields
    FROM numbered WHERE line != '')"""


def _cast_field_sql(field: str, data_type: str) -> str:
    type_patterns = {"bigint": "-?[0-9]+", "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}"}
    if data_type == "string":
        return field
    is_valid_format = f"regexp_full_match({field}, '{type_patterns[data_type]}') AND {field} NOT LIKE '0000-%'"
    return f"CASE WHEN {is_valid_format} THEN TRY_CAST({field} AS {data_type}) END"


def _parse_records_sql(table: str, columns: dict[str, str]) -> str:
    fields = {
        name: f"fields[{ordinal}]" for ordinal, name in enumerate(columns, start=1)
    }
    cast_exprs = {
        name: _cast_field_sql(fields[name], data_type)
        for name, data_type in columns.items()
    }
    cast_failed = " OR ".join(
        f"{fields[name]} IS NOT NULL AND {cast_exprs[name]} IS NULL" for name in columns
    )
    return f"""
    SELECT file_id, line_number, table_name, line,
           CASE WHEN lower(header) != '{",".join(columns)}' THEN 'header'
                WHEN len(fields) IS DISTINCT FROM {len(columns)} THEN 'shape'
                WHEN {cast_failed} THEN 'value' END AS reason,
           {", ".join(f"{expr} AS {name}" for name, expr in cast_exprs.items())}
    FROM csv_line WHERE table_name = '{table}' AND line_number > 1"""


CSV_RECORDS = f"""{_LINES_CTES},
csv_record AS ({" UNION ALL BY NAME".join(_parse_records_sql(*table) for table in RAW_TABLES.items())})"""

LOADED_RECORDS = f"""WITH {CSV_RECORDS}
SELECT * EXCLUDE (line, reason) FROM csv_record WHERE reason IS NULL"""

REJECTED_LINES = f"""WITH {CSV_RECORDS}
SELECT file_id, line_number, table_name, line, reason FROM csv_record WHERE reason IS NOT NULL"""

INFERRED_TYPES = rf"""WITH {_LINES_CTES},
cell AS (
    SELECT file_id, line_number, len(fields) AS width, unnest(fields) AS field,
           generate_subscripts(fields, 1)::INT AS ordinal
    FROM csv_line)
SELECT file_id, ordinal, head.field AS column_name, count(body.field) AS value_count,
       count(body.line_number) - value_count AS null_count,
       CASE value_count
            WHEN 0 THEN 'string'
            WHEN count({_cast_field_sql("body.field", "bigint")}) THEN 'bigint'
            WHEN count(*) FILTER (body.field SIMILAR TO '-?[0-9]+(\.[0-9]+)?') THEN 'double'
            WHEN count({_cast_field_sql("body.field", "date")}) THEN 'date'
            ELSE 'string' END AS inferred_type
FROM (FROM cell WHERE line_number = 1) head
LEFT JOIN (FROM cell WHERE line_number > 1) body USING (file_id, width, ordinal)
GROUP BY file_id, ordinal, head.field"""

_LOADED_TABLE_CTES = ",\n".join(
    f"""{table} AS MATERIALIZED (
    SELECT {", ".join(columns)} FROM csv_record WHERE table_name = '{table}' AND reason IS NULL)"""
    for table, columns in RAW_TABLES.items()
)

DEPLOYMENT_SUMMARY = f"""WITH {CSV_RECORDS}, {_LOADED_TABLE_CTES},
verdict AS MATERIALIZED ({CHECK_RESULTS})
SELECT model, row_count, count(passed)::INT AS checks,
       (count(*) FILTER (NOT passed))::INT AS failed_checks,
       coalesce(sum(failures), 0)::BIGINT AS failures,
       (SELECT bool_and(passed) FROM verdict) AS published
FROM ({BUILD_SUMMARY}) LEFT JOIN verdict USING (model)
GROUP BY model, row_count"""

# Maps each raw table to its required columns and the model whose monetary total is reported for it.
_CLEANING_RULES = {
    "raw_customers": (["id"], "customers"),
    "raw_orders": (["id", "user_id", "order_date", "status"], "orders"),
    "raw_payments": (["id", "orderid"], "stg_payments"),
}
_CLEANING_CTES = ",\n".join(
    f"""{table}_distinct AS (SELECT DISTINCT * FROM {table}),
{table}_complete AS (
    FROM {table}_distinct WHERE {" AND ".join(f"{name} IS NOT NULL" for name in required_cols)}),
{table}_kept AS (FROM {table}_complete QUALIFY count(*) OVER (PARTITION BY id) = 1)"""
    for table, (required_cols, _) in _CLEANING_RULES.items()
)
_STEP_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{model}' AS model,
           (SELECT count(*) FROM {table}) AS input_rows,
           (SELECT count(*) FROM {table}_distinct) AS distinct_rows,
           (SELECT count(*) FROM {table}_complete) AS complete_rows,
           (SELECT count(*) FROM {table}_kept) AS kept_rows"""
    for table, (_, model) in _CLEANING_RULES.items()
)

QUARANTINE_SUMMARY = f"""WITH {_CLEANING_CTES},
built AS (
    WITH {", ".join(f"{table} AS (FROM {table}_kept)" for table in _CLEANING_RULES)}
    FROM ({BUILD_SUMMARY}))
SELECT table_name, input_rows, input_rows - distinct_rows AS repeats,
       distinct_rows - complete_rows AS null_rows, complete_rows - kept_rows AS conflicts,
       kept_rows, money_total
FROM ({_STEP_ROW_COUNTS}) JOIN built USING (model)"""
