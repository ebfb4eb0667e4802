"""Parse delivered CSV files into typed records and rejected lines, and infer column types.

A *lines* DataFrame has the columns ``file_id``, ``table_name``, ``header`` (the file's first line),
``line_number`` and ``line``. It comes from ``explode_delivery_lines`` or a directory of files.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.csv_fields import VALUE_PATTERNS, parse_value, split_fields
from martflow.sources.schemas import RAW_TABLES

_LINE_LOCATION_COLUMNS = ("file_id", "line_number", "table_name")


def _split_lines(content_col: str) -> Column:
    return F.split(F.regexp_replace(content_col, "\\A\ufeff", ""), "\r?\n")


def _is_loadable() -> Column:
    return F.col("table_name").isin(*RAW_TABLES) & F.col("content").isNotNull()


def explode_delivery_lines(deliveries: DataFrame) -> DataFrame:
    """Explode each delivery that targets a raw table into numbered lines."""
    files = deliveries.filter(_is_loadable()).withColumn(
        "lines", _split_lines("content")
    )
    return (
        files.selectExpr("file_id", "table_name", "lines[0] AS header", "lines")
        .selectExpr(
            "file_id", "table_name", "header", "posexplode(lines) AS (place, line)"
        )
        .selectExpr(
            "file_id", "table_name", "header", "place + 1 AS line_number", "line"
        )
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into typed values, without a shuffle.

    ``reason`` is null for an accepted record. Otherwise it names the first failed check: ``header``
    (schema mismatch), ``shape`` (bad quoting or field count) or ``value`` (invalid number or date).
    """
    value_exprs, reason_exprs = defaultdict(list), []
    for table, schema in RAW_TABLES.items():
        matches_table = F.col("table_name") == table
        reason_exprs.append(F.when(matches_table, _rejection_reason(list(schema))))
        for i, (name, dtype) in enumerate(schema.items()):
            value_exprs[name].append(
                F.when(matches_table, parse_value(F.get("fields", i), dtype))
            )
    return (
        lines.filter(F.col("table_name").isin(*RAW_TABLES))
        .filter("line_number > 1 AND line != ''")
        # Use a generator so that the split expression is not inlined into each downstream filter.
        .withColumn("fields", F.explode(F.array(split_fields(F.col("line")))))
        .withColumns({name: F.coalesce(*exprs) for name, exprs in value_exprs.items()})
        .select(
            *_LINE_LOCATION_COLUMNS,
            "line",
            F.coalesce(*reason_exprs).alias("reason"),
            *value_exprs,
        )
    )


def _rejection_reason(columns: Sequence[str]) -> Column:
    parse_failed_sql = " OR ".join(
        f"{name} IS NULL AND fields[{i}] != ''" for i, name in enumerate(columns)
    )
    return (
        F.when(~F.col("header").rlike(rf"(?i)\A{','.join(columns)}\z"), "header")
        .when(F.expr(f"array_size(fields) IS DISTINCT FROM {len(columns)}"), "shape")
        .when(F.expr(parse_failed_sql), "value")
    )


def get_accepted_records(records: DataFrame, table: str) -> DataFrame:
    """Return the accepted records of one raw table with their source file and line number."""
    return records.filter(
        F.col("reason").isNull() & (F.col("table_name") == table)
    ).select("file_id", "line_number", *RAW_TABLES[table])


def get_rejected_lines(records: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their location and rejection reason."""
    return records.filter("reason IS NOT NULL").select(
        *_LINE_LOCATION_COLUMNS, "line", "reason"
    )


def build_file_ledger(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Return the loaded and rejected record counts and the load outcome of each delivery."""
    counts = records.groupBy("file_id").agg(
        F.expr("count_if(reason IS NULL) AS loaded_rows"),
        F.expr("count(reason) AS rejected_lines"),
    )
    outcome_sql = """
        CASE WHEN NOT loadable THEN 'ignored'
             WHEN loaded_rows + rejected_lines = 0 THEN 'empty'
             WHEN loaded_rows = 0 THEN 'rejected'
             WHEN rejected_lines > 0 THEN 'partial'
             ELSE 'loaded' END AS outcome"""
    return (
        deliveries.select("file_id", "table_name", _is_loadable().alias("loadable"))
        .join(counts, "file_id", "left")
        .fillna(0, ["loaded_rows", "rejected_lines"])
        .selectExpr(
            "file_id", "table_name", "loaded_rows", "rejected_lines", outcome_sql
        )
    )


def infer_types(deliveries: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double, date or string) for each column of each file.

    The header is aggregated together with the records to avoid scanning each file twice.
    """
    files = deliveries.select("file_id", _split_lines("content").alias("lines"))
    header = F.col("lines")[0]
    cells = (
        files.withColumn(
            "width", F.when(header != "", F.array_size(split_fields(header)))
        )
        .selectExpr("file_id", "width", "posexplode(lines) AS (place, line)")
        .filter("line != ''")
        .withColumn("fields", split_fields(F.col("line")))
        .selectExpr(
            "file_id",
            "place > 0 AS is_record",
            "posexplode(IF(array_size(fields) = width, fields, NULL)) AS (position, field)",
        )
    )
    field = F.col("field")
    kind = (
        F.when(~F.col("is_record"), "name")
        .when(field == "", "empty")
        .when(parse_value(field, "bigint").isNotNull(), "bigint")
        .when(field.rlike(VALUE_PATTERNS["double"]), "double")
        .when(parse_value(field, "date").isNotNull(), "date")
        .otherwise("string")
    )
    name = F.when(~F.col("is_record"), parse_value(field, "string"))
    # Pre-aggregate by kind to keep the large aggregation hash-based; max of a string needs a sort.
    kind_counts = cells.groupBy(
        "file_id", "position", kind.alias("kind"), name.alias("name")
    ).count()
    inferred_type_sql = """
        CASE WHEN bool_and(kind IN ('name', 'empty')) THEN 'string'
             WHEN bool_and(kind IN ('name', 'empty', 'bigint')) THEN 'bigint'
             WHEN bool_and(kind IN ('name', 'empty', 'bigint', 'double')) THEN 'double'
             WHEN bool_and(kind IN ('name', 'empty', 'date')) THEN 'date'
             ELSE 'string' END AS inferred_type"""
    return kind_counts.groupBy("file_id", F.expr("position + 1 AS ordinal")).agg(
        F.expr("max(name) AS column_name"),
        F.expr("sum(IF(kind IN ('name', 'empty'), 0, count)) AS value_count"),
        F.expr("sum(IF(kind = 'empty', count, 0)) AS null_count"),
        F.expr(inferred_type_sql),
    )
