"""Parse and aggregate the logged calls of an impact analysis tool.

Per-call results are computed with array functions within each row, so deduplication is the only
shuffle until results are aggregated across calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.node_ids import LINEAGE_BASE_URL, lineage_url, reported_project
from martflow.functions.text import strip
from martflow.functions.tool_output import parse_report, recover_payload
from martflow.operators.joins import skew_join

# Maximum number of model names listed in an assessment; the rest are only counted.
PREVIEW_SIZE = 20

RUN_MODEL_KEY = ["change_id", "unique_id"]
IMPACT_COUNTS = ["impacted_models", "impacted_projects", "impacted_columns"]


def _successful_stdout() -> Column:
    return F.when(F.col("exit_code") == 0, F.col("stdout"))


def deduplicate_calls(outputs: DataFrame) -> DataFrame:
    """Deduplicate logged calls by ``output_id``."""
    return outputs.dropDuplicates(["output_id"])


def extract_json_payloads(calls: DataFrame) -> DataFrame:
    """Return each call's success flag and the JSON payload found in its output, if any."""
    return calls.withColumn("found", recover_payload(_successful_stdout())).selectExpr(
        "output_id", "exit_code <=> 0 AS success", "found.*"
    )


def parse_reports(calls: DataFrame) -> DataFrame:
    """Replace each call's ``stdout`` with the parsed report fields.

    Adds the raw affected ``entries``, the sorted distinct ``models`` and ``columns`` named anywhere
    in the report, and the ``outcome``: failed, unparsed, impact or none. Supports streaming input.
    """
    outcome_sql = """
        CASE WHEN exit_code IS DISTINCT FROM 0 THEN 'failed'
             WHEN report IS NULL THEN 'unparsed'
             WHEN size(models) + size(columns) > 0 THEN 'impact'
             ELSE 'none' END"""
    entry_exprs = {
        "models": "report.entries.model",
        "columns": "flatten(report.entries.columns)",
    }
    return (
        calls.withColumn("report", parse_report(_successful_stdout()))
        .selectExpr(
            "*",
            "report.entries",
            *(
                f"coalesce(sort_array(array_union({entry_expr}, report.{field})), array()) {field}"
                for field, entry_expr in entry_exprs.items()
            ),
        )
        .withColumn("outcome", F.expr(outcome_sql))
        .drop("stdout", "report")
    )


def affected_items(reports: DataFrame, *keys: str) -> DataFrame:
    """Return one row with ``keys`` per call and affected ``model``, ranked by ascending depth.

    Entries for the same model are merged into sorted distinct ``columns`` and the minimum ``depth``.
    """
    # Sorting makes a model's entries adjacent, and each contiguous group becomes one item.
    group_starts_sql = """filter(transform(entries, (entry, at) -> at),
                       at -> entries[at].model IS DISTINCT FROM get(entries, at - 1).model)"""
    # Access entries by index, because a slice inside a lambda copies the whole array each time.
    groups_sql = """transform(starts, (at, n) -> transform(
        sequence(at, coalesce(get(starts, n + 1), size(entries)) - 1), i -> entries[i]))"""
    item_sql = """struct(array_min(run.depth) IS NULL AS unknown, array_min(run.depth) AS depth,
                     run[0].model, sort_array(array_distinct(flatten(run.columns))) AS columns)"""
    return (
        reports.selectExpr(*keys, "sort_array(entries) AS entries")
        .withColumn("starts", F.expr(group_starts_sql))
        .selectExpr(
            *keys,
            f"posexplode(sort_array(transform({groups_sql}, run -> {item_sql}))) (at, item)",
        )
        .selectExpr(
            *keys, "at + 1 AS item_rank", "item.model", "item.columns", "item.depth"
        )
    )


def explode_impact_names(reports: DataFrame, *keys: str) -> DataFrame:
    """Return one row of ``keys``, ``kind`` and ``name`` per model or column a call reports."""
    return reports.selectExpr(
        *keys, "stack(2, 'model', models, 'column', columns) AS (kind, names)"
    ).selectExpr(*keys, "kind", "explode(names) AS name")


def format_impact_detail(
    items: DataFrame, base_url: str = LINEAGE_BASE_URL
) -> DataFrame:
    """Format the output of ``affected_items`` for display.

    Each row gets a project name, short model name, column list, depth label and lineage URL.
    """
    return items.withColumn("pieces", F.split("model", r"\.")).select(
        *items.drop("columns", "depth").columns,
        F.expr("IF(size(pieces) > 2, pieces[1], '') AS project_name"),
        F.expr("IF(size(pieces) > 2, pieces[2], model) AS model_name"),
        F.expr("array_join(columns, ', ') AS columns_affected"),
        F.expr("coalesce(string(depth), 'unknown') AS depth_label"),
        lineage_url("model", F.get("columns", 0), base_url).alias("lineage_url"),
    )


def error_text() -> Column:
    """Return the trimmed ``stderr`` of a failed call, or null for any other call."""
    return F.when(F.col("outcome") == "failed", F.coalesce(strip("stderr"), F.lit("")))


def assess_impact(reports: DataFrame, preview_size: int = PREVIEW_SIZE) -> DataFrame:
    """Return each call's outcome and counts, with the first ``preview_size`` model names."""
    return reports.withColumn("error_text", error_text()).selectExpr(
        "output_id",
        "outcome",
        "bigint(size(models)) AS model_count",
        "bigint(size(columns)) AS column_count",
        f"array_join(slice(models, 1, {preview_size}), ', ') AS first_models",
        f"greatest(size(models) - {preview_size}, 0L) AS more_models",
        "error_text",
    )


def summarize_impact(changed_files: DataFrame, reports: DataFrame) -> DataFrame:
    """Enrich each changed file with its model's call count and distinct impact counts."""
    # Emit an extra null-name row per call, so that calls reporting no names are still counted.
    names = reports.selectExpr(
        *RUN_MODEL_KEY,
        "stack(3, 'model', models, 'column', columns, 'call', NULL) AS (kind, names)",
    ).selectExpr(*RUN_MODEL_KEY, "kind", "explode_outer(names) AS name")
    is_model = F.col("kind") == "model"
    counts = (
        names.groupBy(*RUN_MODEL_KEY, "kind", "name")
        .count()
        .groupBy(*RUN_MODEL_KEY)
        .agg(
            F.expr("sum(IF(kind = 'call', count, 0)) AS calls"),
            F.count(F.when(is_model, F.col("name"))).alias("impacted_models"),
            F.count_distinct(F.when(is_model, reported_project("name"))).alias(
                "impacted_projects"
            ),
            F.count(F.when(~is_model, F.col("name"))).alias("impacted_columns"),
        )
    )
    return skew_join(changed_files, counts, RUN_MODEL_KEY, "left").fillna(
        0, ["calls", *IMPACT_COUNTS]
    )


def detect_impact_drift(reports: DataFrame, downstream: DataFrame) -> DataFrame:
    """Compare each call's affected models with the current ``downstream`` lineage.

    Only logged models are looked up. The missed count is derived from the current descendant count,
    so the descendants of a high-fan-out model are not duplicated for every call about it.
    """
    calls = reports.select("output_id", "unique_id")
    current = downstream.selectExpr(
        "origin_id AS unique_id", "model_id AS model", "depth AS actual"
    )
    logged = (
        reports.selectExpr("output_id", "unique_id", "inline_outer(entries)")
        .groupBy(*calls.columns, "model")
        .agg(F.min("depth").alias("depth"))
    )
    drift_counts = (
        skew_join(logged, current, ["unique_id", "model"], "left")
        .groupBy(*calls.columns)
        .agg(
            F.expr("count(actual) AS confirmed"),
            F.expr("count(model) - count(actual) AS stale"),
            F.expr("count_if(depth != actual) AS wrong_depth"),
        )
    )
    descendant_counts = current.groupBy("unique_id").agg(F.count("*").alias("reach"))
    return skew_join(drift_counts, descendant_counts, "unique_id", "left").selectExpr(
        *calls.columns,
        "confirmed",
        "stale",
        "coalesce(reach, 0) - confirmed missed",
        "wrong_depth",
    )
