"""Jobs that parse the impact reports logged by lineage tracing tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import impact_logs, lineage
from martflow.plans.changes import model_lookup
from martflow.plans.lineage import model_graph
from martflow.session import checkpoint, run_concurrently
from martflow.sources.tables import Sources


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact_logs.deduplicate_calls(Sources(spark, data_dir).read("tool_outputs"))


def read_logged_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged tool call with its outcome and parsed report."""
    return impact_logs.parse_reports(_read_calls(spark, data_dir))


def json_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each call's JSON payload from output that may be mixed with log lines."""
    return impact_logs.extract_json_payloads(_read_calls(spark, data_dir))


def affected_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each call's valid entries into one row per affected model."""
    return impact_logs.affected_items(
        read_logged_reports(spark, data_dir), "output_id"
    ).selectExpr(
        "output_id",
        "model",
        "array_join(columns, ',') AS column_names",
        "size(columns) AS column_count",
        "depth",
    )


def impact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the models and columns referenced by each call, regardless of report schema."""
    return impact_logs.explode_impact_names(
        read_logged_reports(spark, data_dir), "output_id"
    )


def impact_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each call's affected models by depth, with project, columns and a lineage link."""
    items = impact_logs.affected_items(
        read_logged_reports(spark, data_dir), "output_id"
    )
    return impact_logs.format_impact_detail(items)


def impact_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's impact verdict, counts and a preview of the reported models."""
    return impact_logs.assess_impact(read_logged_reports(spark, data_dir))


def impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the models, projects and columns reported in the logs for each changed model file."""
    files = model_lookup(spark, data_dir).select("change_id", "file_path", "unique_id")
    return impact_logs.summarize_impact(files, read_logged_reports(spark, data_dir))


def logged_impact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stale model-level reports by comparing the logs with the current lineage."""
    outputs = Sources(spark, data_dir).read("tool_outputs")
    calls = impact_logs.deduplicate_calls(
        outputs.filter("request_columns IS NULL AND exit_code = 0")
    )
    parsed_reports = impact_logs.parse_reports(calls).filter("entries IS NOT NULL")
    reports, graph = run_concurrently(
        spark,
        lambda: checkpoint(parsed_reports.select("output_id", "unique_id", "entries")),
        lambda: model_graph(spark, data_dir),
    )
    return impact_logs.detect_impact_drift(
        reports, lineage.downstream_models(reports, graph)
    )


JOBS = (
    json_recover,
    affected_items,
    impact_names,
    impact_detail,
    impact_assessment,
    impact_summary,
    logged_impact_drift,
)
