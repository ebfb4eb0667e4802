"""Lineage impact analysis per review run: downstream models, breaking changes and rebuild plans.

Many runs change the same widely used models. Each origin is therefore traced and counted once,
and only the counts are joined back to the runs, unless the result itself lists nodes per run.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.node_ids import project_of, reported_project
from martflow.operators import lineage
from martflow.operators.changes import FILE_KEY, is_model_file
from martflow.operators.graph import Graph
from martflow.operators.impact_logs import IMPACT_COUNTS, RUN_MODEL_KEY
from martflow.operators.joins import fan_out_join, skew_join, union_all
from martflow.session import checkpoint

# Identifies a lineage trace, regardless of which run requests it.
TRACE_KEY = ["unique_id", "mode", "request_columns"]


class ImpactAnalysis(NamedTuple):
    """Impact analysis results for a set of runs, from verdicts to file summaries."""

    verdicts: DataFrame
    analyses: DataFrame
    requests: DataFrame
    traces: DataFrame
    summaries: DataFrame


def mark_traceable(requests: DataFrame, model_edges: DataFrame) -> DataFrame:
    """Add ``success``: whether the requested model exists in the lineage graph."""
    ids = model_edges.selectExpr(
        "explode(array(parent_id, child_id)) AS unique_id"
    ).distinct()
    known_models = ids.withColumn("success", F.lit(True))
    return skew_join(requests, known_models, "unique_id", "left").fillna(
        False, ["success"]
    )


def trace_models(requests: DataFrame, models: Graph) -> DataFrame:
    """Return the downstream nodes of successful model requests, once per ``TRACE_KEY``."""
    impacted = lineage.downstream_models(
        requests.filter("success AND mode = 'model'"), models
    )
    return impacted.selectExpr(
        "origin_id AS unique_id",
        "'model' AS mode",
        "'' AS request_columns",
        "model_id",
        "string(NULL) AS column_name",
        "depth",
    )


def trace_columns(requests: DataFrame, columns: Graph) -> DataFrame:
    """Return the downstream columns of successful column requests, once per ``TRACE_KEY``."""
    impacted = lineage.downstream_columns(
        requests.filter("success AND mode = 'columns'"), columns
    )
    return impacted.selectExpr(
        "origin_id AS unique_id",
        "'columns' AS mode",
        "request_columns",
        *lineage.COLUMN_KEY,
        "depth",
    )


def summarize_files(
    analyses: DataFrame, requests: DataFrame, traces: DataFrame
) -> DataFrame:
    """Summarize the requests and combined downstream impact of each changed model file.

    Runs with identical requests for a model share one ``bundle`` key, which is aggregated once.
    A file produces at most two requests, so their min and max identify the bundle. If several
    files map to one model and produce more, the key also includes the run's ``change_id``.
    """
    params = "struct(mode, request_columns)"
    per_model = requests.groupBy(*RUN_MODEL_KEY).agg(
        F.expr("count(*) AS requests"),
        F.expr("count_if(NOT success) AS failed_requests"),
        F.expr(
            f"struct(unique_id, min({params}), max({params}), IF(count(*) > 2, change_id, NULL))"
        ).alias("bundle"),
    )
    bundles = (
        skew_join(requests, per_model, RUN_MODEL_KEY)
        .select("bundle", *TRACE_KEY)
        .distinct()
    )
    impact_counts = (
        fan_out_join(traces, checkpoint(bundles), TRACE_KEY)
        .groupBy("bundle")
        .agg(
            F.count_distinct("model_id").alias("impacted_models"),
            F.count_distinct(reported_project("model_id")).alias("impacted_projects"),
            F.count_distinct("column_name").alias("impacted_columns"),
            F.max("depth").alias("max_depth"),
        )
    )
    count_cols = ["requests", "failed_requests", *IMPACT_COUNTS]
    files = skew_join(analyses, per_model, RUN_MODEL_KEY, "left")
    return (
        skew_join(files, impact_counts, "bundle", "left")
        .select(*FILE_KEY, "unique_id", "change_type", *count_cols, "max_depth")
        .fillna(0, count_cols)
    )


def find_impacted_models(
    runs: DataFrame, impact: ImpactAnalysis, manifest: DataFrame
) -> DataFrame:
    """Return one row per run and impacted model, with null model columns for runs with none."""
    # Each collected set is bounded by the columns of a single model.
    column_names = F.expr(
        "array_join(sort_array(collect_set(column_name)), ',') AS column_names"
    )
    impacted = (
        fan_out_join(
            impact.requests.select("change_id", *TRACE_KEY), impact.traces, TRACE_KEY
        )
        .groupBy("change_id", "model_id")
        .agg(F.min("depth").alias("depth"), column_names)
    )
    access = manifest.selectExpr("unique_id AS model_id", "access")
    enriched = skew_join(
        runs, skew_join(impacted, access, "model_id", "left"), "change_id"
    )
    no_impact_runs = runs.join(
        impacted.select("change_id").distinct(), "change_id", "left_anti"
    )
    is_cross_project = project_of("model_id") != F.col("project")
    return union_all(
        [enriched.withColumn("cross_project", is_cross_project), no_impact_runs]
    )


def summarize_runs(runs: DataFrame, files: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute per-run totals from changed ``files`` and the ``requests`` of ``mark_traceable``."""
    # Unparseable SQL is classified too, so every changed model file counts as analysed.
    file_counts = files.groupBy("change_id").agg(
        F.count("*").alias("changed_files"),
        F.count_if(is_model_file()).alias("changed_model_files"),
        F.count_if(is_model_file()).alias("analyzed_models"),
    )
    request_counts = requests.groupBy("change_id").agg(
        F.expr("count(*) AS blast_radius_requests"),
        F.expr("count_if(success) AS blast_radius_success"),
        F.expr("count_if(NOT success) AS blast_radius_failed"),
    )
    return (
        runs.select("change_id")
        .join(file_counts, "change_id", "left")
        .join(request_counts, "change_id", "left")
        .fillna(0)
    )


def find_removed_columns(files: DataFrame) -> DataFrame:
    """Return one row per removed column, given resolved model files with column diffs."""
    return files.selectExpr(*FILE_KEY, "explode(removed) AS column_name", "unique_id")


def find_breaking_changes(removed: DataFrame, columns: Graph) -> DataFrame:
    """Count dependent columns, models and projects for each ``find_removed_columns`` row."""
    origins = removed.withColumnRenamed("unique_id", "model_id")
    other_project = F.nullif(project_of("model_id"), project_of("origin_model_id"))
    dependent_counts = (
        lineage.find_cross_model_dependents(origins, columns)
        .groupBy("origin_model_id", "origin_column_name")
        .agg(
            F.count("*"), F.count_distinct("model_id"), F.count_distinct(other_project)
        )
        .toDF(
            "unique_id",
            "column_name",
            "broken_columns",
            "broken_models",
            "other_projects",
        )
    )
    return (
        skew_join(removed, dependent_counts, ["unique_id", "column_name"], "left")
        .fillna(0)
        .withColumn("breaking", F.col("broken_columns") > 0)
    )


def find_changed_models(files: DataFrame) -> DataFrame:
    """Return each run's distinct changed models that exist in its manifest."""
    return files.filter("in_manifest").select(*RUN_MODEL_KEY).distinct()


def plan_rebuild(changed_models: DataFrame, models: Graph) -> DataFrame:
    """List each run's changed and downstream models, counting the changed models affecting each."""
    impacted = lineage.downstream_models(changed_models, models)
    downstream = checkpoint(impacted.withColumnRenamed("origin_id", "unique_id"))
    origins = changed_models.selectExpr("*", "unique_id AS model_id", "0 AS depth")
    return (
        origins.unionByName(fan_out_join(changed_models, downstream, ["unique_id"]))
        .groupBy("change_id", "model_id")
        .agg(F.min("depth").alias("depth"), F.count("*").alias("causes"))
    )
