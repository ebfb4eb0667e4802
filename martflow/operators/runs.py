"""Validate review runs, select the latest per pull request and extract their manifest nodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.json_documents import is_json_object, manifest_entries

PULL_REQUEST_KEY = ["project", "pr_number"]
NODE_FIELDS = ("resource_type", "name", "original_file_path")

_PROBLEM_SQL = """
    CASE WHEN pr_number IS NULL
           OR (project != '' AND base_sha != '' AND head_sha != '') IS NOT TRUE
         THEN 'missing_settings'
         WHEN manifest_json IS NULL THEN 'manifest_missing'
         WHEN NOT readable THEN 'manifest_unreadable' END"""
_EXIT_CODE_SQL = "IF(problem IS NULL, 0, IF(problem = 'manifest_unreadable', 1, 2))"


def _add_validation_columns(runs: DataFrame, is_parseable: Column) -> DataFrame:
    return (
        runs.withColumn("readable", is_parseable)
        .withColumn("problem", F.expr(_PROBLEM_SQL))
        .withColumn("exit_code", F.expr(_EXIT_CODE_SQL))
        .drop("readable")
    )


def validate(runs: DataFrame) -> DataFrame:
    """Add ``problem`` (the first validation error, or null) and the matching ``exit_code``."""
    return _add_validation_columns(runs, is_json_object("manifest_json"))


def decode_and_validate(runs: DataFrame) -> DataFrame:
    """Validate runs and replace ``manifest_json`` with ``nodes``, parsing each manifest once."""
    runs = runs.withColumn("nodes", manifest_entries("manifest_json", NODE_FIELDS))
    return _add_validation_columns(runs, F.isnotnull("nodes")).drop("manifest_json")


def filter_accepted_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that pass validation."""
    return validate(runs).filter("problem IS NULL").select(*runs.columns)


def get_latest_runs(runs: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return the latest run's ``started_at`` and ``change_id`` per PR, plus any ``agg_exprs``."""
    return (
        runs.dropna(subset=PULL_REQUEST_KEY)
        .groupBy(*PULL_REQUEST_KEY)
        .agg(F.expr("max(struct(started_at, change_id)) AS latest"), *agg_exprs)
        .select("*", "latest.*")
        .drop("latest")
    )


def explode_manifest_nodes(runs: DataFrame) -> DataFrame:
    """Explode each run's raw or decoded manifest into one row per node, with its ``ordinal``."""
    if "nodes" not in runs.columns:
        runs = runs.withColumn("nodes", manifest_entries("manifest_json", NODE_FIELDS))
    return (
        runs.selectExpr("change_id", "posexplode(nodes) AS (place, node)")
        .selectExpr("change_id", "place + 1 AS ordinal", "node.*")
        .select("change_id", "unique_id", "ordinal", *NODE_FIELDS)
    )
