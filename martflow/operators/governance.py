"""Governance audits of deployed projects: schema drift, access violations and test coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.json_documents import catalog_entries, manifest_entries
from martflow.functions.node_ids import project_of
from martflow.operators.artifacts import validate_artifacts
from martflow.operators.joins import skew_join, union_all
from martflow.operators.ranking import add_running_total
from martflow.session import checkpoint

# The manifest fields that describe models and the checks attached to them.
CHECK_FIELDS = ("resource_type", "access", "attached_node", "column_name", "test_name")

_COMPARISON_KEY = ["project", "artifact_id", "previous_artifact_id"]


def _assign_comparison_roles(artifacts: DataFrame) -> DataFrame:
    """Assign each valid artifact ``id`` up to two comparison ``roles``: new side and old side."""
    order_cols = ["published_at", "artifact_id"]
    valid = checkpoint(
        validate_artifacts(artifacts).filter("sound").select("project", *order_cols)
    )
    comparisons = (
        add_running_total(valid, ["project"], order_cols, F.lit(1), "place")
        .selectExpr("*", "stack(2, place, true, place + 1, false) AS (step, is_new)")
        .groupBy("project", "step")
        .agg(
            F.expr("max(IF(is_new, artifact_id, NULL)) AS artifact_id"),
            F.expr("max(IF(is_new, NULL, artifact_id)) AS previous_artifact_id"),
        )
        .dropna()
    )
    unpivot_sql = (
        "stack(2, artifact_id, true, previous_artifact_id, false) AS (id, is_new)"
    )
    roles = F.collect_list(F.struct(*_COMPARISON_KEY, "is_new")).alias("roles")
    return comparisons.selectExpr("*", unpivot_sql).groupBy("id").agg(roles)


def _find_changed_nodes(artifacts: DataFrame) -> DataFrame:
    """Return each comparison's changed nodes with ``old`` and ``new`` columns and prior access."""
    documents = artifacts.selectExpr(
        "artifact_id AS id", "manifest_json", "catalog_json"
    )
    # Aggregate catalog nodes and public manifest nodes together to avoid an extra join.
    node_metadata_sql = """concat(
        transform(cataloged, n -> struct(n.unique_id, n.columns, false AS is_public)),
        transform(filter(declared, n -> n.access = 'public'),
                  n -> struct(n.unique_id, NULL AS columns, true AS is_public)))"""
    return (
        documents.join(_assign_comparison_roles(artifacts), "id")
        .select(
            "roles",
            catalog_entries("catalog_json").alias("cataloged"),
            manifest_entries("manifest_json", ["access"]).alias("declared"),
        )
        .selectExpr("roles", f"inline({node_metadata_sql})")
        .selectExpr("inline(roles)", "unique_id", "columns", "is_public")
        .groupBy(*_COMPARISON_KEY, "unique_id")
        .agg(
            F.expr("coalesce(max(IF(is_new, NULL, columns)), array()) AS old"),
            F.expr("coalesce(max(IF(is_new, columns, NULL)), array()) AS new"),
            F.expr("bool_or(is_public AND NOT is_new) AS was_public"),
        )
        .filter("old != new")
    )


def detect_catalog_drift(artifacts: DataFrame) -> DataFrame:
    """Find columns added, removed or retyped between a project's consecutive valid deployments.

    Deployments are ordered without their JSON documents, and only changed nodes are exploded
    into one row per column.
    """
    old_map, new_map = (
        f"map_from_arrays({side}.column_name, {side})" for side in ("old", "new")
    )
    column_pairs_sql = (
        f"map_zip_with({old_map}, {new_map}, (name, was, now) -> struct(was, now))"
    )
    drift_sql = """
        CASE WHEN pair.was IS NULL THEN 'added'
             WHEN pair.now IS NULL THEN 'removed'
             WHEN pair.was.data_type IS DISTINCT FROM pair.now.data_type THEN 'retyped' END"""
    return (
        _find_changed_nodes(artifacts)
        .selectExpr("*", f"explode({column_pairs_sql}) AS (column_name, pair)")
        .selectExpr(
            "artifact_id",
            "unique_id",
            "column_name",
            "project",
            "previous_artifact_id",
            f"{drift_sql} AS drift",
            "pair.was.data_type AS old_type",
            "pair.now.data_type AS new_type",
            "was_public",
        )
        .filter("drift IS NOT NULL")
    )


def check_metadata_consistency(
    manifest: DataFrame, catalog: DataFrame, models: DataFrame, columns: DataFrame
) -> DataFrame:
    """Reconcile each node and its columns across the manifest, the catalog and the lineage.

    ``models`` and ``columns`` are the distinct nodes of the model and column lineage graphs.
    """
    catalog_columns = catalog.selectExpr("unique_id", "column_name", "true AS listed")
    lineage_columns = columns.selectExpr(
        "model_id AS unique_id", "column_name", "true AS traced"
    )
    metadata_dfs = [
        catalog_columns.join(lineage_columns, ["unique_id", "column_name"], "full"),
        manifest.selectExpr("unique_id", "resource_type <=> 'model' AS is_model"),
        models.selectExpr("model_id AS unique_id", "true AS has_lineage"),
    ]
    return (
        union_all(metadata_dfs)
        .groupBy("unique_id")
        .agg(
            F.expr("count(is_model) > 0 AS in_manifest"),
            F.expr("count(has_lineage) > 0 AS traceable"),
            F.expr("count(listed) AS catalog_columns"),
            F.expr("count(traced) AS lineage_columns"),
            F.expr("count_if(traced AND listed IS NULL) AS unknown_columns"),
            F.expr("count_if(listed AND traced IS NULL) AS untraced_columns"),
            F.expr("any(is_model IS NOT FALSE) AS holds_data"),
        )
        .filter("holds_data")
        .drop("holds_data")
    )


def find_access_violations(edges: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the cross-project edges whose parent node is not declared public."""
    cross_project_edges = edges.withColumns(
        {f"{side}_project": project_of(f"{side}_id") for side in ("parent", "child")}
    ).filter("parent_project != child_project")
    parents = manifest.selectExpr("unique_id AS parent_id", "access", "true AS known")
    return (
        skew_join(cross_project_edges, parents, "parent_id", "left")
        .filter("access IS DISTINCT FROM 'public'")
        .selectExpr(
            *cross_project_edges.columns,
            "access AS parent_access",
            "IF(known, 'not_public', 'unknown_node') AS reason",
        )
    )


def check_coverage(manifest: DataFrame, edges: DataFrame) -> DataFrame:
    """Count each model's unique checks, not-null checks and direct dependents.

    ``has_checked_key`` is true if any one column has both kinds of check. ``manifest`` is a master
    manifest with ``CHECK_FIELDS``.
    """
    count_cols = ("unique_checks", "not_null_checks")
    check_counts = (
        manifest.filter("resource_type = 'test'")
        .groupBy(F.col("attached_node").alias("unique_id"), "column_name")
        .agg(
            *(
                F.expr(f"count_if(test_name || '_checks' = '{name}') {name}")
                for name in count_cols
            )
        )
        .groupBy("unique_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.expr(
                "bool_or(column_name IS NOT NULL AND unique_checks > 0 AND not_null_checks > 0)"
            ).alias("has_checked_key"),
        )
    )
    dependent_counts = (
        edges.filter("parent_id != child_id")
        .groupBy(F.col("parent_id").alias("unique_id"))
        .agg(F.count("*").alias("direct_readers"))
    )
    return (
        manifest.filter("resource_type = 'model'")
        .select("unique_id", "access")
        .join(check_counts, "unique_id", "left")
        .join(dependent_counts, "unique_id", "left")
        .fillna(0)
        .fillna(False)
    )
