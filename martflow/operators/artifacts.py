"""Merge the artifacts that projects deploy into a master manifest and a master catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.json_documents import (
    catalog_entries,
    manifest_edges,
    manifest_entries,
    node_count,
)
from martflow.functions.node_ids import project_of

MASTER_FIELDS = ("resource_type", "name", "original_file_path", "access")

# Orders a project's deployments from oldest to newest.
RECENCY_KEY = "struct(published_at, artifact_id)"
_DEPLOYMENT_COLUMNS = ("project", "artifact_id", "published_at")


def validate_artifacts(artifacts: DataFrame) -> DataFrame:
    """Add manifest and catalog node counts, and ``sound``: whether both have a ``nodes`` object."""
    return artifacts.withColumns(
        {
            f"{name}_nodes": node_count(f"{name}_json")
            for name in ("manifest", "catalog")
        }
    ).withColumn(
        "sound", F.expr("manifest_nodes IS NOT NULL AND catalog_nodes IS NOT NULL")
    )


def get_latest_artifacts(artifacts: DataFrame, *columns: str) -> DataFrame:
    """Return each project's latest valid artifact, with superseded and rejected counts.

    The artifact's columns, including ``columns``, are null if none is valid. Partial aggregation
    keeps one candidate per project in each task, so older documents are never shuffled. Also
    supports streaming DataFrames.
    """
    fields_sql = ", ".join(("artifact_id", "published_at", *columns))
    return (
        validate_artifacts(artifacts)
        .groupBy("project")
        .agg(
            F.expr(
                f"max_by(struct({fields_sql}), IF(sound, {RECENCY_KEY}, NULL)) AS newest"
            ),
            F.expr("greatest(count_if(sound) - 1, 0) AS superseded"),
            F.expr("count_if(NOT sound) AS rejected"),
        )
        .select("project", "newest.*", "superseded", "rejected")
    )


def filter_newer_artifacts(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep candidates whose project has no artifact in ``existing``, or only an older one."""
    existing_versions = existing.selectExpr("project", f"{RECENCY_KEY} AS stored")
    return (
        candidates.join(existing_versions, "project", "left")
        .filter(f"stored IS NULL OR {RECENCY_KEY} > stored")
        .drop("stored")
    )


def _explode_nodes(latest: DataFrame, entries: Column) -> DataFrame:
    return latest.select(*_DEPLOYMENT_COLUMNS, entries.alias("nodes")).selectExpr(
        *_DEPLOYMENT_COLUMNS, "inline(nodes)"
    )


def manifest_copies(
    latest: DataFrame, fields: Sequence[str] = MASTER_FIELDS
) -> DataFrame:
    """Return one row per node in each project's latest manifest, including cross-project copies."""
    return _explode_nodes(latest, manifest_entries("manifest_json", fields))


def deduplicate_nodes(nodes: DataFrame) -> DataFrame:
    """Keep each node's row from its owning project, else the latest, and count its ``copies``."""
    fields = [
        name for name in nodes.columns if name not in ("unique_id", "published_at")
    ]
    is_owner = F.col("unique_id").contains(".") & (
        project_of("unique_id") == F.col("project")
    )
    preferred_row = F.max_by(F.struct(*fields), F.struct(is_owner, F.expr(RECENCY_KEY)))
    return (
        nodes.groupBy("unique_id")
        .agg(preferred_row.alias("chosen"), F.count("*").alias("copies"))
        .select("unique_id", "chosen.*", "copies")
    )


def build_master_manifest(
    latest: DataFrame, fields: Sequence[str] = MASTER_FIELDS
) -> DataFrame:
    """Merge the manifests from ``get_latest_artifacts`` into one row per node."""
    return deduplicate_nodes(manifest_copies(latest, fields))


def build_master_catalog(latest: DataFrame) -> DataFrame:
    """Merge the catalogs from ``get_latest_artifacts`` into one row per node and column."""
    return deduplicate_nodes(
        _explode_nodes(latest, catalog_entries("catalog_json"))
    ).selectExpr("unique_id", "inline(columns)", "artifact_id")


def extract_declared_edges(latest: DataFrame) -> DataFrame:
    """Extract the dependencies declared in the latest manifests as a ``model_edges`` table."""
    return latest.select(
        "project", manifest_edges("manifest_json").alias("edges")
    ).selectExpr("project", "inline(edges)")
