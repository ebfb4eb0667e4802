"""Jobs that publish, merge and audit project manifests and catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import artifacts, governance, lineage
from martflow.session import checkpoint, run_concurrently
from martflow.sources.tables import Sources
from martflow.sources.warehouse import StoredTable, Warehouse

MASTER_MANIFEST = "master_manifest"
MASTER_CATALOG = "master_catalog"

_DOCUMENT_COLUMNS = ("manifest_json", "catalog_json")
_NODE_COUNTS = ("manifest_nodes", "catalog_nodes")


def read_latest_artifacts(
    spark: SparkSession, data_dir: str, *documents: str
) -> DataFrame:
    """Read the given document columns from each project's latest valid artifact."""
    return artifacts.get_latest_artifacts(
        Sources(spark, data_dir).read("artifacts"), *documents
    )


def artifact_store(warehouse: Warehouse) -> StoredTable:
    """Return the table of published artifacts, keyed by project."""
    return warehouse.table("published_artifacts", keys=["project"])


def publish(artifacts_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert each project's latest valid artifact, unless a newer one is already stored."""
    latest = checkpoint(
        artifacts.get_latest_artifacts(artifacts_df, *_DOCUMENT_COLUMNS, *_NODE_COUNTS)
    )
    valid = latest.filter("artifact_id IS NOT NULL")
    updates = valid.select("project", "artifact_id", "published_at", *_DOCUMENT_COLUMNS)
    store = artifact_store(warehouse)
    store.merge(
        artifacts.filter_newer_artifacts(updates, store.read())
        if store.exists()
        else updates
    )
    return latest.select(
        "project", "artifact_id", *_NODE_COUNTS, "superseded", "rejected"
    )


def artifact_publish(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each project's latest valid artifact; invalid deployments never overwrite it."""
    return publish(Sources(spark, data_dir).read("artifacts"), Warehouse(spark, target))


def manifest_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the latest manifests into a master node table, preferring the owning project's copy."""
    master = artifacts.build_master_manifest(
        read_latest_artifacts(spark, data_dir, "manifest_json")
    )
    return Warehouse(spark, target).table(MASTER_MANIFEST).replace(master)


def catalog_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the latest catalogs into a master table of columns and types."""
    master = artifacts.build_master_catalog(
        read_latest_artifacts(spark, data_dir, "catalog_json")
    )
    return Warehouse(spark, target).table(MASTER_CATALOG).replace(master)


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List column additions, removals and type changes per deployment, flagging public models."""
    return governance.detect_catalog_drift(Sources(spark, data_dir).read("artifacts"))


def access_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cross-project references to nodes that are not declared public."""
    latest = read_latest_artifacts(spark, data_dir, "manifest_json")
    edges = lineage.deduplicate_edges(Sources(spark, data_dir).read("model_edges"))
    return governance.find_access_violations(
        edges, artifacts.build_master_manifest(latest, ["access"])
    )


def check_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which models have key checks, and how many nodes depend on those that do not."""
    latest = read_latest_artifacts(spark, data_dir, "manifest_json")
    manifest = checkpoint(
        artifacts.build_master_manifest(latest, governance.CHECK_FIELDS)
    )
    edges = lineage.deduplicate_edges(Sources(spark, data_dir).read("model_edges"))
    return governance.check_coverage(manifest, edges)


def unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of internal models that feed no public model and could be removed."""
    latest, column_graph = run_concurrently(
        spark,
        lambda: checkpoint(read_latest_artifacts(spark, data_dir, *_DOCUMENT_COLUMNS)),
        lambda: lineage.build_column_graph(
            Sources(spark, data_dir).read("column_edges")
        ),
    )
    manifest = checkpoint(artifacts.build_master_manifest(latest, ["access"]))
    return lineage.find_unused_columns(
        artifacts.build_master_catalog(latest), manifest, column_graph
    )


JOBS = (
    artifact_publish,
    manifest_merge,
    catalog_merge,
    catalog_drift,
    access_violations,
    check_coverage,
    unused_columns,
)
