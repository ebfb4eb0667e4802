"""Jobs that query the merged lineage graph of all projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import artifacts, lineage, runs, sql_lineage
from martflow.operators.graph import Graph
from martflow.sources.tables import Sources
from martflow.sources.warehouse import Warehouse

MERGED_LINEAGE = "merged_lineage"


def model_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build the model-level lineage graph across all projects."""
    return lineage.build_model_graph(Sources(spark, data_dir).read("model_edges"))


def column_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build the column-level lineage graph across all projects."""
    return lineage.build_column_graph(Sources(spark, data_dir).read("column_edges"))


def _read_logged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).read("tool_outputs")


def lineage_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge all projects' model edges, column edges and isolated nodes into one stored graph."""
    sources = Sources(spark, data_dir)
    merged = lineage.merge(sources.read("model_edges"), sources.read("column_edges"))
    return Warehouse(spark, target).table(MERGED_LINEAGE).replace(merged)


def downstream_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all nodes downstream of each model requested in a logged call."""
    return lineage.downstream_models(
        _read_logged_requests(spark, data_dir), model_graph(spark, data_dir)
    )


def impact_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``downstream_models`` result with a shortest dependency path for each row."""
    return lineage.downstream_models(
        _read_logged_requests(spark, data_dir), model_graph(spark, data_dir), paths=True
    )


def downstream_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all columns downstream of each set of columns requested in a logged call."""
    return lineage.downstream_columns(
        _read_logged_requests(spark, data_dir), column_graph(spark, data_dir)
    )


def column_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every derived column back to its source columns."""
    return lineage.trace_column_provenance(column_graph(spark, data_dir))


def blast_radius_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each project's nodes by downstream node count."""
    return lineage.rank_by_blast_radius(model_graph(spark, data_dir))


def approx_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the downstream column count for all columns at once."""
    return lineage.estimate_blast_radius(column_graph(spark, data_dir))


def cross_project_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize direct and transitive dependencies between projects."""
    edges = lineage.deduplicate_edges(Sources(spark, data_dir).read("model_edges"))
    return lineage.cross_project_impact(model_graph(spark, data_dir), edges)


def build_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group nodes into topological waves for a full rebuild and flag those blocked by a cycle."""
    return lineage.build_waves(model_graph(spark, data_dir))


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find circular dependencies, including those that span multiple projects."""
    return lineage.add_group_stats(model_graph(spark, data_dir).cycles(), "cycle")


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the lineage graph into connected components that can be deployed independently."""
    return lineage.add_group_stats(
        model_graph(spark, data_dir).components(), "component"
    )


def column_lineage_from_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive column edges from each run's head SQL, so that traces can follow the proposed code."""
    sources = Sources(spark, data_dir)
    change_runs = sources.read("change_runs")
    latest_artifacts = artifacts.get_latest_artifacts(
        sources.read("artifacts"), "catalog_json"
    )
    return sql_lineage.column_lineage(
        sources.read("file_snapshots"),
        change_runs,
        runs.explode_manifest_nodes(change_runs),
        artifacts.build_master_catalog(latest_artifacts),
    )


JOBS = (
    lineage_merge,
    downstream_models,
    impact_paths,
    downstream_columns,
    column_provenance,
    blast_radius_ranking,
    approx_blast_radius,
    cross_project_impact,
    build_waves,
    lineage_cycles,
    lineage_components,
    column_lineage_from_sql,
)
