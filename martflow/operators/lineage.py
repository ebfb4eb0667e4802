"""Merge the lineage exported by all projects into one graph and analyse it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.node_ids import project_of
from martflow.operators.graph import Graph
from martflow.operators.joins import fan_out_join, skew_join, union_all
from martflow.operators.ranking import rank_by_count
from martflow.session import run_concurrently

MODEL_EDGE_KEY = ["parent_id", "child_id"]
COLUMN_EDGE_KEY = ["parent_id", "parent_column", "child_id", "child_column"]
COLUMN_KEY = ["model_id", "column_name"]


def deduplicate_edges(model_edges: DataFrame) -> DataFrame:
    """Deduplicate model edges across projects, dropping those with a null endpoint."""
    return model_edges.select(*MODEL_EDGE_KEY).dropna().distinct()


def build_model_graph(model_edges: DataFrame) -> Graph:
    """Build the model lineage graph, keyed by ``model_id`` and including isolated nodes."""
    return Graph.from_edges(model_edges, ["parent_id"], ["child_id"], ["model_id"])


def build_column_graph(column_edges: DataFrame) -> Graph:
    """Build the column lineage graph, keyed by ``model_id`` and ``column_name``."""
    valid_edges = column_edges.dropna(subset=COLUMN_EDGE_KEY)
    return Graph.from_edges(
        valid_edges, COLUMN_EDGE_KEY[:2], COLUMN_EDGE_KEY[2:], COLUMN_KEY
    )


def merge(model_edges: DataFrame, column_edges: DataFrame) -> DataFrame:
    """Count the projects that export each distinct model edge, column edge and isolated node."""
    exporter_count = F.count_distinct("project").alias("exporters")
    is_cross_project = (project_of("parent_id") != project_of("child_id")).alias(
        "cross_project"
    )
    edge_dfs = (
        df.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(exporter_count, is_cross_project, F.lit(level).alias("level"))
        for level, df, key_cols in (
            ("model", model_edges, MODEL_EDGE_KEY),
            ("column", column_edges, COLUMN_EDGE_KEY),
        )
    )
    isolated_nodes = (
        model_edges.selectExpr(
            "project", "stack(2, parent_id, child_id, child_id, parent_id)"
        )
        .toDF("project", "parent_id", "other_end")
        .filter("parent_id IS NOT NULL")
        .groupBy("parent_id")
        .agg(exporter_count, F.count("other_end").alias("edges"))
        .filter("edges = 0")
        .selectExpr(
            "parent_id", "exporters", "false AS cross_project", "'node' AS level"
        )
    )
    merged = union_all([*edge_dfs, isolated_nodes])
    return merged.select("level", *COLUMN_EDGE_KEY, "exporters", "cross_project")


def downstream_models(
    origins: DataFrame | None, models: Graph, paths: bool = False
) -> DataFrame:
    """Return descendants and their depth per ``unique_id`` in ``origins`` (all nodes if None)."""
    start_nodes = (
        None if origins is None else origins.selectExpr("unique_id AS model_id")
    )
    return models.descendants(start_nodes, paths).withColumnRenamed(
        "origin_model_id", "origin_id"
    )


def find_cross_model_dependents(
    start_nodes: DataFrame, column_graph: Graph
) -> DataFrame:
    """Return each start column's downstream columns in other models, with their depth."""
    return column_graph.descendants(start_nodes).filter("model_id != origin_model_id")


def downstream_columns(requests: DataFrame, column_graph: Graph) -> DataFrame:
    """Return the downstream columns per ``unique_id`` and comma-separated ``request_columns``.

    Each column is traced only once, even if it appears in multiple requests.
    """
    start_nodes = (
        requests.select("unique_id", "request_columns")
        .distinct()
        .selectExpr(
            "unique_id AS model_id",
            "explode(array_distinct(split(request_columns, ','))) AS column_name",
            "request_columns",
        )
    )
    join_keys = [f"origin_{name}" for name in COLUMN_KEY]
    origins = start_nodes.toDF(*join_keys, "request_columns")
    return (
        fan_out_join(
            find_cross_model_dependents(start_nodes, column_graph), origins, join_keys
        )
        .groupBy(
            F.col("origin_model_id").alias("origin_id"), "request_columns", *COLUMN_KEY
        )
        .agg(F.min("depth").alias("depth"))
    )


def trace_column_provenance(column_graph: Graph) -> DataFrame:
    """Map each derived column to all of its upstream roots (columns with no parents)."""
    roots = column_graph.degrees().filter("parents = 0")
    return column_graph.descendants(roots).selectExpr(
        *COLUMN_KEY,
        "origin_model_id AS root_id",
        "origin_column_name AS root_column",
        "depth",
    )


def rank_by_blast_radius(models: Graph) -> DataFrame:
    """Rank each project's nodes by exact descendant count, adding projects reached and depth."""
    reach_metrics = models.reach_counts(project_of("model_id")).select(
        F.col("model_id").alias("unique_id"),
        project_of("model_id").alias("project"),
        F.col("reaches").alias("downstream_nodes"),
        F.col("other_families").alias("other_projects"),
        "max_depth",
    )
    return rank_by_count(reach_metrics, "project", "downstream_nodes", "impact_rank")


def estimate_blast_radius(column_graph: Graph) -> DataFrame:
    """Return each column's exact direct dependent count and estimated descendant count."""
    return (
        column_graph.degrees()
        .join(column_graph.reach_estimates(), COLUMN_KEY)
        .selectExpr(
            *COLUMN_KEY,
            "children direct_readers",
            "greatest(reach, children) reach_estimate",
        )
    )


def _project_reach(models: Graph) -> DataFrame:
    """Return the reachable node count and minimum depth from each project to each other project."""
    return (
        models.reachable_from(models.nodes.withColumn("origin", project_of("model_id")))
        .filter("depth > 0")
        .groupBy("origin", project_of("model_id"))
        .agg(F.count("*"), F.min("depth"))
    )


def cross_project_impact(models: Graph, edges: DataFrame) -> DataFrame:
    """Summarize the dependencies between each upstream and downstream project pair.

    Each project is traversed as a single origin, once in each direction, so node pairs are never
    materialized. ``edges`` are the graph's edges as returned by ``deduplicate_edges``.
    """
    pair_cols = ["upstream_project", "downstream_project"]
    traversals = [
        partial(_project_reach, graph) for graph in (models, models.reversed())
    ]
    downstream, upstream = run_concurrently(edges.sparkSession, *traversals)
    edge_counts = (
        edges.groupBy(*map(project_of, MODEL_EDGE_KEY))
        .count()
        .toDF(*pair_cols, "direct_edges")
    )
    return (
        downstream.toDF(*pair_cols, "downstream_nodes", "min_depth")
        .join(
            upstream.toDF(*reversed(pair_cols), "upstream_nodes", "same_depth"),
            pair_cols,
        )
        .join(edge_counts, pair_cols, "left")
        .select(
            *pair_cols,
            "upstream_nodes",
            "downstream_nodes",
            "direct_edges",
            "min_depth",
        )
        .fillna(0)
    )


def build_waves(models: Graph) -> DataFrame:
    """Assign rebuild waves by topological layer; nodes in or downstream of a cycle are blocked."""
    return models.layers().selectExpr(
        "model_id AS unique_id", "layer AS wave", "layer IS NULL AS blocked"
    )


def add_group_stats(members: DataFrame, prefix: str) -> DataFrame:
    """Add the group's minimum ID, size and project count to each cycle or component member."""
    group_stats = members.groupBy("group").agg(
        F.min("model_id").alias(f"{prefix}_id"),
        F.count("*").alias(f"{prefix}_size"),
        F.count_distinct(project_of("model_id")).alias("project_count"),
    )
    enriched_members = skew_join(members, group_stats, "group").drop("group")
    return enriched_members.withColumnRenamed("model_id", "unique_id")


def find_unused_columns(
    catalog: DataFrame, manifest: DataFrame, column_graph: Graph
) -> DataFrame:
    """Return the catalog columns of internal models that no public model depends on.

    A single upstream traversal starts from all public columns, so each column is visited once.
    """
    public_models = manifest.filter("access = 'public'").selectExpr(
        "unique_id AS model_id"
    )
    used = column_graph.reversed().reachable_from(
        skew_join(column_graph.nodes, public_models, "model_id")
    )
    catalog_columns = catalog.selectExpr(
        "unique_id AS model_id", "column_name", "data_type"
    )
    return (
        skew_join(catalog_columns, public_models, "model_id", "left_anti")
        .join(used, COLUMN_KEY, "left_anti")
        .join(column_graph.degrees(), COLUMN_KEY, "left")
        .selectExpr(
            "model_id AS unique_id",
            "column_name",
            "data_type",
            "coalesce(children, 0) AS direct_readers",
        )
    )
