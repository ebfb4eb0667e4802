"""A directed graph that maps node keys to IDs once, so that iterations shuffle only integers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.operators import walks
from martflow.operators.joins import broadcast_if_small, skew_join, union_all
from martflow.session import checkpoint


@dataclass(frozen=True)
class Graph:
    """A directed graph backed by node and edge DataFrames.

    ``nodes`` has the ``key`` columns and an integer ``node`` ID; ``edges`` has ``node`` (source)
    and ``next`` (destination). Methods accept and return nodes identified by their key columns.
    """

    key: tuple[str, ...]
    nodes: DataFrame
    edges: DataFrame
    _lookup: DataFrame

    @classmethod
    def from_edges(
        cls,
        df: DataFrame,
        parent_cols: Sequence[str],
        child_cols: Sequence[str],
        key: Sequence[str],
    ) -> Graph:
        """Build a graph from an edge list, dropping endpoints with a null and their edges."""
        endpoints_sql = (
            f"stack(2, {', '.join([*parent_cols, *child_cols])}) AS ({', '.join(key)})"
        )
        node_keys = df.selectExpr(endpoints_sql).dropna().distinct()
        nodes = checkpoint(
            node_keys.withColumn("node", F.monotonically_increasing_id())
        )
        # Without a hint, Spark estimates size from the compressed source and broadcasts too much.
        lookup = broadcast_if_small(nodes, otherwise="merge")
        edges = df.select(*parent_cols, *child_cols)
        for endpoint_cols, id_col in ((parent_cols, "node"), (child_cols, "next")):
            edges = skew_join(edges, lookup.toDF(*endpoint_cols, id_col), endpoint_cols)
        edges = broadcast_if_small(checkpoint(edges.select("node", "next").distinct()))
        return cls(tuple(key), nodes, edges, lookup)

    @classmethod
    def from_stored(cls, nodes: DataFrame, edges: DataFrame) -> Graph:
        """Rebuild a graph from previously persisted ``nodes`` and ``edges``."""
        key = tuple(nodes.drop("node").columns)
        lookup = broadcast_if_small(nodes, "merge")
        return cls(key, nodes, broadcast_if_small(edges), lookup)

    def reversed(self) -> Graph:
        """Return a graph with the same nodes and every edge reversed."""
        return replace(self, edges=walks.reverse_edges(self.edges))

    def descendants(
        self, origins: DataFrame | None = None, include_paths: bool = False
    ) -> DataFrame:
        """Return each origin's descendants, excluding itself, with their shortest-path ``depth``.

        ``origins`` defaults to all nodes; in the result their columns have the prefix ``origin_``.
        With ``include_paths``, each row has a shortest ``path`` built from the first key column.
        """
        start_nodes = self.nodes if origins is None else self._numbered(origins)
        edges = walks.drop_self_loops(self.edges)
        columns = ["node AS origin", "node"]
        if include_paths:
            labels = self._lookup.selectExpr("node AS next", f"{self.key[0]} AS label")
            edges = broadcast_if_small(checkpoint(skew_join(edges, labels, "next")))
            columns.append(f"{self.key[0]} AS path")
        reachable = walks.search(start_nodes.selectExpr(*columns), edges).filter(
            "depth > 0"
        )
        origin_keys = self._lookup.toDF(
            *(f"origin_{name}" for name in self.key), "origin"
        )
        return skew_join(origin_keys, self._named(reachable), "origin").drop("origin")

    def reachable_from(self, start_nodes: DataFrame) -> DataFrame:
        """Return ``start_nodes`` and their descendants, each once, with its minimum ``depth``.

        If ``start_nodes`` has an ``origin`` column, each origin is traversed independently.
        """
        origin_cols = {"origin"} & set(start_nodes.columns)
        start_ids = self._numbered(start_nodes, *origin_cols).select(
            *origin_cols, "node"
        )
        return self._named(walks.search(start_ids, self.edges))

    def reach_counts(self, group_expr: Column) -> DataFrame:
        """Return each node's descendant count (``reaches``), ``other_families`` and ``max_depth``.

        ``group_expr`` derives a node's group from its key columns, and ``other_families`` counts
        the other groups it reaches. Origin-node pairs are aggregated by integer ID and discarded
        as soon as their origin's traversal completes.
        """
        members = self.nodes.select("node", group_expr.alias("name"))
        group_ids = members.groupBy("name").agg(F.min("node").alias("family"))
        groups = broadcast_if_small(
            checkpoint(skew_join(members, group_ids, "name").drop("name"))
        )
        start_nodes = self.nodes.selectExpr("node AS origin", "node")
        aggs = (
            (F.count("*") - 1).alias("reaches"),
            (F.count_distinct("family") - 1).alias("other_families"),
            F.max("depth").alias("max_depth"),
        )
        counts = union_all(
            checkpoint(skew_join(pairs, groups, "node").groupBy("origin").agg(*aggs))
            for pairs in walks.iter_completed_searches(
                start_nodes, walks.drop_self_loops(self.edges)
            )
        )
        return self._named(counts.withColumnRenamed("origin", "node"))

    def degrees(self) -> DataFrame:
        """Return in-degrees (``parents``) and out-degrees (``children``), ignoring self-loops."""
        counts = (
            walks.drop_self_loops(self.edges)
            .selectExpr("stack(2, node, true, next, false) AS (node, outgoing)")
            .groupBy("node")
            .agg(
                F.expr("count_if(NOT outgoing) parents"),
                F.expr("count_if(outgoing) children"),
            )
        )
        return self.nodes.join(counts, "node", "left").fillna(0).drop("node")

    def layers(self) -> DataFrame:
        """Return each node's topological ``layer``, the length of its longest path from a root.

        The layer is null for nodes in or downstream of a cycle. Self-loops are ignored.
        """
        return self._named(
            walks.layers(self.nodes.select("node"), walks.drop_self_loops(self.edges))
        )

    def cycles(self) -> DataFrame:
        """Return the nodes in cycles, with one ``group`` per strongly connected component."""
        return self._named(walks.find_strongly_connected_components(self.edges))

    def components(self) -> DataFrame:
        """Return all nodes, with one ``group`` per weakly connected component."""
        return self._named(walks.components(self.nodes.select("node"), self.edges))

    def reach_estimates(self, precision_bits: int = 12) -> DataFrame:
        """Estimate each node's descendant count (``reach``), exact up to ``2 ** precision_bits``."""
        edges = walks.drop_self_loops(self.edges)
        sketches = walks.build_reachability_sketches(
            self.nodes.select("node"), edges, precision_bits
        )
        return self._named(
            sketches.selectExpr("node", "theta_sketch_estimate(seen) - 1 AS reach")
        )

    def _numbered(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        return skew_join(
            self._lookup, df.select(*self.key, *extra_cols).distinct(), self.key
        )

    def _named(self, df: DataFrame) -> DataFrame:
        return skew_join(self._lookup, df, "node").drop("node")
