"""Graph algorithms on a DataFrame of directed edges between integer IDs, ``node`` to ``next``.

Each hop is a join followed by an aggregation, so the cost scales with the nodes reached rather
than the number of paths. Each pass runs several hops and is materialized to shared storage.
There is no depth limit: every loop runs until it converges.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.joins import BloomKeyFilter, skew_join, union_all
from martflow.session import checkpoint, materialize_to_parquet

# More hops per pass mean fewer checkpoints and fewer scans of visited nodes, but more redundant
# hops around cycles and after convergence.
HOPS_PER_PASS = 6

PATH_SEPARATOR = " > "

# Each search pass checkpoints only newly visited nodes. Compact them after this many passes.
_MAX_PIECES = 8


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse the direction of every edge."""
    return edges.selectExpr("next AS node", "node AS next")


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Drop edges from a node to itself."""
    return edges.filter("node != next")


def search(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search and return each ``node`` at its minimum ``depth``.

    If ``start_nodes`` has an ``origin`` column, each origin is searched independently. If it has
    a ``path`` column, the ``label`` of each traversed edge is appended to the path.
    """
    path_expr = f"min(concat(path, '{PATH_SEPARATOR}', label))"
    agg_exprs = {"path": path_expr} if "path" in start_nodes.columns else {}
    return search_with_hop(
        start_nodes, lambda frontier: _advance_frontier(frontier, edges, agg_exprs)
    )


def search_with_hop(
    start_nodes: DataFrame,
    hop_fn: Callable[[DataFrame], DataFrame],
    origin_cols: Sequence[str] = (),
) -> DataFrame:
    """Like ``search``, but compute each successive frontier with a custom ``hop_fn``.

    ``origin_cols`` must stay constant across hops and are used to avoid reshuffling completed origins.
    """
    keys = [name for name in start_nodes.columns if name != "path"]
    min_depth_aggs = [F.expr("min(depth) AS depth")]
    if "path" in start_nodes.columns:
        min_depth_aggs.append(F.expr("min_by(path, depth) AS path"))
    frontier, checkpoints = start_nodes, []
    for start in itertools.count(0, HOPS_PER_PASS):
        frontiers = [
            frontier,
            *[frontier := hop_fn(frontier) for _ in range(HOPS_PER_PASS)],
        ]
        reached = _union_hops(frontiers, "depth", start)
        visited = checkpoints
        is_incremental = 0 < len(checkpoints) < _MAX_PIECES
        if origin_cols and is_incremental:
            visited = [
                BloomKeyFilter(frontier.select(*origin_cols)).passed(
                    union_all(checkpoints)
                )
            ]
        min_depths = union_all([reached, *visited]).groupBy(*keys).agg(*min_depth_aggs)
        if is_incremental:
            checkpoints.append(checkpoint(min_depths.filter(f"depth > {start}")))
        else:
            checkpoints = [checkpoint(min_depths)]
        frontier = (
            checkpoints[-1].filter(f"depth = {start + HOPS_PER_PASS}").drop("depth")
        )
        if frontier.isEmpty():
            return union_all(checkpoints)


def iter_completed_searches(
    start_nodes: DataFrame, edges: DataFrame
) -> Iterator[DataFrame]:
    """Yield the ``search`` results for the origins that complete in each pass.

    Completed origins are dropped, so a caller that only aggregates never holds all reachable pairs.
    """
    frontier, pending = start_nodes, []
    for start in itertools.count(0, HOPS_PER_PASS):
        reached = _union_hops(
            [frontier, *_expand_frontiers(frontier, edges)], "depth", start
        )
        min_depths = union_all([reached, *pending]).groupBy("origin", "node")
        min_depths = checkpoint(min_depths.agg(F.min("depth").alias("depth")))
        frontier = min_depths.filter(f"depth = {start + HOPS_PER_PASS}").drop("depth")
        if frontier.isEmpty():
            yield min_depths
            return
        active_origins = frontier.select("origin").distinct()
        yield skew_join(min_depths, active_origins, "origin", "left_anti")
        pending = [skew_join(min_depths, active_origins, "origin", "left_semi")]


def layers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each node's ``layer`` (longest incoming path length); null on or downstream of a cycle.

    The set of nodes that end a walk of ``n`` edges shrinks as ``n`` grows, and a node's layer is
    the last ``n`` that includes it. Once a hop removes no nodes, the rest are reachable from cycles.
    """
    frontier, resolved = nodes, []
    for start in itertools.count(0, HOPS_PER_PASS):
        end = start + HOPS_PER_PASS
        reached = _union_hops(
            [frontier, *_expand_frontiers(frontier, edges)], "layer", start
        )
        max_layers = checkpoint(
            reached.groupBy("node").agg(F.max("layer").alias("layer"))
        )
        resolved.append(max_layers.filter(f"layer < {end}"))
        frontier = max_layers.filter(f"layer = {end}").select("node")
        if max_layers.filter(f"layer = {end - 1}").isEmpty():
            return union_all([*resolved, frontier])


def build_reachability_sketches(
    nodes: DataFrame, edges: DataFrame, precision_bits: int
) -> DataFrame:
    """Build a theta sketch (``seen``) of each node and all nodes reachable from it.

    Propagating bounded-size sketches upstream instead of node pairs makes the cost scale with the
    edge count, even when the exact result is quadratic (Boldi, Rosa and Vigna, "HyperANF", 2011).
    A node that no longer receives updates (``news``) has converged and is skipped in later passes.
    """
    reversed_edges = reverse_edges(edges)
    union_expr = f"theta_union_agg(news, {precision_bits})"
    self_sketch = F.theta_sketch_agg("node", precision_bits)
    active = nodes.groupBy("node").agg(
        self_sketch.alias("seen"), self_sketch.alias("news")
    )
    converged = []
    while True:
        frontiers = _expand_frontiers(
            active.select("node", "news"), reversed_edges, news=union_expr
        )
        merged = checkpoint(
            _union_hops([active.selectExpr("node", "seen AS news"), *frontiers], "hop")
            .groupBy("node")
            .agg(
                F.expr(f"{union_expr} AS seen"),
                F.expr(f"{union_expr} != max(IF(hop = 0, news, NULL)) AS grew"),
                F.expr(f"max(IF(hop = {HOPS_PER_PASS}, news, NULL)) AS news"),
            )
        )
        converged.append(merged.filter("news IS NULL"))
        active = merged.filter("news IS NOT NULL")
        if active.filter("grew").isEmpty():
            return union_all([*converged, active]).select("node", "seen")


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the nodes that lie on a cycle, with one ``group`` per strongly connected component.

    Each node is labelled with its minimum upstream and downstream node IDs. If they match, it is in
    that node's component. Edges between differently labelled nodes cannot lie on a cycle, so they
    are dropped and the process repeats on the remaining subgraphs (based on Orzan's colouring, 2004).
    """
    assignments = [edges.filter("node = next").selectExpr("node", "node AS group")]
    edges = _trim_acyclic_edges(drop_self_loops(edges))
    while not edges.isEmpty():
        labels = _propagate_min_labels(edges)
        labelled_edges = skew_join(edges, labels, "node")
        dst_labels = labels.toDF("next", "up", "down")
        same_label_edges = materialize_to_parquet(
            skew_join(labelled_edges, dst_labels, dst_labels.columns)
        )
        assignments.append(
            same_label_edges.filter("up = down").selectExpr("node", "up AS group")
        )
        edges = _trim_acyclic_edges(
            same_label_edges.filter("up != down").select("node", "next")
        )
    return union_all(assignments).groupBy("node").agg(F.min("group").alias("group"))


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each node a ``group`` that identifies its weakly connected component.

    Each pass contracts every node into its neighbourhood's minimum under a new random ordering, so
    the graph shrinks geometrically regardless of its diameter (Boegeholz, Brand and Todor,
    "In-database connected component analysis", 2020). On 64-bit integers ``xxhash64`` is a
    permutation, so it reorders nodes without collisions.
    """
    edges = drop_self_loops(edges)
    label_maps = [nodes.selectExpr("node", "node AS label")]
    while not edges.isEmpty():
        adjacency_expr = "stack(4, node, next, next, node, node, node, next, next)"
        adjacency = edges.selectExpr(f"{adjacency_expr} AS (node, next)")
        labels = adjacency.groupBy("node").agg(F.expr("min(xxhash64(next)) AS label"))
        labels = materialize_to_parquet(
            _expand_frontiers(
                labels, adjacency, HOPS_PER_PASS // 2, label="min(label)"
            )[-1]
        )
        label_maps.append(labels)
        labelled_edges = skew_join(
            skew_join(edges, labels, "node"), labels.toDF("next", "other"), "next"
        )
        contracted = labelled_edges.selectExpr(
            "least(label, other) AS node", "greatest(label, other) AS next"
        )
        edges = materialize_to_parquet(drop_self_loops(contracted).distinct())
    # Unwind the contractions. IDs are only unique within a level, so each group includes its level.
    groups = label_maps.pop().selectExpr(
        "node", f"struct({len(label_maps)} AS level, label) AS group"
    )
    while label_maps:
        groups = skew_join(
            label_maps.pop(), groups.toDF("label", "group"), "label", "left"
        ).selectExpr(
            "node",
            f"coalesce(group, struct({len(label_maps)} AS level, label)) AS group",
        )
    return groups


def _advance_frontier(
    frontier: DataFrame, edges: DataFrame, agg_exprs: dict[str, str]
) -> DataFrame:
    """Advance the frontier one hop, merging rows with the same keys using ``agg_exprs``."""
    keys = [name for name in frontier.columns if name not in agg_exprs]
    # Grouping by origin forces another shuffle anyway, so the join's partitions can be split.
    joined = (
        frontier.join(edges, "node")
        if "origin" in keys
        else skew_join(frontier, edges, keys)
    )
    next_keys = [F.expr("next AS node" if name == "node" else name) for name in keys]
    if not agg_exprs:
        return joined.select(*next_keys).distinct()
    return joined.groupBy(*next_keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )


def _expand_frontiers(
    frontier: DataFrame,
    edges: DataFrame,
    num_hops: int = HOPS_PER_PASS,
    **agg_exprs: str,
) -> list[DataFrame]:
    """Return the frontier after each hop. Spark computes each one once and reuses its shuffle."""
    return [
        frontier := _advance_frontier(frontier, edges, agg_exprs)
        for _ in range(num_hops)
    ]


def _union_hops(
    frontiers: Sequence[DataFrame], index_col: str, start: int = 0
) -> DataFrame:
    return union_all(
        df.selectExpr("*", f"{n} AS {index_col}")
        for n, df in enumerate(frontiers, start)
    )


def _make_bidirectional(edges: DataFrame) -> DataFrame:
    """Emit each edge and its reverse, flagged by ``forward``, to traverse both directions at once."""
    return edges.selectExpr(
        "stack(2, true, node, next, false, next, node) (forward, node, next)"
    )


def _trim_acyclic_edges(edges: DataFrame) -> DataFrame:
    """Keep edges between nodes with long inbound and outbound walks, which preserves all cycles."""
    if edges.isEmpty():
        return edges
    bidirectional = _make_bidirectional(edges)
    reached = _expand_frontiers(
        bidirectional.selectExpr("forward", "next AS node").distinct(), bidirectional
    )[-1]
    candidates = reached.groupBy("node").count().filter("count = 2").select("node")
    return materialize_to_parquet(
        skew_join(skew_join(edges, candidates, "node"), candidates.toDF("next"), "next")
    )


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Find each node's minimum upstream (``up``) and downstream (``down``) ID, including its own."""
    bidirectional = _make_bidirectional(edges)
    nodes = bidirectional.select("node").distinct()
    labels = nodes.selectExpr(
        "explode(array(true, false)) AS forward", "node", "node AS label"
    )
    frontier = labels
    while True:
        propagated = _union_hops(
            [labels, *_expand_frontiers(frontier, bidirectional, label="min(label)")],
            "hop",
        )
        min_labels = checkpoint(
            propagated.groupBy("forward", "node").agg(
                F.expr(
                    f"min(label) < min(IF(hop < {HOPS_PER_PASS}, label, NULL)) AS fresh"
                ),
                F.expr("min(label) AS label"),
            )
        )
        labels = min_labels.drop("fresh")
        frontier = min_labels.filter("fresh").drop("fresh")
        if frontier.isEmpty():
            return labels.groupBy("node").agg(
                F.expr("min(IF(forward, label, NULL)) AS up"),
                F.expr("min(IF(forward, NULL, label)) AS down"),
            )
