"""Shared helpers for strict JSON parsing, grouping and graph traversal."""

from __future__ import annotations

import json
from collections import defaultdict

from tests.helpers import read_table


def parse_strict_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None


def field(obj, name, expected_type):
    value = obj.get(name) if isinstance(obj, dict) else None
    overflows_int64 = type(value) is int and value not in range(-(2**63), 2**63)
    return value if type(value) is expected_type and not overflows_int64 else None


def nodes_of(text):
    return field(parse_strict_json(text), "nodes", dict)


def group_by_key(rows, key) -> defaultdict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def project(node_id: str) -> str:
    return f"{node_id}.".split(".")[1]


def reported_projects(node_ids) -> set:
    return {project(node_id).strip() for node_id in node_ids} - {""}


def build_adjacency(edges) -> defaultdict:
    graph = defaultdict(set)
    for parent, child in edges:
        graph[parent].add(child)
    return graph


def model_adjacency(folder):
    return build_adjacency(
        row[1:] for row in read_table(folder, "model_edges") if None not in row
    )


def column_adjacency(folder):
    rows = read_table(folder, "column_edges")
    return build_adjacency((row[1:3], row[3:]) for row in rows if None not in row)


def shortest_distances(graph, *start_nodes) -> dict:
    """Return the minimum hop count from any start node to every other reachable node, using BFS."""
    distances, frontier, depth = {}, set(start_nodes), 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier = {
            child for node in frontier for child in graph.get(node, ())
        } - distances.keys()
        depth += 1
    return {node: depth for node, depth in distances.items() if depth}
