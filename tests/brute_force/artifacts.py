"""Reference implementations of the jobs that process deployed manifests and catalogs."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

from tests.brute_force import common
from tests.brute_force.common import field, group_by_key, nodes_of
from tests.helpers import read_table


def _read_valid_artifacts(folder) -> list:
    rows = sorted(
        read_table(folder, "artifacts"), key=lambda a: (a.published_at, a.artifact_id)
    )
    return [row for row in rows if None not in map(nodes_of, row[3:])]


def _artifacts_by_project(folder) -> dict:
    return group_by_key(
        _read_valid_artifacts(folder), lambda artifact: artifact.project
    )


def artifact_publish(folder):
    histories = _artifacts_by_project(folder)
    for project, total in Counter(
        row.project for row in read_table(folder, "artifacts")
    ).items():
        valid_artifacts = histories[project]
        latest_stats = [
            (a.artifact_id, *(len(nodes_of(text)) for text in a[3:]))
            for a in valid_artifacts[-1:]
        ]
        yield project, *(latest_stats or [[None] * 3])[0], len(
            valid_artifacts[:-1]
        ), total - len(valid_artifacts)


def _resolve_nodes(folder, json_column: str) -> dict:
    """Map each node id to its selected artifact, that artifact's node definition and the copy count."""
    latest_artifacts = [
        history[-1] for history in _artifacts_by_project(folder).values()
    ]
    candidates = [
        (node_id, node_id.split(".")[1:2] == [a.project], a.published_at, a, node)
        for a in latest_artifacts
        for node_id, node in nodes_of(getattr(a, json_column)).items()
    ]
    return {
        node_id: (*max(c)[3:], len(c))
        for node_id, c in group_by_key(candidates, lambda c: c[0]).items()
    }


def _columns(node) -> dict:
    return field(node, "columns", dict) or {}


def _access_by_node(folder) -> dict:
    return {row[0]: row[6] for row in manifest_merge(folder)}


def manifest_merge(folder):
    for node_id, (artifact, node, copy_count) in _resolve_nodes(
        folder, "manifest_json"
    ).items():
        field_names = ("resource_type", "name", "original_file_path", "access")
        values = (field(node, name, str) for name in field_names)
        yield node_id, artifact.project, artifact.artifact_id, *values, copy_count


def catalog_merge(folder):
    for node_id, (artifact, node, _) in _resolve_nodes(folder, "catalog_json").items():
        for name, c in _columns(node).items():
            yield node_id, name, field(c, "type", str), field(
                c, "index", int
            ), artifact.artifact_id


def catalog_drift(folder):
    def get_column_types(artifact) -> dict:
        nodes = nodes_of(artifact.catalog_json).items()
        return {
            (k, n): field(c, "type", str)
            for k, v in nodes
            for n, c in _columns(v).items()
        }

    for project, history in _artifacts_by_project(folder).items():
        for older, newer in pairwise(history):
            old_types = get_column_types(older)
            new_types = get_column_types(newer)
            old_nodes = nodes_of(older.manifest_json)
            for key in dict(old_types.items() ^ new_types.items()):
                drift = (
                    "added"
                    if key not in old_types
                    else "retyped" if key in new_types else "removed"
                )
                is_public = field(old_nodes.get(key[0]), "access", str) == "public"
                yield newer[0], *key, project, older[0], drift, old_types.get(
                    key
                ), new_types.get(key), is_public


def access_violations(folder):
    access = _access_by_node(folder)
    for parent, children in common.model_adjacency(folder).items():
        for child in children:
            projects = common.project(parent), common.project(child)
            if projects[0] != projects[1] and access.get(parent) != "public":
                reason = "not_public" if parent in access else "unknown_node"
                yield parent, child, *projects, access.get(parent), reason


def check_coverage(folder):
    graph = common.model_adjacency(folder)
    nodes = [
        (node_id, resolved[1])
        for node_id, resolved in _resolve_nodes(folder, "manifest_json").items()
    ]
    nodes_by_type = group_by_key(
        nodes, lambda pair: field(pair[1], "resource_type", str)
    )
    tests_by_node = group_by_key(
        dict(nodes_by_type["test"]).values(), lambda t: field(t, "attached_node", str)
    )
    for node_id, model in nodes_by_type["model"]:
        tests_by_type = group_by_key(
            tests_by_node[node_id],
            lambda test: field(test.get("test_metadata"), "name", str),
        )
        unique_columns, not_null_columns = (
            [field(test, "column_name", str) for test in tests_by_type[k]]
            for k in ("unique", "not_null")
        )
        has_primary_key = bool(set(unique_columns) & set(not_null_columns) - {None})
        dependent_count = len(graph[node_id] - {node_id})
        yield node_id, field(model, "access", str), len(unique_columns), len(
            not_null_columns
        ), has_primary_key, dependent_count


def unused_columns(folder):
    graph = common.column_adjacency(folder)
    access = _access_by_node(folder)
    for model, name, data_type, *_ in catalog_merge(folder):
        column = model, name
        if all(
            access.get(m) != "public"
            for m, _ in [column, *common.shortest_distances(graph, column)]
        ):
            yield model, name, data_type, len(graph[column] - {column})
