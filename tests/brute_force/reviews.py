"""Reference implementations of the jobs that read the master metadata and lineage."""

from __future__ import annotations

from tests.brute_force import artifacts, changes, comments, common
from tests.brute_force.common import build_adjacency, shortest_distances, group_by_key
from tests.helpers import read_table


def master_refresh(folder):
    resource_types = {row[0]: row[3] for row in artifacts.manifest_merge(folder)}
    catalog_by_node = build_adjacency(
        row[:2] for row in artifacts.catalog_merge(folder)
    )
    edges = [row for row in read_table(folder, "column_edges") if None not in row]
    lineage_by_node = build_adjacency(
        endpoint for row in edges for endpoint in (row[1:3], row[3:])
    )
    known_models = changes._known_models(folder) - {None}
    for node in {
        *(key for key in resource_types if resource_types[key] == "model"),
        *catalog_by_node,
        *lineage_by_node,
        *known_models,
    }:
        catalog_columns = catalog_by_node[node]
        lineage_columns = lineage_by_node[node]
        yield node, node in resource_types, node in known_models, *map(
            len,
            (
                catalog_columns,
                lineage_columns,
                lineage_columns - catalog_columns,
                catalog_columns - lineage_columns,
            ),
        )


def pull_request_review(folder):
    model_graph = common.model_adjacency(folder)
    column_graph = common.column_adjacency(folder)
    known_models = changes._known_models(folder)
    comments_by_pr = comments.read_posted_comments(folder)
    access = {row[0]: row[6] for row in artifacts.manifest_merge(folder)}
    start_times = {
        run.change_id: run.started_at for run in read_table(folder, "change_runs")
    }
    requests = group_by_key(changes.impact_requests(folder), lambda request: request[0])
    for project, pr_number, _, change_id, *_ in changes.pull_request_summaries(folder):
        posted_comments, impacts = comments_by_pr[project, pr_number], []
        if any(
            comment.created_at >= start_times[change_id] for comment in posted_comments
        ):
            continue
        for *_, model, mode, column_names in requests[change_id]:
            if model in known_models and mode == "model":
                impacts += [
                    (node, None, depth)
                    for node, depth in shortest_distances(model_graph, model).items()
                ]
            elif model in known_models:
                dependents = changes._find_cross_model_dependents(
                    column_graph, model, column_names.split(",")
                )
                impacts += [(*column, depth) for column, depth in dependents.items()]
        row_prefix = (
            project,
            pr_number,
            change_id,
            posted_comments[0].comment_id if posted_comments else None,
        )
        for node, node_impacts in group_by_key(impacts, lambda row: row[0]).items():
            column_names = ",".join(sorted({row[1] for row in node_impacts} - {None}))
            depth = min(row[2] for row in node_impacts)
            yield *row_prefix, node, depth, column_names, access.get(
                node
            ), common.project(node) != project
        if not impacts:
            yield *row_prefix, *[None] * 5


def proposed_column_impact(folder, derived_rows):
    def normalize_edges(rows) -> list:
        return [
            ((a, b.lower()), (c, d.lower()))
            for a, b, c, d in rows
            if None not in (a, b, c, d)
        ]

    deployed_edges = normalize_edges(
        row[1:] for row in read_table(folder, "column_edges")
    )
    derived_by_run = group_by_key(derived_rows, lambda row: row[0])
    accepted_ids = changes.accepted_runs(folder)
    for (
        change_id,
        request_key,
        _,
        _,
        model,
        mode,
        column_names,
    ) in changes.impact_requests(folder):
        if mode == "columns" and change_id in accepted_ids:
            proposed_edges = normalize_edges(
                row[2:6] for row in derived_by_run[change_id]
            )
            replaced_models = {child[0] for _, child in proposed_edges}
            edge_lists = deployed_edges, proposed_edges + [
                edge for edge in deployed_edges if edge[1][0] not in replaced_models
            ]
            before, after = (
                changes._find_cross_model_dependents(
                    build_adjacency(edges), model, column_names.split(",")
                )
                for edges in edge_lists
            )
            yield from (
                (change_id, request_key, *c, before.get(c), after.get(c))
                for c in before | after
            )
