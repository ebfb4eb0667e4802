"""Reference implementations of run validation, SELECT parsing, change classification and impact."""

from __future__ import annotations

import functools
from collections import Counter
from dataclasses import dataclass
from datetime import timedelta
from itertools import combinations
from string import ascii_lowercase

from martflow.plans import changes_sql
from tests.brute_force import common
from tests.brute_force.common import shortest_distances, field, group_by_key
from tests.helpers import read_table, run_sql

CHANGE_TYPES = [
    "undetermined",
    "other_sql_only",
    "columns_only",
    "both (columns + other SQL)",
]


def _top_level_positions(sql: str) -> list[int]:
    """Return character positions outside quotes and parentheses, using a stack of open delimiters."""
    positions, stack = [], []
    for pos, character in enumerate(sql):
        innermost = stack[-1] if stack else None
        if not stack:
            positions.append(pos)
        if innermost == "\\" or character == {"(": ")"}.get(innermost, innermost):
            stack.pop()
        elif character in ("('\"`" if innermost in (None, "(") else "\\"):
            stack.append(character)
    return positions


def _is_identifier(text: str) -> bool:
    return text[0] in ascii_lowercase + "_" and all(
        c.isalnum() or c in "_$" for c in text
    )


@functools.cache
def select_list(sql: str | None):
    sql = sql or ""
    positions = _top_level_positions(sql)
    padded = f" {sql} "

    def find_keyword(keyword: str) -> list[int]:
        matches = [
            pos for pos in positions if sql[pos : pos + len(keyword)].lower() == keyword
        ]
        return [
            pos
            for pos in matches
            if not any(padded[pos + n].isalnum() for n in (0, len(keyword) + 1))
        ]

    start = max(find_keyword("select"), default=len(sql))
    end = min((pos for pos in find_keyword("from") if pos > start), default=None)
    if end is None:
        return None
    boundaries = [
        start + 5,
        *(pos for pos in positions if start < pos < end and sql[pos] == ","),
        end,
    ]
    expressions = [
        " ".join(sql[a + 1 : b].lower().split())
        for a, b in zip(boundaries, boundaries[1:])
    ]
    columns = {
        next(filter(_is_identifier, (expr[n:] for n in range(len(expr)))), expr): expr
        for expr in filter(None, expressions)
    }
    first_line = len(sql[:start].split("\n"))
    last_line = len(sql[:end].split("\n")) - 1
    return (first_line, max(first_line, last_line), columns) if columns else None


def select_columns(folder):
    for row in set(read_table(folder, "file_snapshots")):
        if row.file_path.endswith(".sql") and (parsed := select_list(row.content)):
            yield from (
                (*row[:3], *column, *parsed[:2]) for column in parsed[2].items()
            )


def run_validation(folder):
    for run in read_table(folder, "change_runs"):
        if run.pr_number is None or {run.project, run.base_sha, run.head_sha} & {
            None,
            "",
        }:
            yield run.change_id, "missing_settings", 2
        elif run.manifest_json is None:
            yield run.change_id, "manifest_missing", 2
        elif not isinstance(common.parse_strict_json(run.manifest_json), dict):
            yield run.change_id, "manifest_unreadable", 1
        else:
            yield run.change_id, None, 0


def accepted_runs(folder) -> set:
    return {
        change_id for change_id, error, _ in run_validation(folder) if error is None
    }


def manifest_nodes(folder):
    for run in read_table(folder, "change_runs"):
        for position, (node_id, node) in enumerate(
            (common.nodes_of(run.manifest_json) or {}).items(), 1
        ):
            field_names = ("resource_type", "name", "original_file_path")
            yield run.change_id, node_id, position, *(
                field(node, name, str) for name in field_names
            )


@dataclass
class ChangedFile:
    key: tuple
    changes: dict
    regions: list
    change_type: str
    node: tuple

    def named(self, change_kind: str) -> list:
        return sorted(
            name for name in self.changes if self.changes[name] == change_kind
        )

    def lists(self) -> list:
        return [
            self.named(change_kind) for change_kind in ("added", "removed", "modified")
        ]


def _region(parsed_select, hunk_ranges) -> tuple:
    select_lines = (
        range(parsed_select[0], parsed_select[1] + 1) if parsed_select else range(0)
    )
    overlaps = [
        (sum(line in hunk for line in select_lines), len(hunk)) for hunk in hunk_ranges
    ]
    changed_inside = any(n for n, _ in overlaps)
    changed_outside = any(n < size for n, size in overlaps)
    return (
        *(parsed_select[:2] if parsed_select else (None, None)),
        changed_inside,
        changed_outside,
    )


@functools.cache
def files(folder) -> list[ChangedFile]:
    hunks = group_by_key(
        run_sql(folder, changes_sql.DIFF_HUNKS)[1], lambda h: (h[0], h[1], h[3])
    )
    nodes = group_by_key(
        manifest_nodes(folder), lambda node: (node[0], node[3], node[5])
    )
    changed_files = []
    for change_id, path, *contents in run_sql(folder, changes_sql.CHANGED_MODEL_FILES)[
        1
    ]:
        select_lists = list(map(select_list, contents))
        base_columns, head_columns = (
            parsed[2] if parsed else {} for parsed in select_lists
        )
        changes = {
            name: (
                "added"
                if name not in base_columns
                else "removed" if name not in head_columns else "modified"
            )
            for name, _ in base_columns.items() ^ head_columns.items()
        }
        regions = [
            (
                side,
                *_region(
                    parsed,
                    [range(h[4], h[5] + 1) for h in hunks[change_id, path, side]],
                ),
            )
            for side, parsed in zip(("base", "head"), select_lists)
        ]
        type_index = 2 * any([changes, *(r[3] for r in regions)]) + any(
            r[4] for r in regions
        )
        stem = path.split("/")[-1].removesuffix(".sql")
        matches = [
            (node[1], node[4] or stem, True) for node in nodes[change_id, "model", path]
        ]
        node = [*matches, (f"model.unknown.{stem}", stem, False)][0]
        changed_files.append(
            ChangedFile(
                (change_id, path), changes, regions, CHANGE_TYPES[type_index], node
            )
        )
    return changed_files


def column_diff(folder):
    return [(*file.key, *map(",".join, file.lists())) for file in files(folder)]


def change_regions(folder):
    return [(*file.key, *region) for file in files(folder) for region in file.regions]


def change_classification(folder):
    return [
        (*file.key, file.change_type, *map(len, file.lists())) for file in files(folder)
    ]


def model_lookup(folder):
    return [(*file.key, *file.node) for file in files(folder)]


def impact_requests(folder):
    requests = []
    for file in files(folder):
        (change_id, path), (model, name, _) = file.key, file.node
        scopes = [("columns", ",".join(sorted(file.changes)))] if file.changes else []
        if file.change_type != "columns_only" or not scopes:
            scopes.append(("model", ""))
        requests += [
            (change_id, "|".join((model, *scope)), path, name, model, *scope)
            for scope in scopes
        ]
    return list(map(min, group_by_key(requests, lambda request: request[:2]).values()))


def _known_models(folder) -> set:
    return {node_id for row in read_table(folder, "model_edges") for node_id in row[1:]}


def _find_cross_model_dependents(graph, model: str, column_names) -> dict:
    distances = shortest_distances(graph, *((model, name) for name in column_names))
    return {column: depth for column, depth in distances.items() if column[0] != model}


def change_impact_report(folder):
    model_graph = common.model_adjacency(folder)
    column_graph = common.column_adjacency(folder)
    known_models = _known_models(folder)
    accepted_ids = accepted_runs(folder)
    requests = group_by_key(
        impact_requests(folder), lambda request: (request[0], request[4])
    )
    for file in (file for file in files(folder) if file.key[0] in accepted_ids):
        model, impacts = file.node[0], []
        model_requests = requests[file.key[0], model]
        for *_, mode, column_names in model_requests if model in known_models else []:
            if mode == "model":
                impacts += [
                    (node, None, depth)
                    for node, depth in shortest_distances(model_graph, model).items()
                ]
            else:
                impacts += [
                    (*c, d)
                    for c, d in _find_cross_model_dependents(
                        column_graph, model, column_names.split(",")
                    ).items()
                ]
        model_ids, column_names, depths = (
            map(set, zip(*impacts)) if impacts else (set(), set(), set())
        )
        impact_counts = map(
            len, (model_ids, common.reported_projects(model_ids), column_names - {None})
        )
        request_counts = len(model_requests), len(model_requests) * (
            model not in known_models
        )
        yield *file.key, model, file.change_type, *request_counts, *impact_counts, max(
            depths, default=None
        )


def run_summary(folder):
    known_models = _known_models(folder)
    file_counts = Counter(
        row[0] for row in run_sql(folder, changes_sql.CHANGED_FILES)[1]
    )
    model_counts = Counter(file.key[0] for file in files(folder))
    request_counts = Counter(
        (request[0], request[4] in known_models) for request in impact_requests(folder)
    )
    for change_id in accepted_runs(folder):
        succeeded = request_counts[change_id, True]
        failed = request_counts[change_id, False]
        yield change_id, file_counts[change_id], model_counts[change_id], model_counts[
            change_id
        ], succeeded + failed, succeeded, failed


def breaking_changes(folder):
    graph = common.column_adjacency(folder)
    for file in files(folder):
        for name in file.named("removed"):
            broken_columns = _find_cross_model_dependents(graph, file.node[0], [name])
            models = {model for model, _ in broken_columns}
            other_projects = set(map(common.project, models)) - {
                common.project(file.node[0])
            }
            yield *file.key, name, file.node[0], *map(
                len, (broken_columns, models, other_projects)
            ), bool(broken_columns)


def change_rebuild_plan(folder):
    graph = common.model_adjacency(folder)
    changed_models = {
        (file.key[0], file.node[0]) for file in files(folder) if file.node[2]
    }
    rebuild_targets = [
        (change_id, node, depth)
        for change_id, model in changed_models
        for node, depth in (shortest_distances(graph, model) | {model: 0}).items()
    ]
    return [
        (*min(rows), len(rows))
        for rows in group_by_key(rebuild_targets, lambda row: row[:2]).values()
    ]


def _runs_by_pull_request(folder, change_ids=None) -> list[list]:
    """Group runs by pull request, each group ordered from oldest to latest."""
    runs = sorted(
        read_table(folder, "change_runs"), key=lambda r: (r.started_at, r.change_id)
    )
    runs = [
        run
        for run in runs
        if None not in run[1:3] and (change_ids is None or run[0] in change_ids)
    ]
    return list(group_by_key(runs, lambda run: run[1:3]).values())


def column_churn(folder):
    files_by_run = group_by_key(files(folder), lambda file: file.key[0])
    edits = [
        (run.project, file.key[1], name, change_kind, run.started_at.date())
        for *_, run in _runs_by_pull_request(folder)
        for file in files_by_run[run.change_id]
        for name, change_kind in file.changes.items()
    ]
    edits_by_column = group_by_key(edits, lambda edit: edit[:3])
    for key, rows in edits_by_column.items():
        change_counts = [
            [row[3] for row in rows].count(change_kind)
            for change_kind in ("added", "removed", "modified")
        ]
        higher_churn_count = sum(
            other[0] == key[0] and len(edits_by_column[other]) > len(rows)
            for other in edits_by_column
        )
        yield *key, *change_counts, len(rows), max(
            row[4] for row in rows
        ), higher_churn_count + 1


def concurrent_changes(folder):
    files_by_run = group_by_key(files(folder), lambda file: file.key[0])
    latest_runs = sorted(
        (runs[-1] for runs in _runs_by_pull_request(folder)),
        key=lambda run: run.pr_number,
    )
    for left, right in combinations(latest_runs, 2):
        if left.project == right.project and abs(
            left.started_at - right.started_at
        ) <= timedelta(7):
            shared_column_counts = [
                len(a.changes.keys() & b.changes.keys())
                for a in files_by_run[left.change_id]
                for b in files_by_run[right.change_id]
                if a.key[1] == b.key[1]
            ]
            if shared_column_counts:
                yield left.project, left.pr_number, right.pr_number, len(
                    shared_column_counts
                ), sum(shared_column_counts)


def pull_request_summaries(folder):
    type_counts = Counter((file.key[0], file.change_type) for file in files(folder))
    for runs in _runs_by_pull_request(folder, accepted_runs(folder)):
        latest_run = runs[-1]
        yield *latest_run[1:3], len(runs), latest_run[0], *(
            type_counts[latest_run[0], CHANGE_TYPES[n]] for n in (2, 1, 3, 0)
        )
