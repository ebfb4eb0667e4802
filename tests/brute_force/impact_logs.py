"""Reference implementations of the impact log jobs, processing one tool call at a time."""

from __future__ import annotations

import json
import re

from tests.brute_force import changes, common
from tests.brute_force.common import field, group_by_key
from tests.helpers import read_table

# Name kind -> (name keys in nested objects, top-level list keys, name keys in those lists' items).
NAME_KEYS_BY_KIND = {
    "model": (
        ("unique_id", "model", "model_name", "node", "name"),
        ("impacted_models", "downstream_models", "models", "downstream_nodes"),
        ("unique_id", "name", "model"),
    ),
    "column": (
        ("column", "column_name", "target_column", "source_column"),
        ("impacted_columns", "downstream_columns", "columns"),
        ("name", "column", "column_name"),
    ),
}
JSON_CANDIDATE_PATTERNS = {
    "whole": r"\S(.*\S)?",
    "braces": r"\{.*\}",
    "brackets": r"\[.*\]",
}


def calls(folder) -> set:
    return set(read_table(folder, "tool_outputs"))


def extract_json_payload(call) -> tuple:
    output = call.stdout if call.exit_code == 0 and call.stdout else ""
    for source, pattern in JSON_CANDIDATE_PATTERNS.items():
        match = re.search(pattern, output, re.DOTALL)
        if (
            match
            and match[0][0] in "{["
            and common.parse_strict_json(match[0]) is not None
        ):
            return source, (
                match[0] if match[0][0] == "{" else '{"result":' + match[0] + "}"
            )
    return None, None


def _payload(call) -> dict:
    return json.loads(extract_json_payload(call)[1] or "{}")


def _non_blank_strings(values) -> set:
    return {value.strip() for value in values if isinstance(value, str)} - {""}


def items(call) -> list[tuple]:
    entries = field(_payload(call), "affected_items", list) or []
    return [
        (
            model,
            sorted(
                _non_blank_strings(
                    sum(
                        (
                            field(entry, "columns", list) or []
                            for entry in model_entries
                        ),
                        [],
                    )
                )
            ),
            min(
                {field(entry, "depth", int) for entry in model_entries} - {None},
                default=None,
            ),
        )
        for model, model_entries in group_by_key(
            entries, lambda entry: field(entry, "model", str)
        ).items()
        if _non_blank_strings([model])
    ]


def _flatten_json(value) -> list:
    children = (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, list) else []
    )
    return sum(map(_flatten_json, children), [value])


def _first_truthy_field(value, field_names: str):
    if not isinstance(value, dict):
        return value
    return ([value[name] for name in field_names if value.get(name)] + [None])[0]


def names(call, kind: str) -> list:
    nested_keys, list_keys, item_keys = NAME_KEYS_BY_KIND[kind]
    payload = _payload(call)
    arrays = [value for value in _flatten_json(payload) if isinstance(value, list)]
    candidates = [
        _first_truthy_field(o, nested_keys)
        for a in arrays
        if all(type(o) is dict for o in a)
        for o in a
    ]
    candidates += [
        _first_truthy_field(o, item_keys)
        for key in list_keys
        for o in field(payload, key, list) or []
    ]
    affected_names = [
        [model] if kind == "model" else columns for model, columns, _ in items(call)
    ]
    return sorted(_non_blank_strings(candidates).union(*affected_names))


def outcome(call) -> str:
    conditions = {
        "failed": call.exit_code != 0,
        "unparsed": extract_json_payload(call)[1] is None,
        "impact": names(call, "model") or names(call, "column"),
        "none": True,
    }
    return next(filter(conditions.get, conditions))


def json_recover(folder):
    return [
        (call.output_id, call.exit_code == 0, *extract_json_payload(call))
        for call in calls(folder)
    ]


def affected_items(folder):
    for call in calls(folder):
        for model, columns, depth in items(call):
            yield call.output_id, model, ",".join(columns), len(columns), depth


def impact_names(folder):
    for call in calls(folder):
        yield from (
            (call.output_id, kind, name)
            for kind in NAME_KEYS_BY_KIND
            for name in names(call, kind)
        )


def impact_detail(folder):
    for call in calls(folder):
        ranked_items = sorted(
            items(call), key=lambda i: (2**64 if i[2] is None else i[2], i[0])
        )
        for rank, (model, columns, depth) in enumerate(ranked_items, start=1):
            project_and_name = (
                model.split(".")[1:3] if model.count(".") > 1 else ["", model]
            )
            url = f"https://lineage.example/index.html?model={model}&children=all&parents=all"
            url += "".join(f"&column={name}&focus=true" for name in columns[:1])
            depth_label = str(depth).replace("None", "unknown")
            yield call.output_id, rank, model, *project_and_name, ", ".join(
                columns
            ), depth_label, url


def impact_assessment(folder):
    for call in calls(folder):
        models = names(call, "model")
        counts = len(models), len(names(call, "column"))
        error = None if call.exit_code == 0 else (call.stderr or "").strip()
        yield call[0], outcome(call), *counts, ", ".join(models[:20]), len(
            models[20:]
        ), error


def impact_summary(folder):
    calls_by_model = group_by_key(
        calls(folder), lambda call: (call.change_id, call.unique_id)
    )
    for change_id, path, model, *_ in changes.model_lookup(folder):
        model_calls = calls_by_model[change_id, model]
        models, columns = (
            {name for call in model_calls for name in names(call, k)}
            for k in NAME_KEYS_BY_KIND
        )
        yield change_id, path, model, *map(
            len, (model_calls, models, common.reported_projects(models), columns)
        )


def logged_impact_drift(folder):
    graph = common.model_adjacency(folder)
    for call in calls(folder):
        if call.request_columns is None and extract_json_payload(call)[1]:
            logged_depths = {model: depth for model, _, depth in items(call)}
            current_depths = common.shortest_distances(graph, call.unique_id)
            shared_models = logged_depths.keys() & current_depths.keys()
            depth_mismatches = [
                model
                for model in shared_models
                if logged_depths[model] not in (None, current_depths[model])
            ]
            model_groups = (
                shared_models,
                logged_depths.keys() - shared_models,
                current_depths.keys() - shared_models,
                depth_mismatches,
            )
            yield call.output_id, call.unique_id, *map(len, model_groups)


def daily_outcomes(folder):
    grouped_calls = group_by_key(
        calls(folder), lambda c: (c.logged_at and c.logged_at.date(), outcome(c))
    )
    for key, group in grouped_calls.items():
        model_counts = [len(names(call, "model")) for call in group]
        yield *key, len(model_counts), sum(model_counts), max(model_counts)
