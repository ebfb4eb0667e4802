"""Parse the output of impact analysis tools into typed columns.

Tools mix log lines with arbitrarily nested JSON, so no fixed schema applies. These helpers only
extract and flatten the JSON; merging and counting are done in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column

from martflow.functions.json_documents import decode, get_typed_member
from martflow.functions.per_value import apply_scalar_udf

# Keys that hold a model or column name in any list of objects, in priority order.
RECORD_NAME_KEYS = {
    "model": ("unique_id", "model", "model_name", "node", "name"),
    "column": ("column", "column_name", "target_column", "source_column"),
}
# Keys of the top-level model and column lists, followed by the name keys of their items.
NAME_LIST_KEYS = {
    "model": ("impacted_models", "downstream_models", "models", "downstream_nodes"),
    "column": ("impacted_columns", "downstream_columns", "columns"),
}
LIST_ITEM_NAME_KEYS = {
    "model": ("unique_id", "name", "model"),
    "column": ("name", "column", "column_name"),
}


def _find_json(output: str) -> tuple[str, str, dict | list] | None:
    candidates = {
        "whole": output.strip(),
        "braces": output[output.find("{") : output.rfind("}") + 1],
        "brackets": output[output.find("[") : output.rfind("]") + 1],
    }
    attempts = ((strategy, text, decode(text)) for strategy, text in candidates.items())
    return next(
        (attempt for attempt in attempts if type(attempt[2]) in (dict, list)), None
    )


def _recover_payload(output: str) -> tuple[str, str] | None:
    if (match := _find_json(output)) is None:
        return None
    strategy, text, value = match
    return strategy, text if type(value) is dict else f'{{"result":{text}}}'


def _clean_names(values) -> list[str]:
    return [name for value in values if type(value) is str and (name := value.strip())]


def _get_first_truthy(record: dict, keys: Sequence[str]):
    return next(filter(None, map(record.get, keys)), None)


def _iter_records(root) -> Iterator[dict]:
    """Yield the items of every list that contains only objects, at any depth."""
    stack = [root]
    while stack:
        value = stack.pop()
        if type(value) is dict:
            stack.extend(value.values())
        elif type(value) is list:
            stack.extend(value)
            if set(map(type, value)) == {dict}:
                yield from value


def _read_report(output: str) -> tuple | None:
    if (match := _find_json(output)) is None:
        return None
    root = match[2]
    entries = [
        (
            entry["model"],
            _clean_names(get_typed_member(entry, "columns", list) or ()),
            get_typed_member(entry, "depth", int),
        )
        for entry in get_typed_member(root, "affected_items", list) or ()
        if (get_typed_member(entry, "model", str) or "").strip()
    ]
    records = list(_iter_records(root))

    def extract_names(kind: str) -> list[str]:
        items = [
            item
            for key in NAME_LIST_KEYS[kind]
            for item in get_typed_member(root, key, list) or ()
        ]
        return _clean_names(
            [_get_first_truthy(record, RECORD_NAME_KEYS[kind]) for record in records]
            + [
                (
                    _get_first_truthy(i, LIST_ITEM_NAME_KEYS[kind])
                    if type(i) is dict
                    else i
                )
                for i in items
            ]
        )

    return entries, extract_names("model"), extract_names("column")


def recover_payload(output: Column) -> Column:
    """Extract a JSON object or array, trying the full text, outer braces, then outer brackets.

    Returns ``recovered_from`` and the verbatim ``payload``, with arrays wrapped under ``result``.
    """
    return apply_scalar_udf(
        _recover_payload, output, "struct<recovered_from string, payload string>"
    )


def parse_report(output: Column) -> Column:
    """Extract the payload's valid ``entries`` and other referenced ``models`` and ``columns``.

    Returns null if the output contains no payload. Duplicates are preserved.
    """
    entries_ddl = "array<struct<model string, columns array<string>, depth bigint>>"
    schema = (
        f"struct<entries {entries_ddl}, models array<string>, columns array<string>>"
    )
    return apply_scalar_udf(_read_report, output, schema)
