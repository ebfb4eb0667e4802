"""Parse manifest and catalog JSON into typed columns.

Spark's JSON functions accept trailing text, coerce numbers to strings and either keep or reject
duplicate keys. Validation requires standards-compliant parsing, so each document is decoded with
Python's parser and returned as arrays for Spark to explode and join.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column

from martflow.functions.per_value import apply_scalar_udf

# Matches an escaped backslash, surrogate pair or lone surrogate (captured; invalid in UTF-8).
_ESCAPES = re.compile(r"\\(?:\\|u(?i:d[89ab]..\\ud[c-f]..|(d[89a-f][0-9a-f]{2})))")
# Matches a bracket, or a whole string literal so that brackets inside it are skipped.
_BRACKETS = re.compile(
    r'"(?:[^"\\]++|\\.)*+"?|(?P<opening>[\[{])|(?P<closing>[\]}])', re.DOTALL
)


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not standard JSON")


def _parse_number(digits: str) -> int | float:
    return int(digits) if len(digits) <= 20 else float(digits)


def _decode_flat(fragments: list[str], children: list):
    """Decode the joined fragments, replacing ``NaN`` placeholders with ``children`` in order."""
    children.reverse()
    return json.loads(
        "".join(fragments),
        parse_constant=lambda constant: (
            children.pop() if children else _reject_constant(constant)
        ),
        parse_int=_parse_number,
    )


def _decode_iteratively(text: str):
    """Decode one array or object at a time, innermost first, to avoid recursion."""
    stack, offset = [([], [])], 0
    for match in _BRACKETS.finditer(text):
        if match["opening"]:
            stack[-1][0].extend([text[offset : match.start()], " NaN "])
            stack.append(([], []))
            offset = match.start()
        elif match["closing"] and len(stack) > 1:
            fragments, children = stack.pop()
            stack[-1][1].append(
                _decode_flat([*fragments, text[offset : match.end()]], children)
            )
            offset = match.end()
    fragments, children = stack[-1]
    return _decode_flat([*fragments, text[offset:]], children)


def decode(text: str):
    """Decode exactly one standard JSON value of any nesting depth; return ``None`` if invalid."""
    text = _ESCAPES.sub(lambda match: r"\ufffd" if match[1] else match[0], text)
    try:
        try:
            return _decode_flat([text], [])
        except RecursionError:
            return _decode_iteratively(text)
    except ValueError:
        return None


def get_typed_member(obj, key: str, expected_type: type):
    """Return ``obj[key]`` if it is of ``expected_type``, else ``None``. Ints must fit 64 bits."""
    value = obj.get(key) if type(obj) is dict else None
    if type(value) is not expected_type or (
        expected_type is int and not -(2**63) <= value < 2**63
    ):
        return None
    return value


def _is_object(text: str) -> bool:
    return type(decode(text)) is dict


def _count_nodes(text: str) -> int | None:
    nodes = get_typed_member(decode(text), "nodes", dict)
    return None if nodes is None else len(nodes)


def _get_node_field(node, field: str) -> str | None:
    if field == "test_name":
        return get_typed_member(
            get_typed_member(node, "test_metadata", dict), "name", str
        )
    return get_typed_member(node, field, str)


def _read_manifest(text: str, fields: Sequence[str]) -> list[tuple] | None:
    manifest = decode(text)
    if type(manifest) is not dict:
        return None
    nodes = get_typed_member(manifest, "nodes", dict) or {}
    return [
        (node_id, *[_get_node_field(node, field) for field in fields])
        for node_id, node in nodes.items()
    ]


def _read_dependencies(text: str) -> list[tuple]:
    edges = []
    for node_id, node in (get_typed_member(decode(text), "nodes", dict) or {}).items():
        if get_typed_member(node, "resource_type", str) == "model":
            parents = (
                get_typed_member(
                    get_typed_member(node, "depends_on", dict), "nodes", list
                )
                or ()
            )
            edges += [
                (parent, node_id) for parent in parents if type(parent) is str
            ] or [(node_id, None)]
    return edges


def _read_catalog(text: str) -> list[tuple]:
    def read_columns(node) -> list[tuple]:
        columns = (get_typed_member(node, "columns", dict) or {}).items()
        return [
            (name, get_typed_member(c, "type", str), get_typed_member(c, "index", int))
            for name, c in columns
        ]

    nodes = get_typed_member(decode(text), "nodes", dict) or {}
    return [(node_id, read_columns(node)) for node_id, node in nodes.items()]


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one standard JSON object."""
    return apply_scalar_udf(_is_object, text, "boolean")


def node_count(text: Column | str) -> Column:
    """Count the entries in a document's ``nodes`` object; null if there is no such object."""
    return apply_scalar_udf(_count_nodes, text, "bigint")


def manifest_entries(text: Column | str, fields: Sequence[str]) -> Column:
    """Return a manifest's nodes in document order, or null if the text is not one JSON object.

    Each node has its ``unique_id`` and the requested ``fields``, which are null unless they are
    JSON strings. The ``test_name`` field is read from the node's ``test_metadata.name``.
    """
    fields_ddl = ", ".join(f"{name} string" for name in ("unique_id", *fields))
    return apply_scalar_udf(
        _read_manifest, text, f"array<struct<{fields_ddl}>>", fields=tuple(fields)
    )


def manifest_edges(text: Column | str) -> Column:
    """Return model dependency edges. A model with no inputs is a parent with a null child."""
    return apply_scalar_udf(
        _read_dependencies, text, "array<struct<parent_id string, child_id string>>"
    )


def catalog_entries(text: Column | str) -> Column:
    """Return a catalog's nodes, each with its ``unique_id`` and ``columns``."""
    columns_ddl = "array<struct<column_name string, data_type string, ordinal bigint>>"
    return apply_scalar_udf(
        _read_catalog, text, f"array<struct<unique_id string, columns {columns_ddl}>>"
    )
