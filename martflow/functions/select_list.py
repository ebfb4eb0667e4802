"""Extract the final select list from a model's SQL.

Model files are templates and often not valid SQL, so they are not fully parsed. A single regex
finds the relevant tokens, and only parenthesis depth is tracked in Python. SQL comments are not
recognised, and underscores count as word boundaries, so ``valid_from`` ends the select list.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column

from martflow.functions.per_value import apply_scalar_udf

# The lookahead lets the search skip most characters without trying every alternative.
_TOKENS = re.compile(
    r"""(?=['"`(),sSfF]) (?:
      '(?:[^'\\]++|\\.)*+'? | "(?:[^"\\]++|\\.)*+"? | `(?:[^`\\]++|\\.)*+`?
    | (?P<open>\() | (?P<close>\)) | (?P<comma>,)
    | (?<![^\W_]) (?ai:(?P<select>select)|(?P<from>from)) (?![^\W_])
    )""",
    re.VERBOSE | re.DOTALL,
)
# Matches a trailing identifier against the reversed text to keep the search linear.
_REVERSED_NAME = re.compile(r"[\w$]*[a-z_]")


def _iter_top_level_tokens(sql: str) -> Iterator[re.Match]:
    """Yield the keywords and commas outside all quotes and parentheses."""
    depth = 0
    for token in _TOKENS.finditer(sql):
        if delta := {"open": 1, "close": -1}.get(token.lastgroup):
            depth = max(depth + delta, 0)
        elif token.lastgroup and not depth:
            yield token


def parse_select_item(item: str) -> tuple[str, str]:
    """Return an item's name (trailing identifier, else full text) and normalised expression."""
    expression = " ".join(item.split()).lower()
    name_match = _REVERSED_NAME.match(expression[::-1])
    return name_match[0][::-1] if name_match else expression, expression


def scan_select_list(sql: str) -> tuple[int, int, dict[str, str]] | None:
    """Return the first line, last line and named expressions of the last top-level select list."""
    tokens = list(_iter_top_level_tokens(sql))
    # Encode each token as one letter, then match the last SELECT, its commas and its FROM.
    clause = re.search(
        r"(sc*+f)[cf]*+\Z", "".join(token.lastgroup[0] for token in tokens)
    )
    if clause is None:
        return None
    tokens = tokens[slice(*clause.span(1))]
    items = (sql[left.end() : right.start()] for left, right in pairwise(tokens))
    columns = dict(parse_select_item(item) for item in items if item.strip())
    first_line, from_line = (sql.count("\n", 0, tokens[i].start()) + 1 for i in (0, -1))
    return (first_line, max(first_line, from_line - 1), columns) if columns else None


def select_list(sql: Column | str) -> Column:
    """Return ``start_line``, ``end_line`` and a ``columns`` map of name to normalised expression."""
    schema = "struct<start_line int, end_line int, columns map<string, string>>"
    return apply_scalar_udf(scan_select_list, sql, schema)
