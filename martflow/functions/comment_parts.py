"""Split a long report into comments. Each split point depends on the previous one."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.functions.per_value import apply_scalar_udf

_OPEN = "<details>"
_CLOSE = "</details>"
_GAP = "\n\n"


def _split_sections(body: str) -> list[str]:
    """Split into header, ``<details>`` blocks and footer, dropping any text between blocks."""
    spans, end = [], 0
    while (start := body.find(_OPEN, end)) >= 0 and (
        close := body.find(_CLOSE, start)
    ) >= 0:
        end = close + len(_CLOSE)
        spans.append((start, end))
    if not spans:
        return [body]
    blocks = (body[start:stop] for start, stop in spans)
    return list(
        filter(None, [body[: spans[0][0]].rstrip(), *blocks, body[end:].lstrip()])
    )


def _chunk_section(section: str, limit: int) -> Iterator[str]:
    """Yield chunks split at the last newline within ``limit``; longer lines are split separately."""
    start = 0
    while start < len(section):
        window = section[start : start + limit]
        if start and section[start - 1] != "\n":
            size = window.find("\n") + 1
        else:
            size = window.rfind("\n") + 1 if start + limit < len(section) else 0
        yield window[: size or limit].rstrip("\n")
        start += size or limit


def _pack_chunks(chunks: list[str], limit: int) -> Iterator[str]:
    """Greedily join consecutive chunks into comments of at most ``limit`` characters."""
    offsets = list(accumulate((len(chunk) + len(_GAP) for chunk in chunks), initial=0))
    start = 0
    while start < len(chunks):
        end = bisect_right(offsets, offsets[start] + limit + len(_GAP)) - 1
        yield _GAP.join(chunks[start:end]).rstrip()
        start = end


def cut_report(body: str, limit: int) -> list[str]:
    """Split a report into comment bodies, leaving it unchanged if only one comment is needed."""
    if len(body) <= limit:
        return [body]
    chunks = [
        chunk
        for section in _split_sections(body)
        for chunk in (
            _chunk_section(section, limit) if len(section) > limit else [section]
        )
    ]
    comments = list(_pack_chunks(chunks, limit))
    return comments if len(comments) > 1 else [body]


def split_comment_body(body: Column, limit: int) -> Column:
    """Apply ``cut_report`` to get an array column. Only oversized bodies are sent to Python."""
    oversized = F.when(F.length(body) > limit, body)
    return F.coalesce(
        apply_scalar_udf(cut_report, oversized, "array<string>", limit=limit),
        F.array(body),
    )
