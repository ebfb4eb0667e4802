"""Reference implementations of greedy report splitting and review comment upserts."""

from __future__ import annotations

import re
from itertools import zip_longest

from tests.brute_force.common import group_by_key
from tests.helpers import read_table
from tests.odd_tables import REPORT_MARKER


def _pieces(section: str, max_length: int) -> list[str]:
    if len(section) <= max_length:
        return [section]
    chunks = [""]
    for line in re.findall(r"[^\n]*\n|[^\n]+", section):
        if len(chunks[-1]) + len(line) > max_length:
            chunks.append("")
        chunks[-1] += line
    return [
        piece.rstrip("\n")
        for chunk in chunks
        for piece in re.findall(f"(?s).{{1,{max_length}}}", chunk)
    ]


def split_body(body: str, max_length: int) -> list[str]:
    segments = re.split(r"(?s)(<details>.*?</details>)", body)
    sections = (
        [segments[0].rstrip(), *segments[1::2], segments[-1].lstrip()]
        if segments[1:]
        else segments
    )
    parts = []
    for piece in (
        piece
        for section in sections
        if section
        for piece in _pieces(section, max_length)
    ):
        fits = parts and len(f"{parts[-1]}\n\n{piece}") <= max_length
        parts.append(f"{parts.pop()}\n\n{piece}" if fits else piece)
    return (
        [body]
        if len(body) <= max_length or len(parts) == 1
        else list(map(str.rstrip, parts))
    )


def add_part_markers(parts: list[str]) -> list[str]:
    header = f"{REPORT_MARKER}\n<!-- model-change-report-part:{{}}/{len(parts)} -->\n\n"
    numbered_parts = [
        header.format(number) + part for number, part in enumerate(parts, start=1)
    ]
    return numbered_parts if len(parts) > 1 else parts


def build_comment_parts(body: str) -> list[str]:
    return add_part_markers(split_body(body, 60000))


def _read_queued_reports(folder) -> list:
    rows = read_table(folder, "review_comments")
    return [row for row in rows if row.status == "queued" and row.body is not None]


def report_comment_split(folder):
    for report in _read_queued_reports(folder):
        bodies = build_comment_parts(report.body)
        yield from (
            (report.comment_id, n, len(bodies), b)
            for n, b in enumerate(bodies, start=1)
        )


def read_posted_comments(folder) -> dict:
    def sort_key(comment) -> tuple:
        part_numbers = re.findall(
            r"<!-- model-change-report-part:([0-9]+)/[0-9]+ -->", comment.body
        )
        return int([*part_numbers, 1][0]), comment.comment_id

    rows = read_table(folder, "review_comments")
    posted_comments = [
        row
        for row in rows
        if row.status == "posted" and REPORT_MARKER in (row.body or "")
    ]
    return group_by_key(sorted(posted_comments, key=sort_key), lambda row: row[1:3])


def report_comment_upsert(folder):
    comments_by_pr = read_posted_comments(folder)
    for pr_key, reports in group_by_key(
        _read_queued_reports(folder), lambda row: row[1:3]
    ).items():
        latest_report = max(reports, key=lambda row: (row.created_at, row.comment_id))
        for part_number, (existing, body) in enumerate(
            zip_longest(
                comments_by_pr[pr_key], build_comment_parts(latest_report.body)
            ),
            start=1,
        ):
            action = (
                "create" if existing is None else "delete" if body is None else "update"
            )
            yield *pr_key, part_number, action, existing and existing.comment_id, body
