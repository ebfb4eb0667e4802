"""Render a review run's impact report as Markdown.

Each text fragment is built as a separate row with a sort key. Rows are concatenated only after
pagination, so a whole report never has to fit in a single value.
"""

from __future__ import annotations

from string import Formatter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.node_ids import LINEAGE_BASE_URL, lineage_url
from martflow.operators import impact_logs
from martflow.operators.change_impact import TRACE_KEY, ImpactAnalysis
from martflow.operators.changes import COLUMN_CHANGES, FILE_KEY
from martflow.operators.comments import COMMENT_LIMIT, REPORT_MARKER
from martflow.operators.impact_logs import IMPACT_COUNTS, RUN_MODEL_KEY, PREVIEW_SIZE
from martflow.operators.joins import fan_out_join, skew_join, union_all
from martflow.operators.ranking import add_running_total
from martflow.session import checkpoint

# Target page size in characters. The first section that starts past it begins a new page.
PAGE_SIZE = 4_000_000

_TOTALS_TEMPLATE = f"""{REPORT_MARKER}
## Model change impact

- Files changed: {{changed_files}}
- Model files changed: {{model_files}}
- Impact traces: {{calls}}
"""
_NO_CHANGES_MESSAGE = "This push changes no model file."
_SUMMARY_HEADER = """\
| Model file | Kind of change | Models reached | Projects reached | Columns reached |
| --- | --- | ---: | ---: | ---: |"""
_SUMMARY_ROW = "| {file_path} | {change_type} | {impacted_models} | {impacted_projects} | {impacted_columns} |"
_SECTION_START = """
<details>
<summary>{file_path} (models: {impacted_models}, projects: {impacted_projects}, \
columns: {impacted_columns})</summary>

- Model: [{model_name}](<{link}>), {unique_id}
- Kind of change: {change_type}"""
_SECTION_END = "\n</details>"
_CALL_TEMPLATE = "\n**Trace of {subject}:** {verdict}"
_ITEMS_HEADER = "\n| Project | Model | Columns | Depth |\n| --- | --- | --- | ---: |"
_ITEM_ROW = "| {project_name} | [{model_name}](<{lineage_url}>) | {columns_affected} | {depth_label} |"

# Fragment sort key: report part, file, position in the file's section, call and line in the call.
_SORT_COLUMNS = ["part", "file_path", "place", "call", "line"]
_CALL_KEY = [*RUN_MODEL_KEY, "call"]
_PART_TOTALS, _PART_SUMMARY, _PART_SECTIONS = range(3)
_PLACE_START, _PLACE_CALLS, _PLACE_END = range(3)

# Escaped so that a name or error message cannot terminate a table cell, link or section.
_ESCAPES = {"<": "&lt;", ">": "&gt;", "|": "&#124;", "[": "&#91;", "]": "&#93;"}


class Findings(NamedTuple):
    """Input data for a report, either computed from the lineage or parsed from logs.

    ``files`` holds the analysed model files with their ``calls`` and impact counts. ``calls`` has
    one row per run, ``unique_id`` and ``call``, with ``request_columns``, ``outcome``,
    ``error_text`` and ``has_items``; calls without items list only names, in ``models`` and
    ``columns``. ``items`` holds each call's affected ``model``, ``columns`` and ``depth``.
    """

    files: DataFrame
    calls: DataFrame
    items: DataFrame


def findings_from_logs(analyses: DataFrame, reports: DataFrame) -> Findings:
    """Build findings from the ``reports`` logged by a tracing tool."""
    reports = checkpoint(reports.withColumnRenamed("output_id", "call"))
    derived_cols = {
        "error_text": impact_logs.error_text(),
        "has_items": F.size("entries") > 0,
    }
    return Findings(
        checkpoint(impact_logs.summarize_impact(analyses, reports)),
        reports.withColumns(derived_cols),
        impact_logs.affected_items(reports, *_CALL_KEY),
    )


def findings_from_review(review: ImpactAnalysis, runs: DataFrame) -> Findings:
    """Build findings for the given ``runs`` from a lineage impact analysis."""
    requests = skew_join(review.requests, runs.select("change_id"), "change_id")
    requests = requests.withColumnRenamed("request_key", "call")
    # Each collected list is bounded by the number of columns in a single model.
    affected = review.traces.groupBy(*TRACE_KEY, F.col("model_id").alias("model")).agg(
        F.expr("sort_array(collect_list(column_name)) AS columns"),
        F.expr("min(depth) AS depth"),
    )
    nonempty_traces = review.traces.selectExpr(
        *TRACE_KEY, "true AS has_items"
    ).distinct()
    calls = skew_join(requests, nonempty_traces, TRACE_KEY, "left").selectExpr(
        *_CALL_KEY,
        "IF(mode = 'columns', request_columns, NULL) AS request_columns",
        "IF(success, IF(has_items, 'impact', 'none'), 'failed') AS outcome",
        "'The lineage does not know this model.' AS error_text",
        "has_items",
        *(f"CAST(NULL AS ARRAY<STRING>) AS {name}" for name in ("models", "columns")),
    )
    counts = review.summaries.selectExpr(*FILE_KEY, "requests AS calls", *IMPACT_COUNTS)
    items = fan_out_join(
        checkpoint(affected),
        requests.select("change_id", "call", *TRACE_KEY),
        TRACE_KEY,
    )
    return Findings(review.analyses.join(counts, FILE_KEY), calls, items)


def _escape_markdown(value: Column) -> Column:
    text = F.translate(value.cast("string"), "\r\n", "  ")
    for character, entity in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def _render_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder with the escaped value or column of that name."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(
                _escape_markdown(values[name] if name in values else F.col(name))
            )
    return F.concat(*parts)


def _join_lines(*lines: Column) -> Column:
    return F.concat_ws("\n", *lines).alias("text")


def _render_bullet(label: str, array_col: str, max_items: int | None = None) -> Column:
    """Render ``array_col`` as a bullet, optionally truncated to ``max_items``; null if empty."""
    size = F.size(array_col)
    preview = (
        F.col(array_col) if max_items is None else F.slice(array_col, 1, max_items)
    )
    suffix = F.when(
        size > F.size(preview), F.format_string(" and %d more", size - F.size(preview))
    )
    bullet = _render_template(
        f"- {label}: {{names}}", names=F.array_join(preview, ", ")
    )
    return F.when(size > 0, F.concat_ws("", bullet, suffix))


def _render_totals(runs: DataFrame, **dfs_to_count: DataFrame) -> DataFrame:
    totals = runs.select("change_id")
    for name, df in dfs_to_count.items():
        counts = df.groupBy("change_id").agg(F.count("*").alias(name))
        totals = totals.join(counts, "change_id", "left")
    suffix = F.when(F.col("model_files") > 0, _SUMMARY_HEADER).otherwise(
        _NO_CHANGES_MESSAGE
    )
    return totals.fillna(0).select(
        "change_id",
        F.lit(_PART_TOTALS).alias("part"),
        _join_lines(_render_template(_TOTALS_TEMPLATE), suffix),
    )


def _render_files(files: DataFrame, base_url: str) -> DataFrame:
    link = lineage_url("unique_id", F.array_min(F.map_keys("changes")), base_url)
    section_header = _join_lines(
        _render_template(_SECTION_START, link=link),
        *(_render_bullet(f"Columns {kind}", kind) for kind in COLUMN_CHANGES),
        F.when(F.size("changes") == 0, "- No output column changed."),
        F.when(F.col("calls") == 0, "- Its impact was not traced."),
    )
    fragments = (
        (_PART_SUMMARY, _PLACE_START, _join_lines(_render_template(_SUMMARY_ROW))),
        (_PART_SECTIONS, _PLACE_START, section_header),
        (_PART_SECTIONS, _PLACE_END, _join_lines(F.lit(_SECTION_END))),
    )
    structs = [
        F.struct(F.lit(part).alias("part"), F.lit(pos).alias("place"), text)
        for part, pos, text in fragments
    ]
    return files.select(*FILE_KEY, F.inline(F.array(*structs)))


def _render_calls(findings: Findings, base_url: str) -> DataFrame:
    outcome = F.col("outcome")
    has_items = F.col("has_items")
    outcome_message = (
        F.when(outcome == "failed", F.concat(F.lit("failed. "), "error_text"))
        .when(outcome == "unparsed", "its output could not be read.")
        .when(outcome == "none", "nothing lies downstream.")
        .otherwise("impact found.")
    )
    subject = F.coalesce("request_columns", F.lit("the whole model"))
    headers = findings.calls.select(
        *_CALL_KEY,
        _join_lines(
            _render_template(_CALL_TEMPLATE, subject=subject, verdict=outcome_message),
            F.when(has_items, _ITEMS_HEADER),
            F.when(~has_items, _render_bullet("Models", "models", PREVIEW_SIZE)),
            F.when(~has_items, _render_bullet("Columns", "columns")),
        ),
    )
    items = findings.items.withColumn(
        "line", F.expr("struct(depth IS NULL, depth, model)")
    )
    details = impact_logs.format_impact_detail(items, base_url)
    item_rows = details.select(
        *_CALL_KEY, "line", _join_lines(_render_template(_ITEM_ROW))
    )
    sections = findings.files.selectExpr(
        *FILE_KEY, "unique_id", f"{_PART_SECTIONS} AS part", f"{_PLACE_CALLS} AS place"
    )
    return skew_join(union_all([headers, item_rows]), sections, RUN_MODEL_KEY).drop(
        "unique_id"
    )


def render(
    runs: DataFrame,
    changed_files: DataFrame,
    findings: Findings,
    base_url: str = LINEAGE_BASE_URL,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Add each run's report: totals, a summary table and an expandable section per changed model.

    ``changed_files`` holds all files changed by the runs, not just models. The result has one row
    per run and ``page``, and each ``body`` starts with the report marker. Pages break between
    sections; a section is split between lines only if it exceeds both ``page_size`` and
    ``COMMENT_LIMIT``.
    """
    calls = skew_join(
        findings.calls, findings.files.select(*RUN_MODEL_KEY), RUN_MODEL_KEY, "semi"
    )
    totals = _render_totals(
        runs, changed_files=changed_files, model_files=findings.files, calls=calls
    )
    parts = (
        totals,
        _render_files(findings.files, base_url),
        _render_calls(findings, base_url),
    )
    fragments = checkpoint(
        skew_join(union_all(parts), runs.select("change_id"), "change_id")
    )
    size = F.length("text") + 1
    fragments_with_offsets = add_running_total(
        fragments, ["change_id"], _SORT_COLUMNS, size, "end"
    ).select(
        "change_id",
        F.expr(f"IF(part = {_PART_SECTIONS}, file_path, '') AS section"),
        (F.col("end") - size).alias("start"),
        "text",
    )
    section_start = F.when(
        F.sum(size) <= max(page_size, COMMENT_LIMIT) + 2, F.min("start")
    )
    sections = fragments_with_offsets.groupBy("change_id", "section").agg(
        section_start.alias("section_start")
    )
    pages = (
        skew_join(fragments_with_offsets, sections, ["change_id", "section"])
        .groupBy(
            "change_id", F.expr(f"coalesce(section_start, start) DIV {page_size} AS at")
        )
        .agg(F.sort_array(F.collect_list(F.struct("start", "text"))).alias("texts"))
    )
    return skew_join(runs, pages, "change_id").select(
        *runs.columns,
        F.expr("int(at + 1) AS page"),
        F.concat_ws("\n", F.when(F.col("at") > 0, REPORT_MARKER), "texts.text").alias(
            "body"
        ),
    )
