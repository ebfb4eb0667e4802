"""End-to-end tests for impact reports: lineage tracing, storage, rendering, posting and reruns."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from martflow.operators import comments, rendering, runs
from martflow.plans import artifacts, changes, impact_logs, lineage, reports
from martflow.sources.tables import Sources
from martflow.sources.warehouse import Warehouse
from tests.brute_force import changes as plain_changes
from tests.brute_force import comments as plain_comments
from tests.brute_force import impact_logs as plain_logs
from tests.brute_force.common import group_by_key
from tests.helpers import assert_rows, read_table, stop_at_write, write_tables
from tests.odd_tables import REPORT_MARKER

NOON = datetime(2025, 1, 6, 12)
LATER = datetime(2025, 1, 7)
PATH = "models/pay.sql"
PAY = "model.shop.pay"
SALE = "model.shop.sale"
KPI = "model.bi.kpi"
BASE_SQL = "select\n  id,\n  cents as amount\nfrom {{ source('raw', 'pay') }}\n"
HEAD_SQL = BASE_SQL.replace("cents", "cents / 100")


def _serialize_nodes(nodes: dict) -> str:
    return json.dumps({"nodes": nodes})


def _model(name: str) -> dict:
    return {
        "resource_type": "model",
        "name": name,
        "original_file_path": f"models/{name}.sql",
    }


def _make_run(number: int, head_sha: str = "b") -> tuple:
    manifest = _serialize_nodes({PAY: _model("pay"), f"{SALE}.v2": _model("sale")})
    return number, "shop", 7, "a", head_sha, NOON, manifest


def _make_column_change_tables(*change_ids: int) -> dict:
    """Build input tables for runs that modify ``pay.amount``, which feeds two downstream models."""
    sides = {"base": BASE_SQL, "head": HEAD_SQL}
    return {
        "change_runs": list(map(_make_run, change_ids)),
        "file_snapshots": [
            (n, s, PATH, "100644", sides[s]) for n in change_ids for s in sides
        ],
        "file_diffs": [(n, PATH, "@@ -3 +3 @@") for n in change_ids],
        "model_edges": [("shop", PAY, SALE), ("bi", SALE, KPI)],
        "column_edges": [
            ("shop", PAY, "amount", SALE, "total"),
            ("bi", SALE, "total", KPI, "total"),
        ],
    }


def test_reprocessing_run_replaces_only_its_report(spark, tmp_path):
    target = tmp_path / "target"
    summary = reports.change_impact_report(
        spark, write_tables(tmp_path, **_make_column_change_tables(1, 2)), target
    )
    expected = [(n, PATH, PAY, "columns_only", 1, 0, 2, 2, 1, 2) for n in (1, 2)]
    assert_rows(summary, expected)

    invalid_run_tables = _make_column_change_tables(2) | {
        "change_runs": [_make_run(2, head_sha="")]
    }
    reports.change_impact_report(
        spark, write_tables(tmp_path / "again", **invalid_run_tables), target
    )
    store = reports.ReportStore(Warehouse(spark, target))
    assert_rows(store.summaries.read(), expected[:1])
    assert_rows(store.refused_runs.read(), [(2, "missing_settings", 2)])
    assert_rows(store.column_changes.read(), [(1, PATH, "amount", "modified")])
    assert_rows(
        store.affected().select(
            "change_id", "request_columns", "model_id", "column_name", "depth"
        ),
        [(1, "amount", SALE, "total", 1), (1, "amount", KPI, "total", 2)],
    )


def test_run_summary_is_written_as_json(spark, tmp_path):
    reports.run_summary(
        spark,
        write_tables(tmp_path, **_make_column_change_tables(1)),
        tmp_path / "target",
    )
    summary_json = "".join(
        path.read_text() for path in (tmp_path / "target").rglob("*.json")
    )
    assert json.loads(summary_json) == {
        "change_id": 1,
        "changed_files": 1,
        "changed_model_files": 1,
        "analyzed_models": 1,
        "blast_radius_requests": 1,
        "blast_radius_success": 1,
        "blast_radius_failed": 0,
    }


def test_extracts_payload_and_names_from_deeply_nested_json(spark, tmp_path):
    nested_json = '{"a":' * 50_000 + json.dumps([{"model": KPI}]) + "}" * 50_000
    folder = write_tables(
        tmp_path, tool_outputs=[(1, 1, PAY, None, 0, nested_json, None, NOON)]
    )
    assert_rows(
        impact_logs.json_recover(spark, folder), [(1, True, "whole", nested_json)]
    )
    assert_rows(impact_logs.impact_names(spark, folder), [(1, "model", KPI)])


def test_report_renders_as_markdown(spark, tmp_path):
    # Synthetic tool logs; the error text deliberately injects a closing tag to test escaping.
    payload = json.dumps(
        {"affected_items": [{"model": KPI, "columns": ["total"], "depth": 2}]}
    )
    outputs = [
        (1, 1, PAY, "amount", 0, payload, None, NOON),
        (2, 1, PAY, None, 0, '{"models": ["m|n"]}', None, NOON),
        (3, 1, PAY, None, 1, "", "bad\n</details>", NOON),
    ]
    folder = write_tables(
        tmp_path, **_make_column_change_tables(1), tool_outputs=outputs
    )
    link = "https://lineage.example/index.html?model={}&children=all&parents=all"
    link += "&column={}&focus=true"
    expected_body = f"""{REPORT_MARKER}
## Model change impact

- Files changed: 1
- Model files changed: 1
- Impact traces: 3

| Model file | Kind of change | Models reached | Projects reached | Columns reached |
| --- | --- | ---: | ---: | ---: |
| models/pay.sql | columns_only | 2 | 1 | 1 |

<details>
<summary>models/pay.sql (models: 2, projects: 1, columns: 1)</summary>

- Model: [pay](<{link.format(PAY, "amount")}>), model.shop.pay
- Kind of change: columns_only
- Columns modified: amount

**Trace of amount:** impact found.

| Project | Model | Columns | Depth |
| --- | --- | --- | ---: |
| bi | [kpi](<{link.format(KPI, "total")}>) | total | 2 |

**Trace of the whole model:** impact found.
- Models: m&#124;n

**Trace of the whole model:** failed. bad &lt;/details&gt;

</details>"""
    assert_rows(
        reports.report_comment_render(spark, folder), [(1, "shop", 7, 1, expected_body)]
    )


def test_accepted_runs_render_one_row_and_section_per_changed_model(spark, data_dir):
    rendered = reports.report_comment_render(spark, data_dir).collect()
    assert_rows(
        [row[:1] for row in rendered], zip(plain_changes.accepted_runs(data_dir))
    )
    change_types = {
        row[:2]: row[2] for row in plain_changes.change_classification(data_dir)
    }
    summaries = group_by_key(
        sorted(plain_logs.impact_summary(data_dir)), lambda row: row[0]
    )
    for report in rendered:
        files = summaries[report.change_id]
        table = [
            "| {} | {} | {} | {} | {} |".format(f[1], change_types[f[:2]], *f[4:])
            for f in files
        ]
        assert report.body.startswith(REPORT_MARKER) and "\n".join(table) in report.body
        assert (
            report.body.count("<details>")
            == report.body.count("</details>")
            == len(files)
        )
        trace_count = sum({file[2]: file[3] for file in files}.values())
        assert f"- Impact traces: {trace_count}\n" in report.body


def test_concatenated_pages_match_unpaginated_report(spark, made_up_dir):
    accepted_runs_df = runs.filter_accepted_runs(
        Sources(spark, made_up_dir).read("change_runs")
    ).select("change_id")
    findings = rendering.findings_from_logs(
        changes.analyses(spark, made_up_dir),
        impact_logs.read_logged_reports(spark, made_up_dir),
    )
    changed_files_df = changes.changed_files(spark, made_up_dir)
    pages = rendering.render(
        accepted_runs_df, changed_files_df, findings, page_size=200
    ).collect()
    pages_by_run = group_by_key(sorted(pages), lambda page: page.change_id)
    assert len(pages) > len(pages_by_run)
    for page in pages:
        assert page.body.startswith(REPORT_MARKER)
        assert page.body.count("<details>") == page.body.count("</details>")
    for report in reports.report_comment_render(spark, made_up_dir).collect():
        bodies = (
            page.body.removeprefix(REPORT_MARKER)
            for page in pages_by_run[report.change_id]
        )
        assert REPORT_MARKER + "".join(bodies) == report.body


def test_comment_parts_are_numbered_sequentially_across_pages(spark):
    pages = [("a", 1, 2, "three\nfour"), ("a", 1, 1, "one\ntwo"), ("a", 2, 1, "short")]
    pages_df = spark.createDataFrame(
        pages, "project string, pr_number int, page int, body string"
    )
    expected_parts = plain_comments.add_part_markers(["one", "two", "three", "four"])
    assert_rows(
        comments.split_pages(pages_df, limit=6).select(
            "pr_number", "part_index", "body"
        ),
        [(2, 1, "short"), *((1, *part) for part in enumerate(expected_parts, start=1))],
    )


def test_push_replaces_existing_report_with_traced_impact(spark, tmp_path):
    bodies = ["hi", REPORT_MARKER, REPORT_MARKER]
    existing_comments = [
        (i, "shop", 7, "posted", NOON, body) for i, body in enumerate(bodies)
    ]
    folder = write_tables(
        tmp_path, **_make_column_change_tables(1, 2), review_comments=existing_comments
    )
    update, delete = sorted(
        reports.change_impact_comment(spark, folder, tmp_path / "t").collect()
    )
    assert (update[2:5], delete[2:]) == ((1, "update", 1), (2, "delete", 2, None))
    rows = [line.split(" | ") for line in update.body.splitlines() if "](<" in line]
    assert [(row[0], *row[2:]) for row in rows[1:]] == [
        ("| shop", "total", "1 |"),
        ("| bi", "total", "2 |"),
    ]
    stored_df = reports.comment_store(Warehouse(spark, tmp_path / "t")).read()
    assert_rows(stored_df.select("comment_id", "body"), [(0, "hi"), (1, update.body)])


def test_posts_impact_of_latest_push_to_each_pull_request(spark, data_dir):
    actions = sorted(
        reports.change_impact_comment(spark, data_dir).dropna(subset="body").collect()
    )
    actions_by_pr = group_by_key(actions, lambda action: action[:2])
    files_by_run = group_by_key(
        plain_changes.change_impact_report(data_dir), lambda row: row[0]
    )
    latest_run_by_pr = {
        row[:2]: row[3] for row in plain_changes.pull_request_summaries(data_dir)
    }
    assert actions_by_pr.keys() == latest_run_by_pr.keys()
    for pr_key, change_id in latest_run_by_pr.items():
        text = "\n".join(action.body for action in actions_by_pr[pr_key])
        for _, path, _, change_type, _, _, *counts, _ in files_by_run[change_id]:
            assert (
                "| {} | {} | {} | {} | {} |".format(path, change_type, *counts) in text
            )
        assert text.count("**Trace of") == sum(
            file[4] for file in files_by_run[change_id]
        )
        assert text.count(":** failed.") == sum(
            file[5] for file in files_by_run[change_id]
        )


def test_comment_upsert_is_idempotent_across_reruns_and_interruptions(
    spark, made_up_dir, tmp_path
):
    actions = list(plain_comments.report_comment_upsert(made_up_dir))
    affected_ids = {action[4] for action in actions}
    posted = [
        row
        for row in read_table(made_up_dir, "review_comments")
        if row.status == "posted"
    ]
    expected = [
        (*row[1:3], row.body) for row in posted if row.comment_id not in affected_ids
    ]
    expected += [
        (*action[:2], action[5]) for action in actions if action[3] != "delete"
    ]

    with stop_at_write("posted_comments", nth=2):
        reports.report_comment_upsert(spark, made_up_dir, tmp_path)
    assert_rows(reports.report_comment_upsert(spark, made_up_dir, tmp_path), actions)
    store = reports.comment_store(Warehouse(spark, tmp_path))
    stored_rows = store.read().collect()
    assert_rows(
        [(row.project, row.pr_number, row.body) for row in stored_rows], expected
    )
    assert len({row.comment_id for row in stored_rows}) == len(stored_rows)

    rerun_df = reports.report_comment_upsert(spark, made_up_dir, tmp_path)
    assert {row.action for row in rerun_df.collect()} == {"update"}
    assert_rows(store.read(), stored_rows)


def test_comment_upsert_updates_new_comments_without_restoring_deleted_ones(
    spark, tmp_path
):
    def upsert(name: str, *rows):
        folder = write_tables(tmp_path / name, review_comments=rows)
        actions_df = reports.report_comment_upsert(spark, folder, tmp_path / "target")
        return actions_df.select("action", "comment_id").collect()

    def make_comment(comment_id: int, pr_number: int, status: str) -> tuple:
        return comment_id, "shop", pr_number, status, NOON, REPORT_MARKER

    initial_rows = (
        make_comment(1, 7, "posted"),
        make_comment(2, 7, "posted"),
        make_comment(3, 7, "queued"),
    )
    assert_rows(upsert("first", *initial_rows), [("update", 1), ("delete", 2)])
    new_rows = make_comment(4, 8, "posted"), make_comment(5, 8, "queued")
    assert_rows(
        upsert("second", *initial_rows, *new_rows), [("update", 1), ("update", 4)]
    )


def test_publish_replaces_only_older_artifacts_of_same_project(spark, tmp_path):
    def publish(name: str, *deployments) -> None:
        rows = [
            (artifact_id, project, ts, text, text)
            for artifact_id, project, ts, text in deployments
        ]
        folder = write_tables(tmp_path / name, artifacts=rows)
        artifacts.artifact_publish(spark, folder, tmp_path / "target")

    old = ' {"nodes":  {}}\n'
    new = _serialize_nodes({PAY: {}})
    publish("first", (1, "a", NOON, old), (2, "b", LATER, old), (3, "c", NOON, old))
    for name in ("second", "second again"):
        publish(
            name, (4, "a", LATER, new), (5, "b", NOON, new), (6, "c", LATER, new[:-1])
        )
    stored_df = artifacts.artifact_store(Warehouse(spark, tmp_path / "target")).read()
    assert_rows(
        stored_df.drop("published_at"),
        [("a", 4, new, new), ("b", 2, old, old), ("c", 3, old, old)],
    )


@pytest.fixture
def proposed_code(tmp_path):
    head_sql = {
        "pay": "select id, cents / 100 as amount from {{ source('raw', 'pay') }}",
        "sale": "select amount, day, p.gone from {{ ref('pay') }} p, {{ ref('core', 'days') }} d",
        "copy": "with days as (select * from {{ ref('core', 'days') }}) select * from days",
        "top": "select day from {{ ref('sale') }}",
    }
    catalog = _serialize_nodes(
        {"model.core.days": {"columns": {"DAY": {}, "week": {}}}}
    )
    return write_tables(
        tmp_path,
        change_runs=[_make_run(1)],
        file_snapshots=[
            (1, "head", f"models/{n}.sql", "100644", head_sql[n]) for n in head_sql
        ]
        * 2,
        artifacts=[(1, "core", NOON, _serialize_nodes({}), catalog)],
    )


def test_column_lineage_is_derived_from_head_sql(spark, proposed_code):
    lineage_df = lineage.column_lineage_from_sql(spark, proposed_code)
    assert_rows(
        lineage_df.drop("change_id", "file_path", "problem"),
        [
            ("source.shop.raw.pay", "id", PAY, "id", False),
            ("source.shop.raw.pay", "cents", PAY, "amount", False),
            (PAY, "amount", f"{SALE}.v2", "amount", True),
            (PAY, "gone", f"{SALE}.v2", "gone", False),
            ("model.core.days", "day", f"{SALE}.v2", "day", True),
            ("model.core.days", "day", "model.unknown.copy", "day", True),
            ("model.core.days", "week", "model.unknown.copy", "week", True),
            (f"{SALE}.v2", "day", "model.unknown.top", "day", True),
        ],
    )


def test_star_expansion_prefers_head_sql_over_deployed_columns(spark, tmp_path):
    head_sql = {
        "a": "select id, 1 as added from {{ source('raw', 't') }}",
        "b": "select * from {{ ref('a') }}",
        "c": "select * except (id) from {{ ref('b') }}",
        "d": "select * from {{ ref('c') }}",
        "e": "select gone, {{ made_up_macro() }} as m from {{ ref('a') }}",
        "f": "select * from {{ ref('missing') }}",
        "g": "select 1 as one",
        "h": None,
    }
    manifest = _serialize_nodes(
        {f"model.shop.{name}": _model(name) for name in head_sql}
    )
    catalog = _serialize_nodes(
        {f"model.shop.{name}": {"columns": {"id": {}, "gone": {}}} for name in "ab"}
    )
    folder = write_tables(
        tmp_path,
        change_runs=[(*_make_run(1)[:-1], manifest)],
        file_snapshots=[
            (1, "head", f"models/{n}.sql", "100644", head_sql[n]) for n in head_sql
        ],
        artifacts=[(1, "shop", NOON, manifest, catalog)],
    )
    actual = [
        (
            row.child_id[-1],
            row.child_column,
            row.problem or row.parent_id[-1],
            row.confirmed,
        )
        for row in lineage.column_lineage_from_sql(spark, folder).collect()
    ]
    edges = [("a", "id", "t", False), ("b", "id", "a", True), ("e", "gone", "a", False)]
    edges += [(child, "added", parent, True) for parent, child in ("ab", "bc", "cd")]
    problems = [
        ("e", "m", "macro"),
        ("f", "*", "unknown_input"),
        ("g", "*", "no_inputs"),
    ]
    assert_rows(
        actual,
        [*edges, *((*row, False) for row in [*problems, ("h", "*", "no_select")])],
    )


def test_lineage_of_unchanged_models_matches_exported_edges(spark, sample_dir):
    changed_file_keys = {file.key for file in plain_changes.files(sample_dir)}
    edges = {
        row[1:] for row in read_table(sample_dir, "column_edges") if None not in row
    }
    edges_by_child = group_by_key(edges, lambda edge: edge[2])
    actual = {
        row[2:6]
        for row in lineage.column_lineage_from_sql(spark, sample_dir).collect()
        if row[:2] not in changed_file_keys and row.child_id in edges_by_child
    }
    expected = {
        edge for model in {edge[2] for edge in actual} for edge in edges_by_child[model]
    }
    assert len(actual & expected) >= 0.9 * max(len(actual), len(expected))
