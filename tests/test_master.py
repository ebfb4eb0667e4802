"""Tests for the persisted master lineage: publishing, interrupted writes and push reviews."""

from __future__ import annotations

import json

import pytest

from martflow import cli, project
from martflow.plans import reports
from martflow.sources import artifact_folder
from martflow.sources.artifact_folder import read_artifacts, write_artifacts
from martflow.sources.warehouse import Warehouse
from tests.helpers import assert_rows, write_tables
from tests.odd_tables import REPORT_MARKER
from tests.test_reports import (
    KPI,
    NOON,
    PAY,
    SALE,
    _make_column_change_tables,
    _make_run,
)


def _make_manifest(node_id: str, parent_id: str) -> dict:
    return {
        "nodes": {
            node_id: {"resource_type": "model", "depends_on": {"nodes": [parent_id]}}
        }
    }


def test_reviews_selected_pull_request_against_merged_projects(spark, tmp_path):
    artifacts_dir = str(tmp_path / "exchange")
    target_dir = str(tmp_path / "target")
    write_artifacts(
        spark, artifacts_dir, "shop", _make_manifest(SALE, PAY), {"nodes": {}}
    )
    write_artifacts(
        spark, artifacts_dir, "bi", _make_manifest(KPI, SALE), {"nodes": {}}
    )
    exports_dir = write_tables(
        tmp_path / "exports", column_edges=_make_column_change_tables()["column_edges"]
    )
    assert (
        cli.main(
            [
                "merge",
                "--artifacts",
                artifacts_dir,
                "--data",
                exports_dir,
                "--target",
                target_dir,
            ]
        )
        == 0
    )

    push_tables = {"change_runs": [_make_run(1), (2, "shop", 8, *_make_run(2)[3:])]}
    posted_comments = [(n, "shop", n, "posted", NOON, REPORT_MARKER) for n in (7, 8)]
    tables = (
        _make_column_change_tables(1, 2)
        | push_tables
        | {"model_edges": [], "column_edges": []}
    )
    input_dir = write_tables(
        tmp_path / "pushes", **tables, review_comments=posted_comments
    )
    filter_args = ["--pull-requests", "shop#7"]
    assert (
        cli.main(["comment", "--data", input_dir, "--target", target_dir, *filter_args])
        == 0
    )
    warehouse = Warehouse(spark, target_dir)
    affected_df = reports.ReportStore(warehouse).affected()
    assert_rows(
        affected_df.select("change_id", "model_id", "column_name", "depth"),
        [(1, SALE, "total", 1), (1, KPI, "total", 2)],
    )
    bodies_by_id = dict(
        reports.comment_store(warehouse).read().select("comment_id", "body").collect()
    )
    assert "| bi | [kpi]" in bodies_by_id.pop(7) and bodies_by_id == {8: REPORT_MARKER}


def test_interrupted_write_preserves_previous_manifest_and_catalog(
    spark, tmp_path, monkeypatch
):
    write_artifacts(spark, str(tmp_path), "shop", {"version": 1}, {"version": 1})
    original_write_text = artifact_folder.write_text

    def fail_on_catalog_write(session, path: str, text: str) -> None:
        if path.endswith("catalog.json"):
            raise InterruptedError
        original_write_text(session, path, text)

    monkeypatch.setattr(artifact_folder, "write_text", fail_on_catalog_write)
    with pytest.raises(InterruptedError):
        write_artifacts(spark, str(tmp_path), "shop", {"version": 2}, {"version": 2})
    (artifact,) = read_artifacts(spark, str(tmp_path)).collect()
    assert (
        json.loads(artifact.manifest_json)
        == json.loads(artifact.catalog_json)
        == {"version": 1}
    )
