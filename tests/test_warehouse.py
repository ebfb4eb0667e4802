"""Tests for warehouse table overwrites, merges, batch replays and interrupted writes."""

from __future__ import annotations

import shutil

import pytest
from pyspark.errors import SparkRuntimeException

from martflow.sources import warehouse as warehouse_module
from martflow.sources.files import finished_folders
from martflow.sources.warehouse import Warehouse
from tests.helpers import assert_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key int, value string")


def test_replace_overwrites_existing_rows(warehouse, frame):
    previous_df = warehouse.table("t").replace(frame((1, "old"), (2, "old")))
    warehouse.table("t").replace(frame((1, "new")))
    assert_rows(warehouse.read("t"), [(1, "new")])
    assert previous_df.count() == 2


def test_failed_write_leaves_previous_version_readable(spark, warehouse, frame):
    warehouse.table("t").replace(frame((1, "old")))
    failing_df = spark.range(9).selectExpr(
        "int(id) key", "IF(id = 8, raise_error('x'), 'new') value"
    )
    with pytest.raises(SparkRuntimeException):
        warehouse.table("t").replace(failing_df)
    assert_rows(warehouse.read("t"), [(1, "old")])
    assert_rows(warehouse.table("t").replace(frame((2, "retry"))), [(2, "retry")])


def test_reading_missing_table_raises(warehouse):
    assert not warehouse.table("t").exists()
    with pytest.raises(FileNotFoundError):
        warehouse.read("t")


def test_append_is_idempotent_per_batch_id(warehouse, frame):
    table = warehouse.table("t")
    table.append(frame((1, "a")), 0)
    table.append(frame((1, "a")), 1)
    assert_rows(table.append(frame((9, "replayed")), 1), [(1, "a")])
    assert_rows(table.read(), [(1, "a")] * 2)


def test_duplicate_commits_of_same_version_are_read_once(warehouse, frame):
    table = warehouse.table("t")
    table.append(frame((1, "a")), 0)
    shutil.copytree(table.locations()[0], f"{table.locations()[0]}0")
    assert_rows(table.read(), [(1, "a")])


def test_read_skips_superseded_versions(warehouse, frame, monkeypatch):
    table, visited_folders = warehouse.table("t"), []
    table.replace(frame((1, "a")))
    (initial_path,) = table.locations()
    for version in range(1, 40):
        shutil.copytree(initial_path, f"{table.path}/{version:09d}-full-copy")
    table.append(frame((2, "b")), 0)

    def spy_committed_folders(*args):
        for name in finished_folders(*args):
            visited_folders.append(name)
            yield name

    monkeypatch.setattr(warehouse_module, "finished_folders", spy_committed_folders)
    assert_rows(table.read(), [(1, "a"), (2, "b")])
    assert len(visited_folders) == 3


@pytest.mark.parametrize("max_increments", [16, 1])
def test_merge_upserts_and_deletes_by_key(
    warehouse, frame, monkeypatch, max_increments
):
    monkeypatch.setattr(warehouse_module, "MAX_INCREMENTS", max_increments)
    table = warehouse.table("t", keys=["key"])
    table.merge(
        frame((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e"), (5, "stays"))
    )
    table.merge(
        frame((1, "f"), (None, "g"), (4, "h"), (4, "h")),
        retired=frame((1, ""), (2, "")),
    )
    table.merge(frame((2, "back")), batch=7, retired=frame((3, ""), (3, "")))
    table.merge(frame((2, "replayed")), batch=7)
    expected = [(1, "f"), (2, "back"), (4, "h"), (4, "h"), (5, "stays"), (None, "g")]
    assert_rows(warehouse.read("t"), expected)
    assert len(table.locations()) <= max_increments + 1
