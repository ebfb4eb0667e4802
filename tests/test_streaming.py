"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

from __future__ import annotations

import shutil
from datetime import date, timedelta
from random import Random

import pytest

from martflow.plans import deployment, deployment_sql, incremental, shop_sql
from martflow.sources import warehouse as warehouse_module
from martflow.sources.schemas import RAW_TABLES
from martflow.sources.warehouse import Warehouse
from martflow.streaming import reviews, shop
from martflow.streaming import shop_sql as stream_sql
from tests.brute_force import artifacts, changes, impact_logs
from tests.helpers import (
    assert_rows,
    read_table,
    run_sql,
    settings,
    stop_at_write,
    task_metrics,
    write_file,
)

ONE_FILE_PER_TRIGGER = {"maxFilesPerTrigger": "1"}

# Maps each job to (streaming source tables, table whose write is interrupted, expected result).
STREAMING_CASES = {
    shop.stream_csv_ingest: (["csv_files"], "raw_payments", stream_sql.FILE_LEDGER),
    shop.stream_orders_mart: (
        ["raw_orders", "raw_payments"],
        "live_orders",
        shop_sql.ORDERS_MART,
    ),
    shop.stream_daily_revenue: (
        ["raw_orders"],
        "live_daily_revenue",
        shop_sql.DAILY_REVENUE,
    ),
    shop.stream_customer_tiers: (
        ["raw_payments"],
        "live_customer_tiers",
        shop_sql.CUSTOMER_TIERS,
    ),
    shop.stream_key_checks: (
        ["raw_payments"],
        "payment_findings",
        stream_sql.PAYMENT_VIOLATIONS,
    ),
    reviews.stream_change_classification: (
        ["change_runs"],
        "pull_request_summaries",
        changes.pull_request_summaries,
    ),
    reviews.stream_trace_outcomes: (
        ["tool_outputs"],
        "trace_outcomes",
        impact_logs.daily_outcomes,
    ),
    reviews.stream_manifest_merge: (
        ["artifacts"],
        "manifest_copies",
        artifacts.manifest_merge,
    ),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, shuffle_partitions="2"):
        yield


def _copy_with_empty_stream_sources(folder: str, stream_tables: list[str], tmp_path):
    """Copy the input tables, replacing each streaming source with an empty directory."""
    names = [f"{name}.parquet" for name in stream_tables]
    source = shutil.copytree(folder, tmp_path / "source", ignore=lambda *_: names)
    for name in names:
        (source / name).mkdir()
    return source


def _get_expected_rows(expected, folder: str):
    return expected(folder) if callable(expected) else run_sql(folder, expected)[1]


@pytest.mark.parametrize("job", STREAMING_CASES)
def test_stream_handles_out_of_order_rows_restarts_and_late_files(
    spark, made_up_dir, tmp_path, monkeypatch, job
):
    stream_tables, interrupted_table, expected = STREAMING_CASES[job]
    source = _copy_with_empty_stream_sources(made_up_dir, stream_tables, tmp_path)
    target = tmp_path / "target"
    monkeypatch.setattr(warehouse_module, "MAX_INCREMENTS", 1)

    def write_source_files(*parts: int) -> None:
        for name in stream_tables:
            rows = read_table(made_up_dir, name)
            Random(name).shuffle(rows)
            for part in parts:
                write_file(
                    source / f"{name}.parquet" / f"{part}.parquet", name, rows[part::4]
                )

    write_source_files(0, 1, 2)
    for write_finished in (False, True):
        with stop_at_write(interrupted_table, nth=2, finished=write_finished):
            job(spark, str(source), target, ONE_FILE_PER_TRIGGER)
    write_source_files(3)
    # The second run has no new files to process.
    for _ in range(2):
        assert_rows(
            job(spark, str(source), target, ONE_FILE_PER_TRIGGER),
            _get_expected_rows(expected, made_up_dir),
        )
    table = Warehouse(spark, target).table(interrupted_table)
    assert table.last_batch() == table.version() + 1 == 4


def test_csv_ingest_deduplicates_files_by_id(spark, made_up_dir, tmp_path):
    files = read_table(made_up_dir, "csv_files")
    for index, batch in enumerate([files[:30] + files[:9], files[20:]]):
        write_file(
            tmp_path / "csv_files.parquet" / f"{index}.parquet", "csv_files", batch
        )
    ledger_df = shop.stream_csv_ingest(
        spark, str(tmp_path), tmp_path / "target", ONE_FILE_PER_TRIGGER
    )
    assert ledger_df.count() == len(files)
    warehouse = Warehouse(spark, tmp_path / "target")
    for name, columns in RAW_TABLES.items():
        statement = f"""SELECT file_id, line_number, {", ".join(columns)}
                        FROM ({deployment_sql.LOADED_RECORDS}) WHERE table_name = '{name}'"""
        assert_rows(warehouse.read(name), run_sql(made_up_dir, statement)[1])
    rejected_rows = run_sql(made_up_dir, deployment_sql.REJECTED_LINES)[1]
    assert_rows(warehouse.read(deployment.QUARANTINE_TABLE), rejected_rows)


@pytest.mark.parametrize("job", STREAMING_CASES)
def test_stream_can_start_with_empty_source(spark, made_up_dir, tmp_path, job):
    stream_tables, _, expected = STREAMING_CASES[job]
    source = _copy_with_empty_stream_sources(made_up_dir, stream_tables, tmp_path)
    starts_with_all_customers = job is shop.stream_customer_tiers
    assert (
        job(spark, str(source), tmp_path / "target").isEmpty()
        != starts_with_all_customers
    )
    for name in stream_tables:
        write_file(
            source / f"{name}.parquet" / "all.parquet",
            name,
            read_table(made_up_dir, name),
        )
    assert_rows(
        job(spark, str(source), tmp_path / "target"),
        _get_expected_rows(expected, made_up_dir),
    )


def test_stream_appends_to_tables_after_full_load(spark, made_up_dir, tmp_path):
    for _ in range(2):
        deployment.csv_load(spark, made_up_dir, tmp_path)
    loaded_rows = Warehouse(spark, tmp_path).read("raw_orders").collect()
    shop.stream_csv_ingest(spark, made_up_dir, tmp_path)
    assert_rows(Warehouse(spark, tmp_path).read("raw_orders"), loaded_rows * 2)


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, made_up_dir, tmp_path
):
    shop.stream_key_checks(spark, made_up_dir, tmp_path)
    assert "RocksDB" in (tmp_path / "payment_findings/checkpoint/offsets/0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("stream_first", [True, False])
def test_mart_rejects_batch_ids_from_second_writer(
    spark, made_up_dir, tmp_path, stream_first
):
    def upsert(*args):
        return incremental.orders_mart_upsert(*args, batch_starts=())

    first_job, second_job = (shop.stream_orders_mart, upsert)[
        :: 1 if stream_first else -1
    ]
    first_job(spark, made_up_dir, tmp_path)
    with pytest.raises(Exception, match="needs its own"):
        second_job(spark, made_up_dir, tmp_path)


@pytest.mark.parametrize(
    "job",
    [shop.stream_orders_mart, shop.stream_daily_revenue, shop.stream_customer_tiers],
)
def test_small_micro_batch_avoids_full_state_scan(spark, tmp_path, job):
    size = 100_000
    days = [date(2024, 1, 1) + timedelta(n) for n in range(500)]
    tables = {
        "raw_customers": [(n, "a", "b") for n in range(size)],
        "raw_orders": [(n, n * 7 % size, days[n % 500], "placed") for n in range(size)],
        "raw_payments": [
            (n, n * 3 % size, "cash", "success", n, days[0]) for n in range(size)
        ],
    }
    for name, rows in tables.items():
        write_file(tmp_path / f"{name}.parquet" / "bulk.parquet", name, rows)
    job(spark, str(tmp_path), tmp_path / "target")
    for name in STREAMING_CASES[job][0]:
        write_file(
            tmp_path / f"{name}.parquet" / "late.parquet", name, [tables[name][54_321]]
        )
    with task_metrics(spark, tmp_path / "events") as tasks:
        job(spark, str(tmp_path), tmp_path / "target")
    assert 0 < sum(task["Input Metrics"]["Records Read"] for task in tasks) < size / 10
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 100
    )
