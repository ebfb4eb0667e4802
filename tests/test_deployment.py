"""Tests for CSV ingestion and deployment through the library API and the CLI."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from martflow import cli
from martflow.operators import csv_records
from martflow.plans import deployment, deployment_sql
from martflow.sources.csv_folder import read_folder_lines, read_seed
from martflow.sources.schemas import SCHEMAS
from martflow.sources.warehouse import Warehouse
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    settings,
    stop_at_write,
    write_tables,
)

# Synthetic test data; the last payment is deliberately invalid.
FILES = {
    "raw_customers.csv": 'id,first_name,last_name\n1,Ada,"A, ""Jr."""\n2,Bo,',
    "raw_orders.csv": "﻿ID,user_id,order_date,status\r\n1,1,2025-01-06,placed\r\n",
    "raw_payments_01.csv": (
        "id,orderid,paymentmethod,status,amount,created\n"
        "1,1,coupon,success,12050,2025-01-06\n\n2,1,cash,success,1.5,2025-01-06\n"
    ),
    "notes.csv": "not,a\ntable,here",
}


@pytest.fixture
def csv_folder(tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    for name, text in FILES.items():
        (folder / name).write_bytes(text.encode())
    return folder


@pytest.fixture
def command(spark, tmp_path):
    return lambda *args: cli.main(
        [*map(str, args), "--target", str(tmp_path / "target")]
    )


def test_csv_folder_load_writes_typed_tables_and_quarantines_invalid_rows(
    spark, csv_folder, tmp_path
):
    for _ in range(2):
        assert (
            deployment.csv_folder_load(
                spark, str(csv_folder), tmp_path / "target"
            ).count()
            == 4
        )
    warehouse = Warehouse(spark, tmp_path / "target")
    assert_rows(
        warehouse.read("raw_customers").drop("file_id"),
        [(2, 1, "Ada", 'A, "Jr."'), (3, 2, "Bo", None)],
    )
    assert_rows(
        warehouse.read("raw_orders").drop("file_id"),
        [(2, 1, 1, date(2025, 1, 6), "placed")],
    )
    assert_rows(
        warehouse.read(deployment.QUARANTINE_TABLE).drop("file_id"),
        [(4, "raw_payments", "2,1,cash,success,1.5,2025-01-06", "value")],
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        "id,first_name,last_name",
        *(f"{n},a,{'b' * (n % 40)}" for n in range(2, 900)),
    ]
    (tmp_path / "raw_customers.csv").write_text("\n".join(lines))
    with settings(spark, files_maxPartitionBytes="1000", files_openCostInBytes="1"):
        assert_rows(
            read_folder_lines(spark, str(tmp_path)).select(
                "header", "line_number", "line"
            ),
            [
                (lines[0], line_number, line)
                for line_number, line in enumerate(lines, start=1)
            ],
        )


def test_long_quoted_field_is_not_truncated(spark):
    name = 'a"' * 200_000
    content = 'id,first_name,last_name\n1,"' + name.replace('"', '""') + '",b'
    files_df = spark.createDataFrame(
        [(1, "raw_customers", None, content)], SCHEMAS["csv_files"]
    )
    records_df = csv_records.parse_records(csv_records.explode_delivery_lines(files_df))
    assert_rows(
        csv_records.get_accepted_records(records_df, "raw_customers"),
        [(1, 2, 1, name, "b")],
    )


def test_read_seed_uses_declared_or_inferred_schema(spark, csv_folder):
    path = str(csv_folder / "raw_customers.csv")
    declared_df = read_seed(spark, path, SCHEMAS["raw_customers"])
    assert_rows(declared_df, [(1, "Ada", 'A, "Jr."'), (2, "Bo", None)])
    inferred_df = read_seed(spark, str(csv_folder / "raw_orders.csv"))
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "int",
        "int",
        "date",
        "string",
    ]


def test_failed_check_skips_artifact_publishing_but_keeps_models(
    spark, command, csv_folder, tmp_path
):
    (csv_folder / "raw_customers_again.csv").write_text(FILES["raw_customers.csv"])
    assert (
        command("deploy", "--csv", csv_folder, "--artifacts", tmp_path / "exchange")
        == 1
    )
    assert not (tmp_path / "exchange").exists()
    assert Warehouse(spark, tmp_path / "target").read("customers").count() == 4
    assert command("check") == 1


def test_interrupted_deployment_completes_on_rerun(spark, made_up_dir, tmp_path):
    with stop_at_write("customers", nth=1):
        deployment.shop_deploy(spark, made_up_dir, tmp_path)
    summary_df = deployment.shop_deploy(spark, made_up_dir, tmp_path)
    assert_matches_sql(summary_df, made_up_dir, deployment_sql.DEPLOYMENT_SUMMARY)


def test_catalog_views_are_visible_across_sessions_and_reflect_rebuilds(
    spark, command, csv_folder, tmp_path
):
    def read_rollup():
        rollup_df = spark.newSession().table("shop_test.public_customer_rollup")
        return rollup_df.select("customer_tier", "customer_count")

    assert command("load", "--csv", csv_folder) == 0
    assert command("build", "--database", "shop_test") == 0
    assert command("check") == 0
    assert_rows(read_rollup(), [("vip", 1), ("new", 1)])
    other_dir = write_tables(
        tmp_path / "it's other", raw_customers=[(n, "", "") for n in range(3)]
    )
    assert command("build", "--database", "shop_test", "--data", other_dir) == 0
    assert_rows(read_rollup(), [("new", 3)])
    assert spark.table("shop_test.stg_customers").count() == 3


def test_cli_runs_and_lists_jobs(spark, command, made_up_dir, tmp_path, capsys):
    assert (
        command(
            "run", "csv_rejects", "--data", made_up_dir, "--output", tmp_path / "out"
        )
        == 0
    )
    reasons = (
        spark.read.parquet(str(tmp_path / "out"))
        .agg(F.collect_set("reason"))
        .first()[0]
    )
    assert set(reasons) == {"header", "shape", "value"}
    assert cli.main(["jobs"]) == 0
    assert "csv_rejects: List each delivered line" in capsys.readouterr().out


def test_cli_requires_target_for_jobs_that_write_tables(made_up_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "stream_orders_mart", "--data", made_up_dir])
    assert "needs --target" in capsys.readouterr().err
