"""Tests that task count scales with input size while rows per task stay bounded."""

from __future__ import annotations

import pytest

from martflow import session
from martflow.plans import analytics, learning, shop
from tests.helpers import task_metrics

JOBS = [
    learning.customer_value_forecast,
    shop.materialize_view,
    analytics.cohort_retention,
    analytics.customer_tier_history,
]


def _write_shop_tables(spark, folder, num_orders: int) -> str:
    date_expr = "date_add(DATE '2025-01-01', int(pmod(hash(id), 365)))"
    tables = {
        "raw_customers": f"id, 'a' first_name, 'b' last_name FROM range({num_orders // 4})",
        "raw_orders": f"id, id DIV 4 user_id, {date_expr} order_date, 'new' status FROM range({num_orders})",
        "raw_payments": (
            "id, id orderid, 'coupon' paymentmethod, 'success' status, id % 9000 amount, "
            f"{date_expr} created FROM range({num_orders})"
        ),
    }
    for name, select_body in tables.items():
        spark.sql(f"SELECT {select_body}").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def shops(spark, tmp_path_factory):
    return [
        _write_shop_tables(spark, tmp_path_factory.mktemp("shop"), n)
        for n in (50_000, 250_000)
    ]


@pytest.mark.parametrize("job", JOBS)
def test_5x_input_does_not_double_max_task_size(
    spark, shops, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(session, "TASK_BYTES", 128 << 10)
    max_rows = []
    for index, folder in enumerate(shops):
        new_session = spark.newSession()
        new_session.conf.set(
            "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
        )
        with task_metrics(spark, tmp_path / str(index)) as tasks:
            job(new_session, folder).write.format("noop").mode("append").save()
        max_rows.append(
            max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        )
    assert max_rows[1] < 2 * max_rows[0]


def test_tune_partitions_skips_small_inputs_and_preserves_user_partition_size(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    original_conf = new_session.conf.getAll
    session.tune_partitions(new_session, session.TASK_BYTES)
    assert new_session.conf.getAll == original_conf
    for num_tasks in (500, 50):
        session.tune_partitions(new_session, num_tasks * session.TASK_BYTES)
    assert new_session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert (
        new_session.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        )
        == "1000"
    )
