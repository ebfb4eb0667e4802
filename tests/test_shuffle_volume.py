"""Tests that unmatched rows skip the shuffle, even when the other side cannot be broadcast."""

from __future__ import annotations

import pytest

from martflow.operators import cleaning, joins, marts
from martflow.plans.incremental import OrdersMart
from martflow.sources import warehouse
from tests.helpers import assert_rows, settings, task_metrics


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    with settings(
        spark, autoBroadcastJoinThreshold="-1", adaptive_autoBroadcastJoinThreshold="-1"
    ):
        yield


def _count_shuffled_rows(tasks) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


@pytest.mark.parametrize(("blocks", "most_passed"), [(1, 10_000), (1_000, 1_200)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, blocks, most_passed
):
    monkeypatch.setattr(joins, "_SIEVE_BLOCKS", blocks)
    df = spark.range(10_000).selectExpr(
        "id", "nullif(id % 3, 0) a", "string(nullif(id, 0)) b"
    )
    bloom = joins.BloomKeyFilter(df.filter("id % 10 = 0").select("a", "b"))
    passed_ids, rejected_ids = (
        [r.id for r in f(df).collect()] for f in (bloom.passed, bloom.refused)
    )
    assert (
        set(range(0, 10_000, 10)) <= set(passed_ids) and len(passed_ids) <= most_passed
    )
    assert sorted(passed_ids + rejected_ids) == list(range(10_000))
    with pytest.raises(TypeError, match="different types"):
        bloom.passed(df.selectExpr("int(a) AS a", "b"))


def test_late_payments_do_not_shuffle_entire_mart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "_SIEVED_BYTES", 0)
    orders_df = spark.range(100_000).selectExpr(
        "nullif(id % 99990, 5) order_id",
        "id customer_id",
        "date(NULL) order_date",
        "'a' status",
    )
    payments_df = orders_df.selectExpr(
        "order_id", "'coupon' AS payment_method", "1.50 AS amount"
    )
    new_orders_df = orders_df.filter("customer_id < 9")
    late_payments_df = payments_df.filter("order_id % 50 = 0")
    mart = OrdersMart(warehouse.Warehouse(spark, tmp_path / "mart"))
    mart.apply(orders_df, payments_df, 0)
    with task_metrics(spark, tmp_path / "log") as tasks:
        mart.apply(new_orders_df, late_payments_df, 1)
        actual = mart.read().drop("last_batch").collect()
    assert_rows(
        actual,
        marts.orders_mart(
            orders_df.union(new_orders_df), payments_df.union(late_payments_df)
        ),
    )
    assert _count_shuffled_rows(tasks) < 50_000


def test_validation_shuffles_valid_rows_only_to_count_keys(spark, tmp_path):
    invalid_df = spark.sql("VALUES (1L, 1L), (2L, 0L), (3L, NULL), (NULL, 4L)")
    df = spark.range(50_000).selectExpr("id", "id AS value").union(invalid_df)
    with task_metrics(spark, tmp_path / "log") as tasks:
        valid_rows, rejected_rows = (
            part.collect() for part in cleaning.split_valid_rows(df, ["id", "value"])
        )
    assert_rows(valid_rows, [(n, n) for n in range(50_000) if n != 2])
    conflicts = [(2, 0, "conflict", 1), (2, 2, "conflict", 1)]
    nulls = [(3, None, "null", 1), (None, 4, "null", 1)]
    assert_rows(rejected_rows, [(1, 1, "repeat", 1), *conflicts, *nulls])
    assert _count_shuffled_rows(tasks) < 55_000
