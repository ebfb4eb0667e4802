"""Tests for query plans and results under large-cluster conditions: no broadcasts, skewed keys."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martflow.operators import audits, joins, marts, ranking, walks
from martflow.plans import (
    analytics,
    changes,
    deployment,
    impact_logs,
    lineage,
    lineage_sql,
    reports,
    shop,
)
from martflow.session import checkpoint
from tests.brute_force import changes as plain_changes
from tests.helpers import assert_matches_sql, assert_rows, get_final_plan, settings


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    with settings(
        spark,
        autoBroadcastJoinThreshold="-1",
        adaptive_autoBroadcastJoinThreshold="-1",
        adaptive_coalescePartitions_enabled="false",
        adaptive_forceOptimizeSkewedJoin="false",
        adaptive_advisoryPartitionSizeInBytes="20k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="20k",
        adaptive_skewJoin_skewedPartitionFactor="2",
        maxMetadataStringLength="1000",
    ):
        yield


@pytest.fixture
def lopsided(spark):
    """Return 60,000 skewed rows: a third with key 7, a sixth with a null key, the rest uniform."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 1000 END AS key"
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", key_expr, "xxhash64(id) AS noise"
    )


def _get_largest_partition_fraction(df) -> float:
    sizes = [
        row[1]
        for row in checkpoint(df).groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def _count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_skew_join_splits_hot_key_against_aggregated_side(lopsided):
    totals_df = lopsided.groupBy("key").count()
    baseline_df = lopsided.join(totals_df, "key", "left").select(
        *lopsided.columns, "count"
    )
    skew_joined_df = joins.skew_join(lopsided, totals_df, "key", "left")
    assert "skew=true" not in get_final_plan(baseline_df)
    assert "skew=true" in get_final_plan(skew_joined_df)
    assert_rows(skew_joined_df, baseline_df)


def test_join_totals_skips_shuffle_for_hot_and_null_keys(lopsided):
    totals_df = lopsided.groupBy("key").count()
    assert set(joins.find_hot_keys(lopsided, "key", min_rows=2_000)) == {7, None}
    joined_df = joins.join_totals(lopsided, totals_df, "key", hot_key_rows=2_000)
    assert_rows(joined_df, lopsided.join(totals_df, "key", "left"))
    assert _get_largest_partition_fraction(joined_df) < 0.15


def test_high_degree_node_edges_are_split_across_tasks(spark, lopsided):
    edges_df = checkpoint(lopsided.selectExpr("key AS node", "noise AS next"))
    start_nodes_df = spark.range(9).selectExpr("id AS node", "id AS origin")
    for frontier_df in (start_nodes_df, start_nodes_df.drop("origin")):
        assert "skew=true" in get_final_plan(
            walks._advance_frontier(frontier_df.distinct(), edges_df, {})
        )


def test_running_total_matches_window_sum(lopsided):
    weight = F.col("id") % 5
    totals_df = ranking.add_running_total(lopsided, ["key"], ["noise"], weight, "total")
    window = Window.partitionBy("key").orderBy("noise")
    assert_rows(totals_df, lopsided.withColumn("total", F.sum(weight).over(window)))


def test_rank_by_count_matches_window_rank(lopsided):
    scored_df = lopsided.withColumn("score", F.pmod("noise", 9))
    window = Window.partitionBy("key").orderBy(F.desc("score"))
    assert_rows(
        ranking.rank_by_count(scored_df, "key", "score", "rank"),
        scored_df.withColumn("rank", F.rank().over(window)),
    )


def test_fan_out_join_distributes_many_to_many_key_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 20)
    left_df = spark.range(300).selectExpr(
        "IF(id < 200, 7, nullif(id % 50, 3)) AS key", "id % 290 a"
    )
    right_df = spark.range(400).selectExpr(
        "IF(id < 300, 7, nullif(id % 40, 3)) AS key", "id AS b"
    )
    joined_df = joins.fan_out_join(left_df, right_df, ["key"])
    assert_rows(joined_df, left_df.join(right_df, "key"))
    assert _get_largest_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize(
    ("job", "plain_version"),
    [
        (changes.concurrent_changes, plain_changes.concurrent_changes),
        (reports.change_rebuild_plan, plain_changes.change_rebuild_plan),
        (reports.change_impact_report, plain_changes.change_impact_report),
    ],
)
def test_salting_join_keys_preserves_all_rows(
    spark, made_up_dir, monkeypatch, job, plain_version
):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 1)
    assert_rows(job(spark, made_up_dir), plain_version(made_up_dir))


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        joins.skew_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id"
        )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (lineage.downstream_columns, lineage_sql.DOWNSTREAM_COLUMNS),
        (lineage.lineage_cycles, lineage_sql.CYCLES),
    ],
    ids=["columns", "cycles"],
)
def test_graph_jobs_match_reference_sql_without_broadcast(
    spark, made_up_dir, job, statement
):
    assert_matches_sql(job(spark, made_up_dir), made_up_dir, statement)


@pytest.mark.parametrize(
    ("job", "shuffles", "python_steps"),
    [
        (shop.stg_payments, 0, 0),
        (shop.paid_orders, 2, 0),
        (deployment.csv_rejects, 0, 0),
        (analytics.approx_order_value_quantiles, 3, 0),
        (changes.run_validation, 0, 1),
        (changes.manifest_nodes, 0, 1),
        (changes.change_classification, 2, 1),
        (changes.analyses, 3, 2),
        (impact_logs.impact_detail, 1, 1),
        (impact_logs.impact_assessment, 1, 1),
    ],
)
def test_plan_has_expected_shuffle_and_python_udf_counts(
    spark, made_up_dir, job, shuffles, python_steps
):
    plan = get_final_plan(job(spark, made_up_dir))
    assert (_count_shuffles(plan), plan.count("ArrowEvalPython")) == (
        shuffles,
        python_steps,
    )
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoop", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, made_up_dir):
    revenue_plan = get_final_plan(
        marts.daily_revenue(shop.paid_orders(spark, made_up_dir))
    )
    assert "ReadSchema: struct<orderid:bigint,amount:bigint>" in revenue_plan
    lookup_plan = get_final_plan(changes.model_lookup(spark, made_up_dir))
    assert "StringStartsWith(file_path,models/)" in lookup_plan
    assert "ReadSchema: struct<change_id:bigint,manifest_json:string>" in lookup_plan


def test_csv_rejects_scans_input_once(spark, made_up_dir):
    assert (
        get_final_plan(deployment.csv_rejects(spark, made_up_dir)).count("FileScan")
        == 1
    )


def test_reconciliation_reads_each_payment_once(spark):
    read_count = spark.sparkContext.accumulator(0)
    count_udf = F.udf(lambda key: read_count.add(1) or key, "long").asNondeterministic()
    payments_df = spark.range(50).select(
        count_udf("id").alias("order_id"), F.expr("1.00 AS amount")
    )
    orders_df = spark.range(40).selectExpr("id AS order_id", "id % 4 AS customer_id")
    reconciliation_df = audits.reconcile(
        spark.range(3).toDF("customer_id"), orders_df, payments_df
    )
    amounts = dict(reconciliation_df.select("line", "amount").collect())
    assert [amounts[line] for line in ("payments", "orders", "customers")] == [
        50,
        40,
        30,
    ]
    assert read_count.value == 50


def test_join_totals_uses_skew_join_when_hot_key_limit_is_exceeded(
    lopsided, monkeypatch
):
    monkeypatch.setattr(joins, "_MAX_HOT_KEYS", 1)
    totals_df = lopsided.groupBy("key").count()
    joined_df = joins.join_totals(lopsided, totals_df, "key", hot_key_rows=2_000)
    assert "skew=true" in get_final_plan(joined_df)
    assert_rows(joined_df, lopsided.join(totals_df, "key", "left"))


@pytest.mark.parametrize("value", ["{}", "struct(id, {})", "array({})"])
def test_broadcast_is_skipped_when_strings_exceed_byte_limit(spark, monkeypatch, value):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(joins, "BROADCAST_TEXT_BYTES", 1_000)
    for text_expr, should_broadcast in [
        ("string(NULL)", True),
        ("'short'", True),
        ("repeat('é', 60)", False),
    ]:
        names_df = spark.range(10).withColumn("name", F.expr(value.format(text_expr)))
        plan = get_final_plan(
            spark.range(20).join(joins.broadcast_if_small(names_df), "id")
        )
        assert ("BroadcastHashJoin" in plan) == should_broadcast
