"""Tests for the shop models and data quality checks against hand-calculated results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from martflow import project
from martflow.operators import checks, marts, public, staging
from martflow.plans import deployment, incremental, incremental_sql, shop
from martflow.sources.schemas import RAW_TABLES
from martflow.sources.tables import Sources
from martflow.sources.warehouse import Warehouse
from tests.helpers import assert_matches_sql, assert_rows, stop_at_write, write_tables

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def _make_payment(order_id, method, cents, status="success"):
    return None, order_id, method, status, cents, MONDAY


@pytest.fixture(scope="module")
def small_shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        raw_customers=[(1, "Ada", "A."), (2, "Bo", "B.")],
        raw_orders=[
            (1, 1, MONDAY, "returned"),
            (2, 1, TUESDAY, "completed"),
            (3, 9, TUESDAY, "completed"),
            (4, 9, TUESDAY, "completed"),
        ],
        raw_payments=[
            _make_payment(1, "credit_card", 3000, "fail"),
            _make_payment(1, "coupon", 1000),
            _make_payment(3, "cash", 700),
            _make_payment(4, "coupon", None),
            _make_payment(99, "coupon", 500),
        ],
    )


def test_orders_mart_distinguishes_unpaid_orders_from_unused_payment_methods(
    spark, small_shop
):
    assert_rows(
        shop.orders_mart(spark, small_shop).drop("customer_id", "order_date", "status"),
        [
            (1, 40.0, 0.0, 30.0, 10.0, 0.0),
            (2, 0.0, None, None, None, None),
            (3, 7.0, 0.0, 0.0, 0.0, 0.0),
            (4, 0.0, 0.0, 0.0, None, 0.0),
        ],
    )


def test_build_publishes_views_over_materialized_marts(spark, small_shop, tmp_path):
    first_build_rows = shop.shop_build(spark, small_shop, tmp_path).collect()
    assert_rows(shop.shop_build(spark, small_shop, tmp_path), first_build_rows)
    assert_rows(
        spark.table("public_customers"),
        [(1, "Ada", "A.", MONDAY, TUESDAY, 2, 40), (2, "Bo", "B.", None, None, 0, 0)],
    )
    assert_rows(
        spark.table("public_daily_revenue"),
        [(MONDAY, 1, 1, 40, 40.0), (TUESDAY, 3, 2, 7, 7 / 3)],
    )
    assert_rows(
        spark.table("public_customer_rollup"),
        [("regular", 1, 40.0, 2.0, 1), ("new", 1, 0.0, 0.0, 1)],
    )
    mart_path = Warehouse(spark, tmp_path).location("customers")
    assert all(
        mart_path in file for file in spark.table("public_customer_tiers").inputFiles()
    )


def test_tier_thresholds_are_exact_to_the_cent_with_split_payments(spark, tmp_path):
    cents_by_customer = {1: 3999, 2: 4000, 3: 9999, 4: 10000, 5: -1}
    folder = write_tables(
        tmp_path,
        raw_customers=[(key, "", "") for key in cents_by_customer],
        raw_orders=[(key, key, MONDAY, "placed") for key in cents_by_customer],
        raw_payments=[
            _make_payment(key, "cash", payment_cents)
            for key, total_cents in cents_by_customer.items()
            for payment_cents in [7] * 333 + [total_cents - 7 * 333]
        ],
    )
    tiers_df = shop.public_customer_tiers(spark, folder).select(
        "customer_id", "customer_tier"
    )
    assert_rows(
        tiers_df, [(1, "new"), (2, "regular"), (3, "regular"), (4, "vip"), (5, "new")]
    )


def test_payment_methods_and_tier_thresholds_are_configurable(spark, small_shop):
    payments_df = staging.stg_payments(Sources(spark, small_shop).read("raw_payments"))
    by_method_df = marts.payments_by_method(payments_df, methods=["cash"])
    assert by_method_df.columns == ["order_id", "cash_amount", "amount"]
    assert_rows(by_method_df.filter("order_id IN (1, 3)"), [(1, 0, 40), (3, 7, 7)])
    customers_df = spark.createDataFrame(
        [(1, Decimal("0.30"), 1), (2, Decimal("0.29"), 1), (3, None, 0)],
        "customer_id int, lifetime_value decimal(9, 2), number_of_orders int",
    )
    tiers_df = public.public_customer_tiers(customers_df, vip=0.3, regular=0.1)
    assert [row.customer_tier for row in tiers_df.collect()] == [
        "vip",
        "regular",
        "new",
    ]


def test_source_can_be_mapped_to_catalog_table(spark, small_shop):
    spark.sql(
        "SELECT 5L AS id, 'Cy' first_name, 'C.' last_name"
    ).createOrReplaceTempView("crm")
    sources = Sources(spark, small_shop, catalog_tables={"raw_customers": "crm"})
    assert_rows(staging.stg_customers(sources.read("raw_customers")), [(5, "Cy", "C.")])
    assert sources.read("raw_orders").count() == 4


def test_project_declares_25_checks_and_rejects_unknown_check_types(spark):
    assert len(set(project.CHECKS)) == 25
    with pytest.raises(ValueError, match="positive"):
        checks.run_check_suite(
            {"m": spark.range(1)}, [checks.Check("m", "id", "positive")]
        )


def test_quarantine_accounts_for_all_rejected_rows(spark, made_up_dir, tmp_path):
    table_stats = deployment.quarantined_build(spark, made_up_dir, tmp_path).collect()
    warehouse = Warehouse(spark, tmp_path)
    assert {stats.table_name for stats in table_stats} == set(RAW_TABLES)
    for stats in table_stats:
        assert_rows(
            warehouse.read(f"{stats.table_name}_quarantine")
            .groupBy("reason")
            .sum("copies"),
            [
                ("repeat", stats.repeats),
                ("null", stats.null_rows),
                ("conflict", stats.conflicts),
            ],
        )
    assert warehouse.read(deployment.CHECK_RESULTS_TABLE).filter("passed").count() == 25


def test_upsert_resumes_after_mid_batch_interruption(spark, made_up_dir, tmp_path):
    with stop_at_write("live_orders", nth=3):
        incremental.orders_mart_upsert(spark, made_up_dir, tmp_path)
    assert incremental.OrdersMart(Warehouse(spark, tmp_path)).last_batch() == 1
    for _ in range(2):
        result_df = incremental.orders_mart_upsert(spark, made_up_dir, tmp_path)
        assert_matches_sql(
            result_df, made_up_dir, incremental_sql.ORDERS_WITH_LAST_BATCH
        )
