"""Check that every job expressible in SQL returns exactly the rows of its reference query."""

from __future__ import annotations

import pytest

from martflow.plans import (
    analytics,
    analytics_sql,
    changes,
    changes_sql,
    deployment,
    deployment_sql,
    incremental,
    incremental_sql,
    lineage,
    lineage_sql,
    shop,
    shop_sql,
)
from martflow.streaming import shop as shop_streams
from martflow.streaming import shop_sql as shop_streams_sql
from tests.helpers import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    shop.source_scan: shop_sql.RAW_PAYMENTS,
    shop.materialize_view: shop_sql.DAILY_REVENUE,
    shop.materialize_table: shop_sql.STG_PAYMENTS,
    shop.stg_customers: shop_sql.STG_CUSTOMERS,
    shop.stg_orders: shop_sql.STG_ORDERS,
    shop.stg_payments: shop_sql.STG_PAYMENTS,
    shop.orders_mart: shop_sql.ORDERS_MART,
    shop.customers_mart: shop_sql.CUSTOMERS_MART,
    shop.daily_revenue: shop_sql.DAILY_REVENUE,
    shop.order_status_summary: shop_sql.ORDER_STATUS_SUMMARY,
    shop.public_orders: shop_sql.PUBLIC_ORDERS,
    shop.public_customers: shop_sql.CUSTOMERS_MART,
    shop.public_daily_revenue: shop_sql.DAILY_REVENUE,
    shop.public_order_status_summary: shop_sql.ORDER_STATUS_SUMMARY,
    shop.public_customer_tiers: shop_sql.CUSTOMER_TIERS,
    shop.public_customer_rollup: shop_sql.CUSTOMER_ROLLUP,
    shop.payments_by_method: shop_sql.PAYMENTS_BY_METHOD,
    shop.customer_order_stats: shop_sql.CUSTOMER_ORDER_STATS,
    shop.shop_build: shop_sql.BUILD_SUMMARY,
    shop.check_suite: shop_sql.CHECK_RESULTS,
    shop.check_unique: shop_sql.DUPLICATE_KEYS,
    shop.check_not_null: shop_sql.NULL_KEY_ROWS,
    deployment.csv_load: deployment_sql.LOADED_RECORDS,
    deployment.csv_rejects: deployment_sql.REJECTED_LINES,
    deployment.csv_schema_inference: deployment_sql.INFERRED_TYPES,
    deployment.shop_deploy: deployment_sql.DEPLOYMENT_SUMMARY,
    deployment.quarantined_build: deployment_sql.QUARANTINE_SUMMARY,
    incremental.orders_mart_upsert: incremental_sql.ORDERS_WITH_LAST_BATCH,
    analytics.revenue_reconciliation: analytics_sql.REVENUE_RECONCILIATION,
    analytics.orphan_keys: analytics_sql.ORPHAN_KEYS,
    analytics.source_profile: analytics_sql.SOURCE_PROFILE,
    analytics.daily_revenue_restatement: analytics_sql.REVENUE_RESTATEMENT,
    analytics.tier_change_preview: analytics_sql.TIER_CHANGE_PREVIEW,
    analytics.customer_tier_history: analytics_sql.TIER_HISTORY,
    analytics.cohort_retention: analytics_sql.COHORT_RETENTION,
    analytics.rolling_revenue: analytics_sql.ROLLING_REVENUE,
    analytics.payment_method_mix: analytics_sql.PAYMENT_METHOD_MIX,
    changes.changed_files: changes_sql.CHANGED_FILES,
    changes.changed_model_files: changes_sql.CHANGED_MODEL_FILES,
    changes.diff_hunks: changes_sql.DIFF_HUNKS,
    lineage.lineage_merge: lineage_sql.MERGED_LINEAGE,
    lineage.downstream_models: lineage_sql.DOWNSTREAM_MODELS,
    lineage.downstream_columns: lineage_sql.DOWNSTREAM_COLUMNS,
    lineage.column_provenance: lineage_sql.COLUMN_PROVENANCE,
    lineage.blast_radius_ranking: lineage_sql.BLAST_RADIUS_RANKING,
    lineage.cross_project_impact: lineage_sql.CROSS_PROJECT_IMPACT,
    lineage.build_waves: lineage_sql.BUILD_WAVES,
    lineage.lineage_cycles: lineage_sql.CYCLES,
    lineage.lineage_components: lineage_sql.COMPONENTS,
    shop_streams.stream_csv_ingest: shop_streams_sql.FILE_LEDGER,
    shop_streams.stream_orders_mart: shop_sql.ORDERS_MART,
    shop_streams.stream_daily_revenue: shop_sql.DAILY_REVENUE,
    shop_streams.stream_customer_tiers: shop_sql.CUSTOMER_TIERS,
    shop_streams.stream_key_checks: shop_streams_sql.PAYMENT_VIOLATIONS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL_BY_JOB[job])
