"""Streaming jobs that incrementally update the shop tables from files, orders and payments.

Jobs that join a stream first pre-aggregate each micro-batch with the batch operators, so skewed
keys (catch-all orders or accounts) are summed before the shuffle. Stored tables hold the state.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow import project
from martflow.functions.money import cast_decimals_to_double, total
from martflow.operators import checks, csv_records, marts, public, staging
from martflow.operators.joins import (
    broadcast_if_small,
    build_key_filter,
    semi_join_on_keys,
    skew_join,
    union_all,
)
from martflow.plans.deployment import route_records
from martflow.plans.incremental import OrdersMart
from martflow.session import checkpoint, run_concurrently
from martflow.sources.tables import Sources
from martflow.sources.warehouse import StoredTable, Warehouse
from martflow.streaming.runner import Options, read_stream, run_available_now

# Additive measures computed per (order_date, customer_id) and rolled up into daily totals.
_DAILY_AGGREGATES = {
    "order_rows": "count(*)",
    "orders_count": "count(order_id)",
    "customers_count": "least(count(customer_id), 1)",
    "gross_revenue": "sum(amount)",
}


def _filter_new_deliveries(batch_df: DataFrame, ledger: StoredTable) -> DataFrame:
    """Deduplicate by file id and skip files in the ledger. Shuffle contents only if an id repeats."""
    new_deliveries = batch_df.dropDuplicates(["file_id"])
    if ledger.exists():
        new_deliveries = new_deliveries.join(ledger.read(), "file_id", "left_anti")
    return batch_df if new_deliveries.count() == batch_df.count() else new_deliveries


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: Options = None,
) -> DataFrame:
    """Append incoming CSV deliveries to the raw and quarantine tables and return the file ledger.

    Files whose ids are already in the ledger are skipped. The ledger is written last, so an
    interrupted batch is not marked as processed and is completed on restart.
    """
    warehouse = Warehouse(spark, target, writer="stream_csv_ingest")
    ledger = warehouse.table("file_ledger")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries = _filter_new_deliveries(batch_df, ledger)
        records = checkpoint(
            csv_records.parse_records(csv_records.explode_delivery_lines(deliveries))
        )
        append_tasks = [
            partial(warehouse.table(name).append, df, batch_id)
            for name, df in route_records(records).items()
        ]
        run_concurrently(spark, *append_tasks)
        ledger.append(csv_records.build_file_ledger(deliveries, records), batch_id)

    return run_available_now(
        read_stream(Sources(spark, data_dir), "csv_files", options),
        ledger,
        process_batch,
    )


def stream_orders_mart(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: Options = None,
) -> DataFrame:
    """Update the orders mart from the order and payment streams, regardless of arrival order."""
    sources = Sources(spark, data_dir)
    mart = OrdersMart(Warehouse(spark, target, writer="stream_orders_mart"))
    orders = staging.stg_orders(read_stream(sources, "raw_orders", options))
    payments = staging.stg_payments(read_stream(sources, "raw_payments", options))

    def process_batch(events: DataFrame, batch_id: int) -> None:
        mart.apply(
            events.filter("is_order").select(*orders.columns),
            events.filter("NOT is_order"),
            batch_id,
        )

    events = union_all(
        [
            orders.selectExpr("*", "true AS is_order"),
            payments.selectExpr("*", "false AS is_order"),
        ]
    )
    run_available_now(events, mart.table, process_batch)
    return cast_decimals_to_double(mart.read().drop("last_batch"))


def _aggregate_buyer_days(orders: DataFrame, buyer_log: StoredTable) -> DataFrame:
    """Aggregate a batch by date and customer; ``customers_count`` counts only pairs not yet logged."""
    keys = ["order_date", "customer_id"]
    buyer_days = orders.groupBy(*keys).agg(
        *(F.expr(f"{v} AS {k}") for k, v in _DAILY_AGGREGATES.items())
    )
    if not buyer_log.exists():
        return buyer_days
    buyer_days = checkpoint(buyer_days)
    logged_buyer_days = buyer_log.read(
        build_key_filter(buyer_days, "order_date")
    ).filter("customers_count = 1")
    counted_keys = skew_join(
        logged_buyer_days,
        broadcast_if_small(buyer_days.select(*keys)),
        keys,
        null_safe=True,
    )
    counted_keys = counted_keys.selectExpr(*keys, "true AS counted")
    return (
        skew_join(buyer_days, counted_keys, keys, "left", null_safe=True)
        .withColumn("customers_count", F.expr("IF(counted, 0, customers_count)"))
        .drop("counted")
    )


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: Options = None,
) -> DataFrame:
    """Keep daily revenue current as orders arrive, correcting past days for late ones.

    A log of each batch's buyers per day tells which of them are new to their day. Every measure
    is then a sum, and a batch is added to the stored rows of just the days that it touches. The
    payments are summed per order once, and again only after their files have changed.
    """
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, target, writer="stream_daily_revenue")
    buyer_log = warehouse.table("buyer_days", order="order_date")
    revenue_table = warehouse.table("live_daily_revenue", keys=["order_date"])
    paid_totals = marts.payments_by_method(
        staging.stg_payments(sources.read("raw_payments")), methods=()
    )
    paid_totals = warehouse.lookup_table(
        "paid_totals", sources.location("raw_payments"), paid_totals, "order_id"
    )

    def process_batch(orders: DataFrame, batch_id: int) -> None:
        order_totals = (
            semi_join_on_keys(orders, "order_id")(paid_totals)
            if buyer_log.exists()
            else paid_totals
        )
        partial_aggs = [
            buyer_log.append(
                _aggregate_buyer_days(
                    marts.join_order_totals(orders, order_totals), buyer_log
                ),
                batch_id,
            )
        ]
        if revenue_table.exists():
            affected_dates = partial_aggs[0].select("order_date").distinct()
            existing_revenue = revenue_table.read(
                build_key_filter(affected_dates, "order_date")
            )
            partial_aggs.append(
                skew_join(
                    existing_revenue, affected_dates, "order_date", null_safe=True
                )
            )
        sum_exprs = [F.sum(name).alias(name) for name in _DAILY_AGGREGATES]
        updates = union_all(partial_aggs).groupBy("order_date").agg(*sum_exprs)
        avg_order_value = F.col("gross_revenue").cast("double") / F.col("order_rows")
        revenue_table.merge(
            updates.withColumn("avg_order_value", avg_order_value), batch_id
        )

    orders = staging.stg_orders(read_stream(sources, "raw_orders", options))
    return cast_decimals_to_double(
        run_available_now(orders, revenue_table, process_batch).drop("order_rows")
    )


def stream_customer_tiers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: Options = None,
) -> DataFrame:
    """Update customer lifetime values and tiers from the payment stream.

    The first batch loads all customers. Later batches upsert only customers with new payments.
    """
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, target, writer="stream_customer_tiers")
    tiers_table = warehouse.table(
        "live_customer_tiers", keys=["customer_id"], order="customer_id"
    )
    customers = staging.stg_customers(sources.read("raw_customers"))
    orders = staging.stg_orders(sources.read("raw_orders"))
    order_owners, orders_path = orders.select(
        "order_id", "customer_id"
    ), sources.location("raw_orders")
    order_owners = warehouse.lookup_table(
        "order_owners", orders_path, order_owners, "order_id"
    )

    def process_batch(payments: DataFrame, batch_id: int) -> None:
        paid_totals = marts.payments_by_method(payments, methods=())
        if tiers_table.exists():
            paid_totals = checkpoint(paid_totals)
            pruned_owners = order_owners.filter(
                build_key_filter(paid_totals, "order_id")
            )
            value_deltas = checkpoint(
                skew_join(pruned_owners, broadcast_if_small(paid_totals), "order_id")
                .groupBy("customer_id")
                .agg(total("amount").alias("gain"))
            )
            existing_tiers = tiers_table.read(
                build_key_filter(value_deltas, "customer_id")
            )
            updates = skew_join(
                existing_tiers, broadcast_if_small(value_deltas), "customer_id"
            )
            updates = updates.withColumn(
                "lifetime_value", F.expr("lifetime_value + gain")
            )
        else:
            updates = marts.customers_mart(
                customers, marts.join_order_totals(orders, paid_totals)
            )
        tiers_table.merge(public.public_customer_tiers(updates), batch_id)

    payments = staging.stg_payments(read_stream(sources, "raw_payments", options))
    return cast_decimals_to_double(
        run_available_now(payments, tiers_table, process_batch)
    )


def stream_key_checks(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: Options = None,
) -> DataFrame:
    """Check the payment stream for duplicate and null keys, however far apart duplicates arrive."""
    findings_table = Warehouse(spark, target).table(
        "payment_findings", keys=checks.FINDING_KEY
    )
    payments = staging.stg_payments(
        read_stream(Sources(spark, data_dir), "raw_payments", options)
    )
    payment_checks = [
        check for check in project.CHECKS if check.model == "stg_payments"
    ]
    return run_available_now(
        checks.compute_findings(payments, payment_checks), findings_table
    )


JOBS = (
    stream_csv_ingest,
    stream_orders_mart,
    stream_daily_revenue,
    stream_customer_tiers,
    stream_key_checks,
)
