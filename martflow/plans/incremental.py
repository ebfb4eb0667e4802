"""Incremental updates to the orders mart by upserting new orders and payments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.money import cast_decimals_to_double
from martflow.operators import marts, staging
from martflow.operators.joins import (
    BloomKeyFilter,
    is_small,
    build_key_filter,
    skew_join,
)
from martflow.session import checkpoint
from martflow.sources.tables import Sources
from martflow.sources.warehouse import StoredTable, Warehouse

# Start date of each batch after the initial load. Rows with null dates go into the initial load.
BATCH_STARTS = (date(2025, 10, 1), date(2025, 11, 1), date(2025, 12, 1))

_AMOUNT_COLUMNS = ("amount", *marts.METHOD_AMOUNTS)


def _filter_by_order_ids(orders: DataFrame, table: StoredTable) -> DataFrame:
    """Semi-join ``table`` to materialized ``orders`` on order id, prefiltering to limit shuffle."""
    order_ids = orders.select("order_id")
    df = table.read(build_key_filter(orders, "order_id"))
    if is_small(order_ids):
        return skew_join(df, F.broadcast(order_ids), "order_id", "left_semi")
    return skew_join(
        BloomKeyFilter(order_ids).passed(df),
        order_ids.distinct().hint("merge"),
        "order_id",
    )


class OrdersMart:
    """An orders mart loaded in numbered batches. Orders and payments may arrive in any order.

    Each batch's payment totals are stored per order id so that late-arriving orders can be joined
    to earlier payments. A batch reads and rewrites only new orders and existing orders with new
    payments. Rows are keyed by order id and first batch, so duplicate and null ids are preserved.
    """

    def __init__(self, warehouse: Warehouse):
        self._paid = warehouse.table("payment_totals", order="order_id")
        self.table = warehouse.table(
            "live_orders", ["order_id", "first_batch"], order="order_id"
        )

    def last_batch(self) -> int:
        """Return the id of the last fully applied batch, or -1 if there is none."""
        return self.table.last_batch()

    def read(self) -> DataFrame:
        """Read the mart, including the ``last_batch`` that updated each row."""
        return self.table.read().drop("first_batch")

    def apply(self, orders: DataFrame, payments: DataFrame, batch: int) -> None:
        """Upsert one batch of staged rows. Retries are idempotent, even after a partial write."""
        if batch <= self.last_batch():
            return
        batch_col = F.lit(batch).cast("int")
        payment_totals = self._paid.append(marts.payments_by_method(payments), batch)
        changed_orders = orders.withColumn("first_batch", batch_col)
        if self.table.exists():
            existing_orders = _filter_by_order_ids(payment_totals, self.table)
            changed_orders = checkpoint(
                changed_orders.unionByName(
                    existing_orders.select(*changed_orders.columns)
                )
            )
            payment_totals = (
                _filter_by_order_ids(changed_orders, self._paid)
                .groupBy("order_id")
                .agg(*(F.sum(name).alias(name) for name in _AMOUNT_COLUMNS))
            )
        updates = marts.join_order_totals(changed_orders, payment_totals)
        self.table.merge(updates.withColumn("last_batch", batch_col), batch)


def orders_mart_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_starts: Sequence[date] = BATCH_STARTS,
) -> DataFrame:
    """Build the orders mart incrementally, resuming after the last batch applied to ``target``.

    Orders are batched by order date and payments by creation date.
    """
    sources = Sources(spark, data_dir)
    mart = OrdersMart(Warehouse(spark, target, writer="orders_mart_upsert"))

    def read_batch(
        table: str, date_col: str, start: date | None, end: date | None
    ) -> DataFrame:
        df = sources.read(table)
        df = df if start is None else df.filter(F.col(date_col) >= start)
        return (
            df
            if end is None
            else df.filter(F.col(date_col).isNull() | (F.col(date_col) < end))
        )

    for batch, date_range in enumerate(
        zip([None, *batch_starts], [*batch_starts, None])
    ):
        orders = staging.stg_orders(read_batch("raw_orders", "order_date", *date_range))
        payments = staging.stg_payments(
            read_batch("raw_payments", "created", *date_range)
        )
        mart.apply(orders, payments, batch)
    return cast_decimals_to_double(mart.read())


JOBS = (orders_mart_upsert,)
