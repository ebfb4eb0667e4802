"""Approximate aggregations using mergeable sketches, with one scan and no shuffle of raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.joins import union_all

# Per-partition sketches are merged into this many groups before the final merge, so that no
# single task receives a sketch from every input split of a large table.
_MERGE_GROUPS = 256


def estimate_distinct_buyers(orders: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return exact order counts and approximate distinct buyers per day, per month and overall.

    Monthly and overall estimates are unions of the daily HyperLogLog sketches. The standard error
    is about ``1 / sqrt(2 ** precision_bits)``, and small counts are exact.
    """
    daily = (
        orders.filter("order_date IS NOT NULL")
        .groupBy(F.col("order_date").alias("period_start"))
        .agg(
            F.count("order_id").alias("orders_count"),
            F.hll_sketch_agg("customer_id", precision_bits).alias("buyers"),
        )
    )
    rollup_aggs = (
        F.expr("coalesce(sum(orders_count), 0) AS orders_count"),
        F.expr("hll_union_agg(buyers) AS buyers"),
    )
    monthly = daily.groupBy(F.trunc("period_start", "month").alias("period_start")).agg(
        *rollup_aggs
    )
    overall = monthly.agg(*rollup_aggs).withColumn(
        "period_start", F.lit(None).cast("date")
    )
    return union_all(
        df.selectExpr(
            f"'{grain}' AS grain",
            "period_start",
            "orders_count",
            "hll_sketch_estimate(buyers) AS customers_estimate",
        )
        for grain, df in (("day", daily), ("month", monthly), ("all", overall))
    )


def estimate_order_value_quantiles(
    orders: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate monthly p50, p90 and p99 order amounts, with rank error up to ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        orders.groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(F.count("*").alias("order_rows"), quantiles.alias("q"))
        .selectExpr(
            "order_month", "order_rows", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def find_frequent_values(
    df: DataFrame, column: str, min_support: float = 0.002
) -> DataFrame:
    """Find every value that makes up at least the fraction ``min_support`` of non-null rows.

    Values below half of ``min_support`` are never returned. A frequent-items sketch with ``m``
    counters has an error of at most ``3.5 / m`` of the row count, regardless of row order. It is
    sized to keep that error below a quarter of ``min_support``, and the threshold is set midway
    between the two bounds.
    """
    num_counters = int(16 / min_support)
    top_k = int(2 / min_support)
    sketches = (
        df.select(F.col(column).alias("value"))
        .filter("value IS NOT NULL")
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {num_counters}) sketch"),
            F.expr("count(*) n"),
        )
    )
    return (
        # Group by a constant so that an empty or all-null column returns no rows instead of failing.
        sketches.groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.expr("sum(n) AS total_rows"),
        )
        .selectExpr("total_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(F.col("count") >= 0.75 * min_support * F.col("total_rows"))
        .selectExpr("item AS key_value", "total_rows", "count AS rows_estimate")
    )
