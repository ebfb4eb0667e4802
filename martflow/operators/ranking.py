"""Ranks and running totals for groups that may be too large for a single window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.operators.joins import skew_join
from martflow.session import checkpoint

_UNBOUNDED_PRECEDING = Window.unboundedPreceding


def rank_by_count(df: DataFrame, group_col: str, count: str, name: str) -> DataFrame:
    """Add column ``name`` with each row's SQL ``RANK`` within its group, by descending ``count``.

    The window runs over each group's distinct counts, so it stays small even when many rows tie.
    """
    df = checkpoint(df)
    rank_window = Window.partitionBy(group_col).orderBy(F.desc(count))
    ranks = (
        df.groupBy(group_col, count)
        .agg(F.count("*").alias("tied"))
        .withColumn(
            name, (F.sum("tied").over(rank_window) - F.col("tied") + 1).cast("int")
        )
    )
    return skew_join(df, ranks.drop("tied"), [group_col, count], null_safe=True)


def add_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    weight: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the group's cumulative sum of ``weight``, including the current row.

    ``order`` must be unique within a group. Rows are range-partitioned evenly so that a large
    group spans many tasks, and each partition is offset by the group's total in earlier ones.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order).withColumns(
            {
                "_group": F.struct(*group_cols),
                "_slice": F.spark_partition_id(),
                "_weight": weight,
            }
        )
    )
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )
    partition_offsets = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            "_group", "_slice", F.sum("_weight").over(offset_window).alias("_carry")
        )
        .filter("_carry IS NOT NULL")
    )
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order)
        .rowsBetween(_UNBOUNDED_PRECEDING, 0)
    )
    return (
        partitioned_df.withColumn(name, F.sum("_weight").over(running_window))
        .join(partition_offsets, ["_group", "_slice"], "left")
        .selectExpr(*df.columns, f"{name} + coalesce(_carry, 0) AS {name}")
    )
