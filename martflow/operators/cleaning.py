"""Quarantine raw rows that would fail a declared data quality check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.checks import check_unique
from martflow.operators.joins import BloomKeyFilter, is_small, skew_join, union_all
from martflow.session import checkpoint

# Raw columns that feed a downstream not-null check.
REQUIRED_COLUMNS = {
    "raw_customers": ("id",),
    "raw_orders": ("id", "user_id", "order_date", "status"),
    "raw_payments": ("id", "orderid"),
}


def _with_occurrences(df: DataFrame, key: str) -> DataFrame:
    """Add ``occurrences`` for duplicate keys, null otherwise. Few other rows are shuffled."""
    duplicate_keys = checkpoint(check_unique(df, key).toDF(key, "occurrences"))
    if is_small(duplicate_keys):
        return skew_join(df, F.broadcast(duplicate_keys), key, "left")
    bloom = BloomKeyFilter(duplicate_keys.select(key))
    return union_all(
        [skew_join(bloom.passed(df), duplicate_keys, key, "left"), bloom.refused(df)]
    )


def split_valid_rows(
    df: DataFrame, required_cols: Sequence[str], key: str = "id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows and rejected rows, the latter with ``reason`` and ``copies``.

    Exact duplicates after the first are rejected as ``repeat``. Of the rest, rows missing a
    required value are rejected as ``null``, and all complete rows sharing a key as ``conflict``.
    A key-only shuffle validates most rows, so only suspect rows are compared on all columns.
    """
    is_complete = " AND ".join(f"{column} IS NOT NULL" for column in required_cols)
    with_counts = _with_occurrences(df, key)
    is_valid = F.expr(f"occurrences IS NULL AND {is_complete}")
    suspect_rows = checkpoint(
        with_counts.filter(~is_valid)
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
    )
    key_counts = suspect_rows.groupBy(key).agg(
        F.expr(f"count_if({is_complete}) AS rivals")
    )
    reason = (
        f"CASE WHEN NOT ({is_complete}) THEN 'null' WHEN rivals > 1 THEN 'conflict' END"
    )
    labelled = skew_join(suspect_rows, key_counts, key, "left").withColumn(
        "reason", F.expr(reason)
    )
    valid = union_all([with_counts.filter(is_valid), labelled.filter("reason IS NULL")])
    rejected = labelled.selectExpr(
        *df.columns, "stack(2, 'repeat', copies - 1, reason, 1L) AS (reason, copies)"
    )
    return valid.select(*df.columns), rejected.filter(
        "reason IS NOT NULL AND copies > 0"
    )


def tally(valid: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return a one-row summary counting input rows, valid rows and rejected rows by reason."""
    outcomes = union_all(
        [rejected, valid.selectExpr("'kept' AS reason", "1L AS copies")]
    )
    names = {
        "repeat": "repeats",
        "null": "null_rows",
        "conflict": "conflicts",
        "kept": "kept_rows",
    }
    return outcomes.selectExpr(
        "sum(copies) AS input_rows",
        *(
            f"sum(IF(reason = '{reason}', copies, 0)) AS {name}"
            for reason, name in names.items()
        ),
    ).fillna(0)
