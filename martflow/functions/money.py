"""Exact monetary arithmetic in cents or decimals. Amounts become doubles only in job output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def from_cents_sql(cents: str) -> str:
    """Return SQL converting integer cents to currency units, exact for any 64-bit amount."""
    return f"CAST({cents} AS DECIMAL(19, 0)) * 0.01"


def to_cents(amount_col: str) -> Column:
    """Convert a staged amount back to integer cents."""
    return (F.col(amount_col) * 100).cast("bigint")


def sum_of_cents(cents: str) -> Column:
    """Sum a SQL expression in cents and return the exact total in currency units.

    Spark sums wide decimals several times slower than integers, and a plain integer sum could
    overflow. Billions of cents and their remainders are therefore summed separately, then combined.
    """
    high, low = (f"sum(({cents}) {operator} 1000000000)" for operator in ("DIV", "%"))
    return F.expr(f"IF({high} = 0, {low} * 0.01, {high} * 10000000BD + {low} * 0.01)")


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str) -> Column:
    """Return the exact sum for a group, or zero if it has no non-null amounts."""
    return coalesce_zero(F.sum(amount))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Apply only after all sums and comparisons."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
