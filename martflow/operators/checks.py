"""Uniqueness and not-null checks that return failing rows or pass/fail results for a suite."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.joins import union_all

UNIQUE = "unique"
NOT_NULL = "not_null"
FINDING_KEY = ["check_name", "column_name", "key_value"]

# Failure count expression for each kind of check, evaluated over a column's value counts.
_FAILURE_COUNT_SQL = {
    UNIQUE: "count_if(key_value IS NOT NULL AND occurrences > 1)",
    NOT_NULL: "coalesce(sum(IF(key_value IS NULL, occurrences, 0)), 0)",
}


class Check(NamedTuple):
    """A data quality check declared on one column of a model."""

    model: str
    column: str
    kind: str


def check_unique(rows: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null ``key_value`` with its ``occurrences``."""
    return _count_occurrences(rows.filter(F.col(column).isNotNull()), column).filter(
        "occurrences > 1"
    )


def check_not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return rows.filter(F.col(column).isNull())


def find_violations(
    models: Mapping[str, DataFrame], checks: Iterable[Check]
) -> DataFrame:
    """Return the violations of each check, labelled with ``model`` and ``column_name``."""
    check_funcs = {UNIQUE: check_unique, NOT_NULL: check_not_null}
    return union_all(
        _with_check_labels(check_funcs[kind](models[model], column), model, column)
        for model, column, kind in checks
    )


def compute_findings(rows: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Return each duplicated value and each column with nulls, with its ``occurrences``.

    All checks on a model share a single aggregation, so this also supports streaming DataFrames.
    """
    checks = list(checks)
    stack_args = ", ".join(
        f"{index}, {column}, {column} IS {'NOT NULL' if kind == UNIQUE else 'NULL'}"
        for index, (_, column, kind) in enumerate(checks)
    )
    return (
        rows.selectExpr(
            f"stack({len(checks)}, {stack_args}) AS (number, key_value, suspect)"
        )
        .filter("suspect")
        .groupBy("number", "key_value")
        .count()
        .select(
            F.get(F.lit([check.kind for check in checks]), "number").alias(
                "check_name"
            ),
            F.get(F.lit([check.column for check in checks]), "number").alias(
                "column_name"
            ),
            "key_value",
            F.col("count").alias("occurrences"),
        )
        .filter("occurrences > 1 OR key_value IS NULL")
    )


def run_check_suite(
    models: Mapping[str, DataFrame], checks: Iterable[Check]
) -> DataFrame:
    """Return one result per check. Columns are scanned once and shuffled only for uniqueness."""
    kinds_by_column = defaultdict(list)
    for model, column, kind in checks:
        if kind not in _FAILURE_COUNT_SQL:
            raise ValueError(f"unknown check {kind!r} on {model}.{column}")
        kinds_by_column[model, column].append(kind)
    return union_all(
        _with_check_labels(_count_failures(models[model], column, kinds), model, column)
        for (model, column), kinds in kinds_by_column.items()
    ).withColumn("passed", F.expr("failures = 0"))


def all_passed(results: DataFrame) -> bool:
    """Return whether every check in the ``run_check_suite`` results passed."""
    return results.filter("NOT passed").isEmpty()


def _count_occurrences(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy(F.col(column).alias("key_value")).agg(
        F.expr("count(*) AS occurrences")
    )


def _count_failures(rows: DataFrame, column: str, kinds: list[str]) -> DataFrame:
    if UNIQUE not in kinds:
        rows = check_not_null(rows, column)
    map_args = ", ".join(
        f"'{kind}', {_FAILURE_COUNT_SQL[kind]}" for kind in dict.fromkeys(kinds)
    )
    return (
        _count_occurrences(rows, column)
        .selectExpr(f"map({map_args}) AS by_kind")
        .selectExpr("explode(by_kind) AS (check_name, failures)")
    )


def _with_check_labels(rows: DataFrame, model: str, column: str) -> DataFrame:
    return rows.select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), "*"
    )
