"""Test helpers for writing and reading small source tables and comparing results."""

from __future__ import annotations

import itertools
import json
import math
from collections import namedtuple
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from martflow.sources.schemas import SCHEMAS
from martflow.sources.warehouse import StoredTable

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_file(path: Path, table: str, rows) -> None:
    fields = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables) -> str:
    """Write all source tables to ``folder``, leaving any table not in ``tables`` empty."""
    for name in SCHEMAS:
        write_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_table(folder: str, name: str) -> list:
    table = pq.read_table(f"{folder}/{name}.parquet")
    row_type = namedtuple(name, table.column_names)
    return [row_type(**record) for record in table.to_pylist()]


def run_sql(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def _sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        return value is not None, (
            float(f"{value:.11g}") if isinstance(value, float) else value
        )

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=lambda row: list(map(sort_key, row)))


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-13)
    return got == wanted


def assert_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, folder: str, query: str) -> None:
    columns, rows = run_sql(folder, query)
    assert result.columns == columns, f"{result.columns} != {columns}"
    assert_rows(result, rows)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stop_at_write(table: str, nth: int, finished: bool = False):
    """Inject and expect a failure before the ``nth`` write to ``table`` (after it if ``finished``)."""
    original_write = StoredTable._write
    write_counter = itertools.count(1)

    def write_with_failure(stored_table, *args):
        should_fail = (
            stored_table.path.endswith(f"/{table}") and next(write_counter) == nth
        )
        if finished or not should_fail:
            original_write(stored_table, *args)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(StoredTable, "_write", write_with_failure)
        yield


@contextmanager
def settings(spark, **values):
    """Temporarily override Spark config; ``adaptive_enabled`` sets ``spark.sql.adaptive.enabled``."""
    values = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def task_metrics(spark, folder: Path):
    """Yield a list that is populated on exit with the block's task metrics from a separate event log."""
    folder.mkdir()
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    metrics = []
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "tasks").read_text().splitlines())
    metrics += [event["Task Metrics"] for event in events if "Task Metrics" in event]
