"""Jobs that ingest CSV files, build and validate models, and publish artifacts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow import project
from martflow.operators import checks, cleaning, csv_records
from martflow.operators.joins import union_all
from martflow.session import checkpoint, run_concurrently
from martflow.sources.artifact_folder import write_artifacts
from martflow.sources.csv_folder import read_folder_lines
from martflow.sources.files import qualified
from martflow.sources.schemas import RAW_TABLES
from martflow.sources.tables import Sources
from martflow.sources.warehouse import Warehouse

QUARANTINE_TABLE = "rejected_lines"
CHECK_RESULTS_TABLE = "check_results"

# Maps each raw table to the model whose monetary total is reported for it after cleaning.
_MONEY_MODELS = {
    "raw_customers": "customers",
    "raw_orders": "orders",
    "raw_payments": "stg_payments",
}


def _read_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_records.explode_delivery_lines(
        Sources(spark, data_dir).read("csv_files")
    )


def route_records(records: DataFrame) -> dict[str, DataFrame]:
    """Split parsed records by destination: a raw table or the quarantine table."""
    raw_tables = {
        name: csv_records.get_accepted_records(records, name) for name in RAW_TABLES
    }
    return {**raw_tables, QUARANTINE_TABLE: csv_records.get_rejected_lines(records)}


def load_lines(lines: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite the raw and quarantine tables from CSV lines and return the stored raw tables."""
    tables = route_records(checkpoint(csv_records.parse_records(lines)))
    writes = [partial(warehouse.table(name).replace, df) for name, df in tables.items()]
    stored = dict(zip(tables, run_concurrently(warehouse.spark, *writes)))
    return {name: stored[name] for name in RAW_TABLES}


def _union_raw_tables(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(
            "file_id", "line_number", F.lit(name).alias("table_name"), *RAW_TABLES[name]
        )
        for name, df in raw_tables.items()
    )


def csv_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load CSV files into the raw tables, quarantine invalid lines, and return the loaded records."""
    return _union_raw_tables(
        load_lines(_read_delivery_lines(spark, data_dir), Warehouse(spark, target))
    )


def csv_folder_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Like ``csv_load``, for a folder of files that are named after their raw table."""
    return _union_raw_tables(
        load_lines(read_folder_lines(spark, folder), Warehouse(spark, target))
    )


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivered line that a load would refuse, with its place and the reason."""
    return csv_records.get_rejected_lines(
        csv_records.parse_records(_read_delivery_lines(spark, data_dir))
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file from all of its values."""
    return csv_records.infer_types(Sources(spark, data_dir).read("csv_files"))


def store_check_results(
    models: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Run the declared data quality checks on built models and store the results."""
    return warehouse.table(CHECK_RESULTS_TABLE).replace(
        checks.run_check_suite(models, project.CHECKS)
    )


def deploy(
    lines: DataFrame,
    warehouse: Warehouse,
    artifact_folder: str | None = None,
    name: str = project.PROJECT_NAME,
) -> DataFrame:
    """Load data, build models, and publish the manifest and catalog only if every check passes.

    Each stage overwrites its previous output, so an interrupted deployment is safe to rerun.
    """
    raw_tables = load_lines(lines, warehouse)
    models = project.Build(raw_tables.get, warehouse).all_models()
    check_results = store_check_results(models, warehouse)
    passed = checks.all_passed(check_results)
    if passed:
        folder = artifact_folder or f"{warehouse.root}/artifacts"
        documents = project.manifest(name), project.catalog(raw_tables | models, name)
        write_artifacts(warehouse.spark, folder, name, *documents)
    check_summary = check_results.groupBy("model").agg(
        F.expr("int(count(*)) AS checks"),
        F.expr("int(count_if(NOT passed)) AS failed_checks"),
        F.expr("sum(failures) AS failures"),
    )
    row_counts = project.summarize(models).select("model", "row_count")
    return (
        row_counts.join(check_summary, "model", "left")
        .fillna(0)
        .withColumn("published", F.lit(passed))
    )


def shop_deploy(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deploy from the source CSV files and report each model's row count and failed checks."""
    return deploy(_read_delivery_lines(spark, data_dir), Warehouse(spark, target))


def clean_and_build(
    sources: Sources, warehouse: Warehouse
) -> tuple[dict[str, tuple[DataFrame, DataFrame]], dict[str, DataFrame]]:
    """Return each raw table's valid and quarantined rows, and checked models built from valid rows."""

    def clean_table(name: str) -> tuple[DataFrame, DataFrame]:
        raw_df = sources.read(name)
        valid_df, rejected_df = cleaning.split_valid_rows(
            raw_df, cleaning.REQUIRED_COLUMNS[name]
        )
        return (
            warehouse.table(f"{name}_kept").replace(valid_df),
            warehouse.table(f"{name}_quarantine").replace(rejected_df),
        )

    tasks = [partial(clean_table, name) for name in RAW_TABLES]
    cleaned = dict(zip(RAW_TABLES, run_concurrently(sources.spark, *tasks)))
    models = project.Build(lambda name: cleaned[name][0], warehouse).all_models()
    if not checks.all_passed(store_check_results(models, warehouse)):
        raise RuntimeError(
            f"checks fail on the cleaned tables; see {warehouse.root}/{CHECK_RESULTS_TABLE}"
        )
    return cleaned, models


def quarantined_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine raw rows that would fail a check, build from the rest, and reconcile row counts."""
    cleaned, models = clean_and_build(
        Sources(spark, data_dir), Warehouse(spark, target)
    )
    row_counts = union_all(
        cleaning.tally(*cleaned[name]).selectExpr(
            f"'{name}' table_name", f"'{model}' model", "*"
        )
        for name, model in _MONEY_MODELS.items()
    )
    totals = project.summarize(
        {model: models[model] for model in _MONEY_MODELS.values()}
    )
    return row_counts.join(totals.select("model", "money_total"), "model").drop("model")


def register_in_catalog(
    sources: Sources | Warehouse, warehouse: Warehouse, database: str
) -> None:
    """Register a completed build in a catalog database so that other sessions can query it.

    Raw tables and marts become external tables, and the other models become views over them.
    After a rebuild, each table's location is updated in a single statement.
    """
    spark = warehouse.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def register_table(name: str, store: Sources | Warehouse) -> None:
        table = f"{database}.{name}"
        location = qualified(spark, store.location(name))
        if spark.catalog.tableExists(table):
            spark.sql(
                f"ALTER TABLE {table} SET LOCATION {{location}}", location=location
            )
        else:
            spark.catalog.createTable(
                table, location, "parquet", store.read(name).schema
            )

    for name in RAW_TABLES:
        register_table(name, sources)
    for model in project.MODELS.values():
        if model.materialized == "table":
            register_table(model.name, warehouse)
        else:
            spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{model.name} AS "
                f"SELECT {', '.join(model.select_list)} FROM {database}.{model.reads[0]}"
                + (f" GROUP BY {model.group_by}" if model.group_by else "")
            )


JOBS = (csv_load, csv_rejects, csv_schema_inference, shop_deploy, quarantined_build)
