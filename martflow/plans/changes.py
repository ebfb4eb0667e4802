"""Change analysis for review runs: changed files, columns and models, and the lineage to trace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import changes, pull_requests, runs
from martflow.operators.changes import COLUMN_CHANGES, FILE_KEY
from martflow.sources.tables import Sources


def analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each changed model file with its column changes, change type and manifest node."""
    sources = Sources(spark, data_dir)
    return changes.analyse_changes(
        sources.read("file_snapshots"),
        sources.read("file_diffs"),
        manifest_nodes(spark, data_dir),
    )


def _read_model_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).read("file_diffs").filter(changes.is_model_file())


def _read_latest_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = Sources(spark, data_dir)
    return pull_requests.get_latest_edits(
        sources.read("change_runs"), sources.read("file_snapshots")
    )


def run_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's settings and manifest, reporting any problem that prevents analysis."""
    validated = runs.validate(Sources(spark, data_dir).read("change_runs"))
    return validated.select("change_id", "problem", "exit_code")


def manifest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each run's manifest into one row per node."""
    return runs.explode_manifest_nodes(Sources(spark, data_dir).read("change_runs"))


def changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that each run adds, removes or modifies."""
    return changes.changed_files(Sources(spark, data_dir).read("file_snapshots"))


def changed_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base and head SQL of each changed model file."""
    return changes.changed_model_files(Sources(spark, data_dir).read("file_snapshots"))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each SQL file's output columns, with their expressions and the select list's line range."""
    sql_files = (
        Sources(spark, data_dir)
        .read("file_snapshots")
        .filter(
            F.col("file_path").endswith(changes.MODEL_SUFFIX)
            & F.col("content").isNotNull()
        )
        .select("change_id", "side", "file_path", "content")
        .distinct()
    )
    return changes.extract_select_columns(sql_files, "content")


def column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that each changed model file adds, removes and modifies."""
    return changes.column_diff(changed_model_files(spark, data_dir)).select(
        *FILE_KEY,
        *(
            F.array_join(change_kind, ",").alias(f"{change_kind}_columns")
            for change_kind in COLUMN_CHANGES
        ),
    )


def diff_hunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changed line ranges on both sides of every diff."""
    return changes.parse_diff_hunks(Sources(spark, data_dir).read("file_diffs"))


def change_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag edits inside and outside the select list in each changed model's base and head SQL."""
    files = changed_model_files(spark, data_dir)
    return changes.change_regions(files, _read_model_diffs(spark, data_dir))


def change_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each model change as affecting columns, other SQL, both or neither."""
    files = changed_model_files(spark, data_dir)
    return changes.classify_changes(files, _read_model_diffs(spark, data_dir)).select(
        *FILE_KEY,
        "change_type",
        *(
            F.size(change_kind).alias(f"{change_kind}_count")
            for change_kind in COLUMN_CHANGES
        ),
    )


def model_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each changed model file against its run's manifest, falling back to the file name."""
    files = changed_model_files(spark, data_dir).select(*FILE_KEY)
    return changes.resolve_models(files, manifest_nodes(spark, data_dir))


def impact_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct model and column lineage traces required by each run's changes."""
    return changes.build_impact_requests(analyses(spark, data_dir))


def column_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each project's columns by how many pull requests have changed them."""
    return pull_requests.rank_column_churn(_read_latest_edits(spark, data_dir))


def concurrent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pull requests that change the same models within a week and may conflict."""
    return pull_requests.find_concurrent_changes(_read_latest_edits(spark, data_dir))


JOBS = (
    run_validation,
    manifest_nodes,
    changed_files,
    changed_model_files,
    select_columns,
    column_diff,
    diff_hunks,
    change_regions,
    change_classification,
    model_lookup,
    impact_requests,
    column_churn,
    concurrent_changes,
)
