"""Streaming jobs that maintain review summaries, trace outcomes and the master manifest.

Each job is a streaming aggregation whose updated rows are upserted into a stored table. Spark
disables adaptive query execution in a stateful stream's session, so micro-batches that feed joins
are first moved to the caller's session, where skewed partitions can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import artifacts, changes, impact_logs, runs
from martflow.operators.joins import (
    broadcast_if_small,
    build_key_filter,
    semi_join_on_keys,
    skew_join,
)
from martflow.session import checkpoint, materialize_to_parquet
from martflow.sources.tables import Sources
from martflow.sources.warehouse import Warehouse
from martflow.streaming.runner import (
    Options,
    read_stream,
    run_available_now,
    deduplicate_arrow_batches,
)

# Maps each summary column to the change type it counts.
_TYPE_COUNTS = {
    "columns_only": changes.COLUMNS_ONLY,
    "other_sql_only": changes.OTHER_SQL_ONLY,
    "both_kinds": changes.BOTH,
    "undetermined": changes.UNDETERMINED,
}


def stream_change_classification(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: Options = None,
) -> DataFrame:
    """Maintain a summary of each pull request's latest accepted push as runs arrive.

    Only the latest push is classified, so a late-arriving older run just increments the run count.
    """
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, target)
    summary_table = warehouse.table(
        "pull_request_summaries", keys=runs.PULL_REQUEST_KEY
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = materialize_to_parquet(
            batch_df.select(*runs.PULL_REQUEST_KEY, "runs", "change_id"), spark
        )
        filter_to_latest = semi_join_on_keys(latest_df, "change_id")
        snapshots_df, diffs_df = (
            filter_to_latest(sources.read(name).filter(changes.is_model_file()))
            for name in ("file_snapshots", "file_diffs")
        )
        counts_df = (
            changes.classify_changes(
                changes.changed_model_files(snapshots_df), diffs_df
            )
            .groupBy("change_id")
            .agg(
                *(
                    F.count_if(F.col("change_type") == v).alias(k)
                    for k, v in _TYPE_COUNTS.items()
                )
            )
        )
        summary_df = latest_df.join(counts_df, "change_id", "left").fillna(0)
        summary_table.merge(
            summary_df.select(*latest_df.columns, *_TYPE_COUNTS), batch_id
        )

    accepted_df = runs.filter_accepted_runs(
        read_stream(sources, "change_runs", options)
    )
    pull_requests_df = runs.get_latest_runs(accepted_df, F.count("*").alias("runs"))
    return run_available_now(pull_requests_df, summary_table, write_batch)


def stream_trace_outcomes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: Options = None,
) -> DataFrame:
    """Maintain daily counts of failed, unparsed, impactful and no-impact calls as logs arrive."""
    table = Warehouse(spark, target).table(
        "trace_outcomes", keys=["log_date", "outcome"]
    )
    # Parse the outputs before deduplicating so that only a few small columns are shuffled.
    calls_df = impact_logs.parse_reports(
        read_stream(Sources(spark, data_dir), "tool_outputs", options)
    ).selectExpr(
        "output_id",
        "date(logged_at) log_date",
        "outcome",
        "bigint(size(models)) models",
    )
    daily_outcomes_df = (
        impact_logs.deduplicate_calls(deduplicate_arrow_batches(calls_df))
        .groupBy(*table.keys)
        .agg(
            F.count("*").alias("calls"),
            F.sum("models").alias("models_reported"),
            F.max("models").alias("widest_impact"),
        )
    )
    return run_available_now(daily_outcomes_df, table)


def stream_manifest_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: Options = None,
) -> DataFrame:
    """Maintain the master manifest by inserting, updating and deleting nodes as projects deploy.

    All current copies of a node are stored as fallbacks in case its owning project drops it.
    They are updated after the master because retrying a failed master write needs the old copies.
    """
    warehouse = Warehouse(spark, target)
    copies_table = warehouse.table(
        "manifest_copies", keys=["project"], order="unique_id"
    )
    master_table = warehouse.table("live_master_manifest", keys=["unique_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = materialize_to_parquet(batch_df, spark)
        copies_df = checkpoint(artifacts.manifest_copies(latest_df))
        candidates_df, affected_ids_df = copies_df, None
        if copies_table.exists():
            projects_df = broadcast_if_small(latest_df.select("project"))
            old_df = skew_join(
                copies_table.read(build_key_filter(latest_df, "project")),
                projects_df,
                "project",
            )
            affected_ids_df = checkpoint(
                old_df.unionByName(copies_df).select("unique_id").distinct()
            )
            other_copies_df = semi_join_on_keys(affected_ids_df, "unique_id")(
                copies_table.read()
            )
            other_copies_df = skew_join(other_copies_df, projects_df, "project", "anti")
            candidates_df = copies_df.unionByName(other_copies_df)
        master_table.merge(
            artifacts.deduplicate_nodes(candidates_df),
            batch_id,
            retired=affected_ids_df,
        )
        copies_table.merge(copies_df, batch_id, retired=latest_df)

    artifacts_df = read_stream(Sources(spark, data_dir), "artifacts", options)
    return run_available_now(
        artifacts.get_latest_artifacts(artifacts_df, "manifest_json"),
        master_table,
        write_batch,
    )


JOBS = (stream_change_classification, stream_trace_outcomes, stream_manifest_merge)
