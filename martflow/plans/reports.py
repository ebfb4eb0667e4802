"""Jobs that trace and summarize each review run's impact and post it as pull request comments."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import (
    change_impact,
    changes,
    comments,
    rendering,
    runs,
    sql_lineage,
)
from martflow.operators.change_impact import ImpactAnalysis
from martflow.operators.changes import FILE_KEY
from martflow.operators.joins import fan_out_join, semi_join_on_keys, skew_join
from martflow.plans import changes as change_plans
from martflow.plans.impact_logs import read_logged_reports
from martflow.plans.lineage import column_graph, model_graph
from martflow.plans.master import Master
from martflow.session import checkpoint, run_concurrently
from martflow.sources.tables import Sources
from martflow.sources.warehouse import StoredTable, Warehouse

# Pull requests identified by (project, pr_number).
PullRequests = Sequence[tuple[str, int]] | None

_FILE_TABLES = ("file_snapshots", "file_diffs")


class ReportStore:
    """Storage for impact reports. Reprocessing a run replaces all its rows in every table.

    Traces are stored once per distinct request in each save, rather than once per run.
    """

    def __init__(self, warehouse: Warehouse):
        self.refused_runs = warehouse.table("refused_runs", keys=["change_id"])
        self.column_changes = warehouse.table("column_changes", keys=["change_id"])
        self.requests = warehouse.table("trace_requests", keys=["change_id"])
        self.summaries = warehouse.table("file_summaries", keys=["change_id"])
        self.traces = warehouse.table("traces")

    def save(self, review: ImpactAnalysis) -> None:
        """Append the review's traces first, then upsert the run reports that reference them."""
        version = self.traces.version() + 1
        self.traces.append(
            review.traces.withColumn("traced_in", F.lit(version)), version
        )
        explode_expr = "explode(changes) AS (column_name, change)"
        updates = {
            self.refused_runs: review.verdicts.filter("problem IS NOT NULL"),
            self.column_changes: review.analyses.selectExpr(*FILE_KEY, explode_expr),
            self.requests: review.requests.withColumn("traced_in", F.lit(version)),
            self.summaries: review.summaries,
        }
        merges = [
            partial(table.merge, df, retired=review.verdicts)
            for table, df in updates.items()
        ]
        run_concurrently(self.traces.spark, *merges)

    def affected(self) -> DataFrame:
        """Return the affected models and columns, with their depth, for each run and request."""
        requests = self.requests.read().drop("file_path", "model_name", "success")
        return fan_out_join(
            requests, self.traces.read(), [*change_impact.TRACE_KEY, "traced_in"]
        )


def _select_runs(
    sources: Sources,
    change_ids: Sequence[int] | None,
    pull_requests: PullRequests = None,
) -> DataFrame:
    """Decode and validate runs matching ``change_ids`` or ``pull_requests`` (default: all runs)."""
    change_runs = sources.read("change_runs")
    if change_ids is not None or pull_requests is not None:
        predicate = F.col("change_id").isin(list(change_ids or ()))
        for project, pr_number in pull_requests or ():
            predicate |= (F.col("project") == project) & (
                F.col("pr_number") == pr_number
            )
        change_runs = change_runs.filter(predicate)
    return checkpoint(runs.decode_and_validate(change_runs))


def _get_latest_accepted_runs(decoded_runs: DataFrame) -> DataFrame:
    """Return the latest accepted run for each pull request."""
    latest_ids = runs.get_latest_runs(decoded_runs.filter("problem IS NULL")).select(
        "change_id"
    )
    return checkpoint(decoded_runs.join(latest_ids, "change_id", "left_semi"))


def _review_runs(
    sources: Sources,
    decoded_runs: DataFrame,
    master: Master | None,
    warehouse: Warehouse,
) -> ImpactAnalysis:
    """Analyze and trace ``decoded_runs``, reading only their files, and store the results.

    Tracing uses the ``master`` lineage if provided, and the source edge tables otherwise.
    """
    spark = sources.spark

    def analyze_runs() -> tuple[DataFrame, DataFrame]:
        accepted_runs = decoded_runs.filter("problem IS NULL")
        file_dfs = map(
            semi_join_on_keys(accepted_runs, "change_id"),
            map(sources.read, _FILE_TABLES),
        )
        analyses = checkpoint(
            changes.analyse_changes(
                *file_dfs, runs.explode_manifest_nodes(accepted_runs)
            )
        )
        edges = master.model_edges if master else sources.read("model_edges")
        requests = change_impact.mark_traceable(
            changes.build_impact_requests(analyses), edges
        )
        return analyses, checkpoint(requests)

    (analyses, requests), model_lineage, column_lineage = run_concurrently(
        spark,
        analyze_runs,
        master.models if master else partial(model_graph, spark, sources.folder),
        master.columns if master else partial(column_graph, spark, sources.folder),
    )
    model_traces, column_traces = run_concurrently(
        spark,
        partial(change_impact.trace_models, requests, model_lineage),
        partial(change_impact.trace_columns, requests, column_lineage),
    )
    traces = checkpoint(model_traces.unionByName(column_traces))
    summaries = checkpoint(change_impact.summarize_files(analyses, requests, traces))
    validation_results = decoded_runs.select("change_id", "problem", "exit_code")
    review = ImpactAnalysis(validation_results, analyses, requests, traces, summaries)
    ReportStore(warehouse).save(review)
    return review


def change_impact_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    change_ids: Sequence[int] | None = None,
    pull_requests: PullRequests = None,
) -> DataFrame:
    """Validate, classify and trace runs, store the reports, and summarize each changed model.

    Processes all runs unless filtered by ``change_ids`` or ``pull_requests``, and uses the master
    lineage in ``target`` if it exists. Rejected runs and requests for models missing from the
    lineage are recorded without failing the job.
    """
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, target)
    selected_runs = _select_runs(sources, change_ids, pull_requests)
    return _review_runs(
        sources, selected_runs, Master.stored(warehouse), warehouse
    ).summaries


def proposed_column_impact(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    change_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Trace changed columns through both the deployed lineage and each run's proposed SQL lineage.

    A row with only ``proposed_depth`` is an added dependency; one with only ``deployed_depth`` is
    a removed dependency. Uses the master lineage in ``target``, building it if it does not exist.
    """
    sources = Sources(spark, data_dir)
    accepted_runs = _select_runs(sources, change_ids).filter("problem IS NULL")
    snapshots, diffs = map(
        semi_join_on_keys(accepted_runs, "change_id"), map(sources.read, _FILE_TABLES)
    )
    nodes = runs.explode_manifest_nodes(accepted_runs)
    warehouse = Warehouse(spark, target)
    requests = changes.build_impact_requests(
        changes.analyse_changes(snapshots, diffs, nodes)
    )
    column_requests, master = run_concurrently(
        spark,
        lambda: checkpoint(requests.filter("mode = 'columns'")),
        partial(Master.stored_or_built, sources, warehouse),
    )
    proposed_edges = sql_lineage.column_lineage(
        snapshots, accepted_runs, nodes, master.catalog
    )
    return sql_lineage.proposed_impact(
        column_requests, master.column_edges, proposed_edges
    )


def run_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each accepted run's file, model and trace request counts as JSON."""
    sources = Sources(spark, data_dir)
    totals = change_impact.summarize_runs(
        runs.filter_accepted_runs(sources.read("change_runs")),
        change_plans.changed_files(spark, data_dir),
        change_impact.mark_traceable(
            change_plans.impact_requests(spark, data_dir), sources.read("model_edges")
        ),
    )
    return (
        Warehouse(spark, target)
        .table("run_summaries", file_format="json")
        .replace(totals)
    )


def breaking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the columns, models and projects that still depend on each removed column."""
    files = change_plans.changed_model_files(spark, data_dir)
    resolved_files = changes.resolve_models(
        files, change_plans.manifest_nodes(spark, data_dir)
    )
    removed_columns, graph = run_concurrently(
        spark,
        lambda: checkpoint(
            change_impact.find_removed_columns(changes.column_diff(resolved_files))
        ),
        lambda: column_graph(spark, data_dir),
    )
    return change_impact.find_breaking_changes(removed_columns, graph)


def change_rebuild_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nodes each run must rebuild: its changed models and everything downstream."""
    resolved_files = change_plans.model_lookup(spark, data_dir)
    changed_models, graph = run_concurrently(
        spark,
        lambda: checkpoint(change_impact.find_changed_models(resolved_files)),
        lambda: model_graph(spark, data_dir),
    )
    return change_impact.plan_rebuild(changed_models, graph)


def report_comment_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each accepted run's changes and logged traces as a Markdown comment."""
    accepted_runs = runs.filter_accepted_runs(
        Sources(spark, data_dir).read("change_runs")
    )
    analyses = change_plans.analyses(spark, data_dir)
    return rendering.render(
        checkpoint(accepted_runs.select("change_id", *runs.PULL_REQUEST_KEY)),
        change_plans.changed_files(spark, data_dir),
        rendering.findings_from_logs(analyses, read_logged_reports(spark, data_dir)),
    )


def report_comment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split queued reports that exceed the comment length limit into numbered parts."""
    queued_reports = comments.get_queued_reports(
        Sources(spark, data_dir).read("review_comments")
    )
    return comments.split_reports(queued_reports.select("comment_id", "body"))


def comment_store(warehouse: Warehouse) -> StoredTable:
    """Return the table of posted comments for all pull requests."""
    return warehouse.table("posted_comments", keys=["comment_id"])


def _upsert_comments(
    parts: DataFrame, source_comments: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert new report parts, replacing each pull request's previous report comments.

    Actions are planned against the stored table, so reposting only rewrites the same bodies.
    New posted comments from ``source_comments`` are merged into the table first. Deleted comment
    ids are kept as tombstones so that a stale export cannot restore them.
    """
    store = comment_store(warehouse)
    tombstones = warehouse.table("deleted_comments", keys=["comment_id"])
    new_comments = comments.posted_comments(source_comments)
    for table in filter(StoredTable.exists, (store, tombstones)):
        new_comments = new_comments.join(table.read(), "comment_id", "left_anti")
    store.merge(new_comments)
    posted_comments = store.read()
    actions = checkpoint(comments.plan_comment_upserts(parts, posted_comments))
    deletes = actions.filter("action = 'delete'")
    tombstones.merge(deletes.select("comment_id"))
    store.merge(
        comments.get_upserted_comments(actions, posted_comments), retired=deletes
    )
    return actions.drop("queued_at")


def _render_and_post_reports(
    sources: Sources,
    latest_runs: DataFrame,
    review: ImpactAnalysis,
    warehouse: Warehouse,
) -> DataFrame:
    """Render and post reports for ``latest_runs`` (one per pull request) and return the actions."""
    reports = rendering.render(
        latest_runs.selectExpr(
            *runs.PULL_REQUEST_KEY, "started_at AS created_at", "change_id"
        ),
        changes.changed_files(
            semi_join_on_keys(latest_runs, "change_id")(sources.read("file_snapshots"))
        ),
        rendering.findings_from_review(review, latest_runs),
    )
    return _upsert_comments(
        comments.split_pages(reports), sources.read("review_comments"), warehouse
    )


def report_comment_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each pull request's latest queued report and return the comment actions."""
    source_comments = Sources(spark, data_dir).read("review_comments")
    parts = comments.split_reports(
        comments.get_latest_reports(comments.get_queued_reports(source_comments))
    )
    return _upsert_comments(parts, source_comments, Warehouse(spark, target))


def change_impact_comment(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    change_ids: Sequence[int] | None = None,
    pull_requests: PullRequests = None,
) -> DataFrame:
    """Build and store impact reports from snapshots, then post the latest for each pull request.

    Runs are selected and traced as in ``change_impact_report``; other pull requests are not
    modified. Returns the actions applied to the stored comments.
    """
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, target)
    selected_runs = _select_runs(sources, change_ids, pull_requests)
    review = _review_runs(sources, selected_runs, Master.stored(warehouse), warehouse)
    return _render_and_post_reports(
        sources,
        _get_latest_accepted_runs(selected_runs.drop("nodes")),
        review,
        warehouse,
    )


def pull_request_review(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Review and comment on each pull request whose latest run has no posted report yet.

    Tracing uses the master lineage in ``target``, building it if it does not exist. Returns each
    reviewed run with the comment it overwrites and all its impacted models.
    """
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, target)

    def find_pending_runs() -> DataFrame:
        posted_comments = comments.posted_comments(sources.read("review_comments"))
        posted_reports = comments.summarize_posted_reports(posted_comments)
        change_runs = sources.read("change_runs")
        start_times = change_runs.select(
            "change_id", *runs.PULL_REQUEST_KEY, "started_at"
        )
        unreported = checkpoint(
            skew_join(start_times, posted_reports, runs.PULL_REQUEST_KEY, "left")
            .filter("reported_at IS NULL OR reported_at < started_at")
            .select("change_id", "comment_id")
        )
        candidates = runs.decode_and_validate(
            semi_join_on_keys(unreported, "change_id")(change_runs)
        )
        return _get_latest_accepted_runs(
            checkpoint(candidates.join(unreported, "change_id"))
        )

    pending_runs, master = run_concurrently(
        spark, find_pending_runs, partial(Master.stored_or_built, sources, warehouse)
    )
    review = _review_runs(sources, pending_runs, master, warehouse)
    _render_and_post_reports(sources, pending_runs, review, warehouse)
    reviewed_runs = pending_runs.select(
        *runs.PULL_REQUEST_KEY, "change_id", "comment_id"
    )
    return change_impact.find_impacted_models(reviewed_runs, review, master.manifest)


JOBS = (
    change_impact_report,
    run_summary,
    breaking_changes,
    change_rebuild_plan,
    report_comment_render,
    report_comment_split,
    report_comment_upsert,
    change_impact_comment,
    pull_request_review,
    proposed_column_impact,
)
