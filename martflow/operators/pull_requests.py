"""Column churn and concurrent changes across pull requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators import changes
from martflow.operators.joins import fan_out_join, skew_join
from martflow.operators.ranking import rank_by_count
from martflow.operators.runs import get_latest_runs
from martflow.session import checkpoint


def get_latest_edits(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the changed model files and column ``changes`` of each pull request's latest push."""
    files = skew_join(
        changes.changed_model_files(snapshots), get_latest_runs(runs), "change_id"
    )
    return changes.column_diff(files).select(
        "project", "pr_number", "started_at", "file_path", "changes"
    )


def rank_column_churn(edits: DataFrame) -> DataFrame:
    """Rank the columns in each project by the number of pull requests that change them."""
    churn = (
        edits.selectExpr("*", "explode(changes) AS (column_name, how)")
        .groupBy("project", "file_path", "column_name")
        .agg(
            *(
                F.expr(f"count_if(how = '{kind}') AS times_{kind}")
                for kind in changes.COLUMN_CHANGES
            ),
            F.expr("count(*) AS pull_requests"),
            F.expr("date(max(started_at)) AS last_changed"),
        )
    )
    return rank_by_count(churn, "project", "pull_requests", "churn_rank")


def find_concurrent_changes(edits: DataFrame, days: int = 7) -> DataFrame:
    """Find pairs of pull requests in a project that change the same file at most ``days`` apart.

    Uses a range join with time buckets of that length. Each edit joins only to edits of the same
    file in its own bucket and the next, so the cost scales with the output size.
    """
    join_keys = ["project", "file_path", "period"]
    edits = checkpoint(
        edits.selectExpr(
            "project",
            "file_path",
            f"floor(unix_date(date(started_at)) / {days}) AS period",
            "struct(started_at, pr_number, map_keys(changes) AS columns) AS edit",
        )
    )
    exploded = edits.withColumn("period", F.expr("explode(array(period, period + 1))"))
    return (
        fan_out_join(
            exploded.toDF(*join_keys, "earlier"),
            edits.toDF(*join_keys, "later"),
            join_keys,
        )
        .filter(
            f"earlier < later AND later.started_at <= earlier.started_at + INTERVAL {days} DAYS"
        )
        .groupBy(
            "project",
            F.expr("least(earlier.pr_number, later.pr_number) AS first_pr"),
            F.expr("greatest(earlier.pr_number, later.pr_number) AS second_pr"),
        )
        .agg(
            F.expr("count(*) AS shared_files"),
            F.expr(
                "sum(size(array_intersect(earlier.columns, later.columns))) AS shared_columns"
            ),
        )
    )
