"""Split reports into size-limited pull request comments and match them to existing comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.comment_parts import split_comment_body
from martflow.operators.joins import skew_join
from martflow.operators.ranking import add_running_total
from martflow.operators.runs import PULL_REQUEST_KEY
from martflow.session import checkpoint

# The comment size limit in code points, and the markers that identify a report and its parts.
COMMENT_LIMIT = 60000
REPORT_MARKER = "<!-- model-change-report -->"
PART_MARKER = "<!-- model-change-report-part:%s/%s -->"

_SLOT_KEY = [*PULL_REQUEST_KEY, "slot"]
_REPORT_ORDER = ["digits", "number", "comment_id"]


def get_queued_reports(comments: DataFrame) -> DataFrame:
    """Return the reports queued for posting."""
    return comments.filter("status = 'queued' AND body IS NOT NULL").drop("status")


def posted_comments(comments: DataFrame) -> DataFrame:
    """Return posted comments, with ``is_report`` set on those containing the report marker."""
    is_report = F.coalesce(F.col("body").contains(REPORT_MARKER), F.lit(False))
    return (
        comments.filter("status = 'posted'")
        .drop("status")
        .withColumn("is_report", is_report)
    )


def _cut(reports: DataFrame, limit: int) -> DataFrame:
    other_cols = reports.drop("body").columns
    return (
        reports.withColumn("texts", split_comment_body(F.col("body"), limit))
        .withColumn("part_count", F.size("texts"))
        .selectExpr(*other_cols, "part_count", "posexplode(texts) AS (place, body)")
        .selectExpr(*other_cols, "place + 1 AS part_index", "part_count", "body")
    )


def _add_part_headers(parts: DataFrame) -> DataFrame:
    header = F.format_string(
        f"{REPORT_MARKER}\n{PART_MARKER}\n\n", "part_index", "part_count"
    )
    return parts.withColumn(
        "body", F.concat_ws("", F.when(F.col("part_count") > 1, header), "body")
    )


def split_reports(reports: DataFrame, limit: int = COMMENT_LIMIT) -> DataFrame:
    """Split each ``body`` into one row per comment, adding part headers if there are several."""
    return _add_part_headers(_cut(reports, limit))


def split_pages(pages: DataFrame, limit: int = COMMENT_LIMIT) -> DataFrame:
    """Split one paginated report per pull request into comments, like ``split_reports``."""
    parts = checkpoint(_cut(pages, limit).withColumnRenamed("part_index", "place"))
    counts = parts.groupBy(*PULL_REQUEST_KEY).agg(F.count("*").alias("part_count"))
    numbered = add_running_total(
        parts, PULL_REQUEST_KEY, ["page", "place"], F.lit(1), "part_index"
    )
    return _add_part_headers(
        skew_join(
            numbered.drop("page", "place", "part_count"), counts, PULL_REQUEST_KEY
        )
    )


def get_latest_reports(queued: DataFrame) -> DataFrame:
    """Return the ``created_at`` and ``body`` of each pull request's latest queued report."""
    return queued.groupBy(*PULL_REQUEST_KEY).agg(
        F.expr("max_by(body, struct(created_at, comment_id)) AS body"),
        F.expr("max(created_at) AS created_at"),
    )


def _parse_report_comments(posted: DataFrame) -> DataFrame:
    # Part numbers can be arbitrarily long, so sort them by length and text instead of casting.
    part_number = F.regexp_extract("body", PART_MARKER % ("([0-9]+)", "[0-9]+"), 1)
    return (
        posted.filter("is_report")
        .select(
            *PULL_REQUEST_KEY, "comment_id", "created_at", part_number.alias("number")
        )
        .withColumn(
            "number", F.expr("IF(number = '', '1', trim(LEADING '0' FROM number))")
        )
        .withColumn("digits", F.length("number"))
    )


def summarize_posted_reports(posted: DataFrame) -> DataFrame:
    """Return the first report ``comment_id`` and latest report time per reported pull request."""
    first_comment_id = F.min_by("comment_id", F.struct(*_REPORT_ORDER)).alias(
        "comment_id"
    )
    grouped_reports = _parse_report_comments(posted).groupBy(*PULL_REQUEST_KEY)
    return grouped_reports.agg(
        first_comment_id, F.max("created_at").alias("reported_at")
    )


def plan_comment_upserts(parts: DataFrame, posted: DataFrame) -> DataFrame:
    """Plan the updates, creates and deletes that sync each pull request's report with ``parts``.

    Parts are matched by position (``slot``) to existing report comments, which are ordered by
    part number and then by id. ``queued_at`` is the new report's timestamp.
    """
    parts = checkpoint(
        parts.withColumnsRenamed({"part_index": "slot", "created_at": "queued_at"})
    )
    existing = _parse_report_comments(posted).drop("created_at")
    existing = skew_join(
        existing, parts.filter("slot = 1").select(*PULL_REQUEST_KEY), PULL_REQUEST_KEY
    )
    numbered = add_running_total(
        existing, PULL_REQUEST_KEY, _REPORT_ORDER, F.lit(1), "slot"
    )
    return numbered.join(parts, _SLOT_KEY, "full").selectExpr(
        *PULL_REQUEST_KEY,
        "int(slot) AS slot",
        "IF(comment_id IS NULL, 'create', IF(body IS NULL, 'delete', 'update')) AS action",
        "comment_id",
        "body",
        "queued_at",
    )


def get_upserted_comments(actions: DataFrame, posted: DataFrame) -> DataFrame:
    """Return the updated and created comments in the schema of ``posted``.

    New comments get unused negative ids to avoid collisions with ids from the code host.
    """
    new_bodies = actions.filter("action = 'update'").select("comment_id", "body")
    updated = posted.drop("body").join(new_bodies, "comment_id")
    min_id = posted.selectExpr("least(min(comment_id), 0)").scalar()
    created = actions.filter("action = 'create'").withColumns(
        {
            "comment_id": min_id - 1 - F.monotonically_increasing_id(),
            "created_at": F.col("queued_at"),
            "is_report": F.lit(True),
        }
    )
    return updated.select(*posted.columns).union(created.select(*posted.columns))
