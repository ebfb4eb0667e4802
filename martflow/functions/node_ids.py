"""Parse node ids of the form ``kind.project.name`` and build lineage URLs for them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.functions.text import strip

LINEAGE_BASE_URL = "https://lineage.example/index.html"


def project_of(node_id: str) -> Column:
    """Return the untrimmed second segment of column ``node_id``, or an empty string if missing."""
    return F.expr(f"split_part({node_id}, '.', 2)")


def reported_project(node_id: str) -> Column:
    """Return the trimmed project name used in reports, or null if blank or missing."""
    return F.nullif(strip(project_of(node_id)), F.lit(""))


def lineage_url(
    node_id: Column | str, column: Column, base_url: str = LINEAGE_BASE_URL
) -> Column:
    """Build the node's lineage viewer URL, focused on ``column`` if it is not null."""
    focus_params = F.concat(F.lit("&column="), column, F.lit("&focus=true"))
    return F.concat_ws(
        "",
        F.lit(f"{base_url}?model="),
        node_id,
        F.lit("&children=all&parents=all"),
        focus_params,
    )
