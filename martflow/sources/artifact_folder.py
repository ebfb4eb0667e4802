"""Read and write the shared folder that projects use to exchange artifacts.

Each deployment creates a folder ``<project>/release-<id>`` with ``manifest.json``, ``catalog.json``
and the commit marker ``complete.json``, which is written last. A manifest and catalog written
directly to ``<project>`` by another tool are also read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.per_value import limit_arrow_batch_bytes
from martflow.sources.files import write_text


def write_artifacts(
    spark: SparkSession, folder: str, project: str, manifest: dict, catalog: dict
) -> None:
    """Publish a manifest and catalog atomically; on failure, the previous release stays current."""
    release_path = f"{folder}/{project}/release-{uuid.uuid4().hex}"
    for name, document in (
        ("manifest", manifest),
        ("catalog", catalog),
        ("complete", {}),
    ):
        write_text(spark, f"{release_path}/{name}.json", json.dumps(document, indent=2))


def read_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    """Read one ``artifacts`` row per complete release, timestamped by its last modified file."""
    limit_arrow_batch_bytes(spark)
    glob = "{manifest,catalog,complete}.json"
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=glob, recursiveFileLookup=True
    )
    path_pattern = "([^/]+)(/release-[0-9a-f]{32})?/[^/]+$"
    return (
        files_df.groupBy(
            F.regexp_extract("path", path_pattern, 1).alias("project"),
            F.regexp_extract("path", path_pattern, 2).alias("release"),
        )
        .agg(
            F.expr("CAST(max(modificationTime) AS TIMESTAMP_NTZ) AS published_at"),
            F.expr(
                "max(string(content)) FILTER (WHERE path LIKE '%/manifest.json') manifest_json"
            ),
            F.expr(
                "max(string(content)) FILTER (WHERE path LIKE '%/catalog.json') catalog_json"
            ),
            F.expr("any(path LIKE '%/complete.json') AS complete"),
        )
        .filter("complete OR release = ''")
        .drop("complete", "release")
        .selectExpr(
            "xxhash64(project, manifest_json, catalog_json) AS artifact_id", "*"
        )
    )
