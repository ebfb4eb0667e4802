"""Read CSV files in input splits so that no file has to fit in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.operators.joins import skew_join
from martflow.session import checkpoint
from martflow.sources.schemas import RAW_TABLES


def read_seed(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a trusted CSV file with a header, inferring the schema if none is given.

    Any malformed line fails the read. Use ``read_folder_lines`` if such lines must be quarantined.
    """
    reader = spark.read.options(
        header=True, escape='"', mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def read_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``<raw table>*.csv`` file under ``folder`` as numbered lines.

    ``file_id`` is the file path. The line number is the line's position within its split plus the
    number of lines in the file's preceding splits.
    """
    glob = "{" + ",".join(RAW_TABLES) + "}*.csv"
    text_df = spark.read.text(
        folder, lineSep="\n", pathGlobFilter=glob, recursiveFileLookup=True
    )
    lines_df = checkpoint(
        text_df.select(
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    window = Window.partitionBy("file_id").orderBy("split")
    splits_df = (
        lines_df.groupBy("file_id", "split")
        .agg(
            F.count("*").alias("lines"), F.min(F.struct("serial", "line")).alias("top")
        )
        .select(
            "file_id",
            "split",
            F.regexp_extract("file_id", f"/({'|'.join(RAW_TABLES)})[^/]*$", 1).alias(
                "table_name"
            ),
            F.regexp_replace(F.first("top.line").over(window), "\\A\ufeff", "").alias(
                "header"
            ),
            (F.sum("lines").over(window) - F.col("lines") - F.col("top.serial")).alias(
                "shift"
            ),
        )
    )
    return skew_join(lines_df, splits_df, ["file_id", "split"]).selectExpr(
        "file_id", "table_name", "header", "serial + shift + 1 AS line_number", "line"
    )
