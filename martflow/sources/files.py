"""Lightweight metadata operations for paths on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def finished_folders(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield the names of folders in ``parent`` with a ``_SUCCESS`` marker, in descending order.

    Markers are checked lazily, so a caller that stops early avoids a file system request for each
    remaining folder.
    """
    fs, hadoop_path = _get_fs_and_path(spark, parent)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    for name in sorted((entry.getPath().getName() for entry in entries), reverse=True):
        if fs.exists(hadoop_path.suffix(f"/{name}/_SUCCESS")):
            yield name


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a path is rewritten or files are added or removed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    return (
        f"{status.getModificationTime()}-{summary.getFileCount()}-{summary.getLength()}"
    )


def get_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or under paths matching a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
