"""Versioned Parquet tables that an interrupted write cannot corrupt or leave with duplicate rows.

Each write goes to a new version folder and is committed only once Spark adds the ``_SUCCESS``
marker. Nothing is renamed, overwritten or deleted, so these guarantees also hold on object
stores. A table consists of its latest full snapshot plus subsequent increments. Only one job may
write to a table at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martflow.operators.joins import BloomKeyFilter, skew_join, union_all
from martflow.session import new_scratch_path
from martflow.sources.files import (
    finished_folders,
    get_size_bytes,
    get_path_fingerprint,
)

# Compact a table into a full snapshot after this many merges to keep reads cheap.
MAX_INCREMENTS = 16

# Above this total size, increments may have too many keys to broadcast, so use a Bloom filter.
_SIEVED_BYTES = 2 << 20

_NO_BATCH = -1
_VERSION_FOLDER_PATTERN = re.compile(
    r"(?P<version>\d+)-(?P<kind>full|increment)(?:-batch(?P<batch>\d+)(?:-by-(?P<writer>\w+))?)?-"
)

# Lookups in a sorted table read whole Parquet pages, so keep the pages small.
_SORTED_WRITE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


class _VersionFolder(NamedTuple):
    path: str
    version: int
    is_full: bool
    batch: int
    writer: str | None


@dataclass(eq=False)
class StoredTable:
    """A versioned warehouse table. Merging requires ``keys``.

    ``append`` and ``merge`` accept a monotonically increasing ``batch`` ID. It is committed with
    the data, and committed batches are skipped, which makes retries idempotent. Batch IDs are
    scoped to a ``writer``, so a table containing another writer's batches is rejected. If ``order``
    is set, rows are sorted by that column so that filters on it benefit from data skipping.
    """

    spark: SparkSession
    path: str
    keys: list[str]
    file_format: str
    order: str | None = None
    writer: str | None = None
    _schema: StructType | None = field(default=None, init=False)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._folders())

    def version(self) -> int:
        """Return the latest committed version, starting at 0, or -1 if there is none."""
        return max((folder.version for folder in self._folders()), default=-1)

    def last_batch(self) -> int:
        """Return the last batch ID committed since the table was last replaced, or -1."""
        folders = self._folders()
        if self.writer and (
            others := {f.writer for f in folders} - {None, self.writer}
        ):
            raise ValueError(
                f"{self.path} is kept by {others.pop()}; {self.writer} needs its own"
            )
        return max((folder.batch for folder in folders), default=_NO_BATCH)

    def locations(self) -> list[str]:
        """Return the active version paths. Other versions can expire once they have no readers."""
        return [folder.path for folder in self._folders()]

    def read(self, predicate: Column | str = "true") -> DataFrame:
        """Read current rows matching ``predicate``; keyed tables may only be filtered on keys."""
        folders = self._folders()
        if not folders:
            raise FileNotFoundError(f"no finished write under {self.path}")
        df = self._scan(folders).filter(predicate)
        if "_version" not in df.columns:
            return df
        if len(folders) > 1:
            keys = df.schema["_version"].metadata["keys"]
            increments_df = self._scan(folders[1:]).filter(predicate)
            latest_versions_df = increments_df.groupBy(*keys).agg(
                F.max("_version").alias("_newest")
            )
            base_size, *increment_sizes = (
                get_size_bytes(self.spark, f.path) for f in folders
            )
            unchanged_dfs = []
            if _SIEVED_BYTES < sum(increment_sizes) < base_size:
                bloom_filter = BloomKeyFilter(increments_df.select(*keys))
                df, unchanged_dfs = bloom_filter.passed(df), [bloom_filter.refused(df)]
            df = skew_join(df, latest_versions_df, keys, "left", null_safe=True)
            df = union_all(
                [df.filter("_newest IS NULL OR _version = _newest"), *unchanged_dfs]
            )
        return df.filter("NOT _retired").drop("_version", "_retired", "_newest")

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        self._write(self._flagged(df) if self.keys else df, "full", None)
        return self.read()

    def append(self, df: DataFrame, batch: int) -> DataFrame:
        """Append ``df`` to a table without keys and return the batch's stored rows.

        Sorted tables serve lookups, so their increments are compacted periodically.
        """
        if batch > (last_batch := self.last_batch()):
            if self.order and len(self._folders()) > MAX_INCREMENTS:
                self._write(self.read(), "full", last_batch)
            self._write(self._conformed(df), "increment", batch)
        return self._scan(
            [folder for folder in self._folders() if folder.batch == batch]
        )

    def merge(
        self, df: DataFrame, batch: int | None = None, retired: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all stored rows for every key in ``df`` or ``retired``.

        Keys in ``retired`` with no new rows are deleted. Only the changes are written, so the
        cost scales with the batch size rather than the table size.
        """
        if not self.keys:
            raise ValueError(f"a merge into {self.path} needs keys")
        if batch is not None and batch <= self.last_batch():
            return
        folders = self._folders()
        changes_df = self._flagged(self._conformed(df))
        if retired is not None and folders:
            tombstones_df = self._flagged(retired.select(*self.keys), retired=True)
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if len(folders) <= MAX_INCREMENTS:
            self._write(changes_df, "increment", batch)
        else:
            keys_df = changes_df.select(*self.keys).distinct()
            unchanged_df = skew_join(
                self.read(), keys_df, self.keys, "left_anti", null_safe=True
            )
            self._write(
                self._flagged(unchanged_df).unionByName(changes_df), "full", batch
            )

    @staticmethod
    def _flagged(df: DataFrame, retired: bool = False) -> DataFrame:
        return df.withColumn("_retired", F.lit(retired))

    def _folders(self) -> list[_VersionFolder]:
        """List the active version folders, oldest first, starting at the latest full snapshot."""
        active: list[_VersionFolder] = []
        for match in filter(
            None,
            map(_VERSION_FOLDER_PATTERN.match, finished_folders(self.spark, self.path)),
        ):
            folder = _VersionFolder(
                f"{self.path}/{match.string}",
                int(match["version"]),
                match["kind"] == "full",
                int(match["batch"] or _NO_BATCH),
                match["writer"],
            )
            # An interrupted write and its retry may both commit the same version; keep only one.
            if active and folder.version == active[-1].version:
                active.pop()
            elif active and active[-1].is_full:
                break
            active.append(folder)
        return active[::-1]

    def _scan(self, folders: Sequence[_VersionFolder]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.load([folder.path for folder in folders], self.file_format)
        self._schema = df.schema
        return df

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table's schema to prevent drift, such as sums widening decimals."""
        base = self._folders()[:1]
        return (
            df.to(self._scan(base).drop("_version", "_retired").schema) if base else df
        )

    def _write(self, df: DataFrame, kind: str, batch: int | None) -> None:
        version = self.version() + 1
        if self.keys:
            # Store the key names in the schema metadata so readers don't have to specify them.
            df = df.select(
                "*", F.lit(version).alias("_version", metadata={"keys": self.keys})
            )
        if self.order:
            # The base version holds most of the data, so range-partition its files by sort key.
            if kind == "full" or version == 0:
                df = df.repartitionByRange(self.order, F.xxhash64(*df.columns))
            df = df.sortWithinPartitions(self.order)
        writer_suffix = f"-by-{self.writer}" if self.writer else ""
        label = kind if batch is None else f"{kind}-batch{batch}{writer_suffix}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer = writer.options(**_SORTED_WRITE_OPTIONS) if self.order else writer
        writer.save(
            f"{self.path}/{version:09d}-{label}-{uuid.uuid4().hex}", self.file_format
        )
        self._schema = df.schema


class Warehouse:
    """A folder of stored tables. ``root`` defaults to a new scratch path in the checkpoint folder.

    Jobs that write with batch IDs pass their name as ``writer``.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, writer: str | None = None
    ):
        self.spark, self.writer = spark, writer
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)

    def table(
        self,
        name: str,
        keys: Sequence[str] = (),
        file_format: str = "parquet",
        order: str | None = None,
    ) -> StoredTable:
        """Return a handle to the table ``name``, which does not have to exist yet."""
        path = f"{self.root}/{name}"
        return StoredTable(
            self.spark, path, list(keys), file_format, order, self.writer
        )

    def lookup_table(
        self, name: str, source_path: str, df: DataFrame, order: str
    ) -> DataFrame:
        """Materialize ``df`` sorted by ``order``, recomputing only when ``source_path`` changes."""
        table = self.table(
            f"{name}/{get_path_fingerprint(self.spark, source_path)}", order=order
        )
        return table.read() if table.exists() else table.replace(df)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a Parquet table."""
        return self.table(name).read()

    def location(self, name: str) -> str:
        """Return the single folder of a table whose last write was a full snapshot."""
        folders = self.table(name).locations()
        if len(folders) != 1:
            raise ValueError(f"{name} lies in {len(folders)} folders instead of one")
        return folders[0]
