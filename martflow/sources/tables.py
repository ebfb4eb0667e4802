"""Read source tables by logical name."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from martflow.functions.per_value import limit_arrow_batch_bytes
from martflow.session import tune_partitions
from martflow.sources.files import get_size_bytes
from martflow.sources.schemas import RAW_TABLES, SCHEMAS


@dataclass(frozen=True)
class Sources:
    """Maps each logical name to the Parquet file or folder ``<folder>/<name>.parquet``.

    ``catalog_tables`` maps individual names to Spark catalog tables instead.
    """

    spark: SparkSession
    folder: str
    catalog_tables: Mapping[str, str] = field(default_factory=dict)

    def location(self, name: str) -> str:
        """Return the path of a file-based source."""
        if name in self.catalog_tables:
            raise ValueError(f"{name} is bound to a catalog table, not to files")
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a source as a batch DataFrame with its declared schema.

        Raw shop tables are grouped by high-cardinality keys, so partitions are tuned to their size.
        Other sources send text to Python workers, so their Arrow batch size is capped.
        """
        if name not in RAW_TABLES:
            limit_arrow_batch_bytes(self.spark)
        if name in self.catalog_tables:
            return self.spark.table(self.catalog_tables[name])
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))
        if name in RAW_TABLES:
            tune_partitions(self.spark, get_size_bytes(self.spark, self.location(name)))
        return df

    def stream(self, name: str, options: Mapping[str, str]) -> DataFrame:
        """Read a source as a streaming DataFrame with its declared schema."""
        if name not in RAW_TABLES:
            limit_arrow_batch_bytes(self.spark)
        reader = self.spark.readStream.options(**options)
        if name in self.catalog_tables:
            return reader.table(self.catalog_tables[name])
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        return reader.schema(SCHEMAS[name]).parquet(f"{self.folder}/{{{name}.parquet}}")
