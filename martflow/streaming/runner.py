"""Run a streaming query over all available files, resuming from its last checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martflow.sources.tables import Sources
from martflow.sources.warehouse import StoredTable

# Cap the micro-batch size so that a large backlog is processed and committed incrementally.
DEFAULT_OPTIONS = {"maxBytesPerTrigger": str(64 * 2**30)}

# There is no watermark, so state is never evicted. RocksDB keeps it off the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

Options = Mapping[str, str] | None


def read_stream(sources: Sources, name: str, options: Options) -> DataFrame:
    """Read a source as a stream, passing ``options`` to the file source to size micro-batches."""
    return sources.stream(name, DEFAULT_OPTIONS if options is None else options)


def deduplicate_arrow_batches(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side step, so it sends all copies of a row to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deduped = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from deduped.cast(batch.schema).to_batches()

    return stream_df.mapInArrow(deduplicate, stream_df.schema)


def _merge_batch(table: StoredTable, changed: DataFrame, batch: int) -> None:
    if batch > table.last_batch():
        table.merge(changed, batch)
    else:
        # Spark commits an aggregation's state only if the batch is computed, even on a replay.
        changed.write.format("noop").mode("append").save()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(
    stream_df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Process all available files into ``table`` and return its rows.

    Each micro-batch of new or updated rows is passed to ``write_batch``, which by default upserts
    it into ``table``. Spark replays an interrupted batch with the same ID, and ``write_batch``
    passes that ID to its writes for exactly-once semantics. Batch IDs start at 1; if no data has
    ever arrived, an empty batch 0 creates the tables. The streaming checkpoint is stored in the
    table's folder because neither is valid without the other.
    """
    write_batch = write_batch or partial(_merge_batch, table)
    writer = (
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: write_batch(df, batch_id + 1)
        )
        .outputMode("update")
        .option("checkpointLocation", f"{table.path}/checkpoint")
        .trigger(availableNow=True)
    )
    with _temporary_defaults(stream_df.sparkSession, _STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        write_batch(stream_df.sparkSession.createDataFrame([], stream_df.schema), 0)
    return table.read()
