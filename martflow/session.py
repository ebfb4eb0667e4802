"""Spark session defaults and the shared checkpoint folder for intermediate results."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from martflow.sources.files import qualified

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compressed text can be 20x its file size, so rely mostly on runtime statistics to broadcast.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "8m",
    # Iterative jobs write a checkpoint per iteration; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A larger codegen cache lets iterative jobs reuse generated classes across iterations.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Text compresses so well that even a small shuffle partition can take seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Per-column call site capture and per-stage plan formatting dominate the runtime of small jobs.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, opening a file is cheap, and zeroing a large memory page dominates a short task.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "64k",
    "spark.buffer.pageSize": "4m",
}

# Narrow rows expand about 30x from disk to a hash table or sort buffer, so target fewer bytes
# per task than Spark's defaults of 128 MB for file scans and 64 MB for shuffles.
TASK_BYTES = 8 << 20
_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TUNING_LOCK = threading.Lock()


def _is_local(master: str) -> bool:
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def build_session(
    app_name: str = "martflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's defaults; ``settings`` override them."""
    defaults = dict(DEFAULT_SETTINGS)
    if master:
        defaults |= {
            "spark.master": master,
            **(LOCAL_SETTINGS if _is_local(master) else {}),
        }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def tune_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the session's partition count with the input size to keep tasks small.

    The initial shuffle partition count is proportional to the input, and adaptive query execution
    coalesces small partitions. Unlike ``repartition``, this preserves the map-side aggregation and
    skew splitting that hot keys need. Explicitly configured partition sizes are left unchanged.
    """
    if input_bytes <= TASK_BYTES:
        return
    conf = spark.conf
    with _TUNING_LOCK:
        for key in _PARTITION_SIZE_CONFS:
            if conf.get(key, None) is None:
                conf.set(key, TASK_BYTES)
        current = conf.get(_INITIAL_PARTITIONS_CONF, None) or conf.get(
            "spark.sql.shuffle.partitions"
        )
        # Row-based shuffle data compresses less than half as well as columnar files.
        if (required := 2 * input_bytes // TASK_BYTES) > int(current):
            conf.set(_INITIAL_PARTITIONS_CONF, required)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors, setting it up if needed.

    The folder is under ``spark.checkpoint.dir``. That setting is required except in local mode,
    which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        if not (current_dir or "").startswith(qualified(spark, configured_dir)):
            sc.setCheckpointDir(qualified(spark, configured_dir))
    elif current_dir is None:
        if not _is_local(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="martflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint folder for output with no explicit location."""
    return f"{get_checkpoint_folder(spark)}/martflow-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(
    rows: DataFrame, spark: SparkSession | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet to truncate lineage and give the planner an accurate size.

    A regular checkpoint inherits its plan's size estimate. In iterative self-joins, the number of
    digits in that estimate grows exponentially, until planning takes longer than execution.
    The result is read back with ``spark``, which defaults to the DataFrame's own session.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in threads so their Spark jobs overlap; return results in order."""
    get_checkpoint_folder(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
