"""Applying a small Python function to a column, a bounded amount of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import martflow.functions

# The helpers travel with each task, so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(martflow.functions)

# A worker holds a batch several times over, and Spark's default fits 10,000 documents into one.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
# Python objects are many times the size of their text, so only this much is unpacked at once.
_SLICE_BYTES = 256 << 10


def _slice_by_bytes(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts, each within ``_SLICE_BYTES`` apart from its first text."""
    ends = np.cumsum(pc.binary_length(texts).to_pylist(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // _SLICE_BYTES)) + 1
    return (texts[start:stop] for start, stop in pairwise([0, *cuts, len(texts)]))


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Bound the bytes of the session's Arrow batches, unless it has a bound of its own."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def apply_scalar_udf(
    function: Callable, column: Column | str, return_type: str, **options
) -> Column:
    """``function(value, **options)`` for each text of ``column``; null stays null.

    A column does not know which session will compute it, so this bounds the batches of the active
    one. Whatever reads texts into another session calls ``bound_batches`` for it.
    """
    limit_arrow_batch_bytes(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(values: pa.Array) -> pa.Array:
        # Successive pushes repeat most of their texts, so each distinct one is worked out once.
        encoded = values.dictionary_encode()
        results = [
            pa.array(
                [function(value, **options) for value in texts.to_pylist()], arrow_type
            )
            for texts in _slice_by_bytes(encoded.dictionary)
        ]
        return pa.concat_arrays(results).take(encoded.indices)

    apply.__name__ = function.__name__.strip("_")
    # The functions are pure, but unless told otherwise Spark repeats them in every later filter.
    return F.arrow_udf(apply, spark_type).asNondeterministic()(column)
