"""Running array code over a text column, a bounded slice of each Arrow batch at a time."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from martflow.llm.arrays import counts_to_offsets, slice_by_size

# Working memory is a multiple of a slice, or of the longest text if that is longer.
SLICE_BYTES = 1 << 18
# Every row counts for this much more than its text, which also bounds the rows of a slice.
_ROW_BYTES = 64
# Spark's default is 64 MB, of which the JVM and the Python worker each hold several copies.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

OTHER, SPACE, DIGIT, LOWER, UPPER = range(5)


def _classify_character(character: str) -> int:
    if character in " \t\n\v\f\r":
        return SPACE
    if unicodedata.category(character)[0] in "LM":
        return UPPER if character.isupper() else LOWER
    return DIGIT if character.isdigit() else OTHER


# The kind of each code point of the basic plane. All later ones count as its last, OTHER.
CHAR_KINDS = np.array(
    [_classify_character(chr(code)) for code in range(1 << 16)], np.uint8
)


class Texts(NamedTuple):
    """Texts laid end to end as bytes or code points, each followed by a line feed."""

    units: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: Sequence[bytes]) -> Texts:
        """The texts as they are."""
        units = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        return cls(units, counts_to_offsets([len(text) + 1 for text in texts]))

    @classmethod
    def of_characters(cls, texts: Sequence[bytes], lower: bool = False) -> Texts:
        """The code points of UTF-8 texts; broken bytes become the replacement character."""
        decoded = [text.decode(errors="replace") for text in texts]
        decoded = [text.lower() for text in decoded] if lower else decoded
        units = np.frombuffer("\n".join([*decoded, ""]).encode("utf-32-le"), "<u4")
        return cls(units, counts_to_offsets([len(text) + 1 for text in decoded]))

    def counts(self, positions: np.ndarray) -> np.ndarray:
        """How many of the sorted ``positions`` lie in each text."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The text in which each of the sorted ``positions`` lies."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts(positions))


def text_bytes(column: str = "text") -> Column:
    """A text column as UTF-8 bytes, with null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Slices of a binary array that hold about ``limit`` bytes each."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, limit)


def lists(counts: np.ndarray, values) -> pa.Array:
    """A list array that deals out ``values`` in portions of ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def _limit_arrow_batch_size() -> None:
    """Bound the session's Arrow batches, unless it has a bound of its own."""
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)


def apply_text_udf(function: Callable, return_type: str, *more: Column) -> Column:
    """``function(texts, *more)`` on slices of the ``text`` column, which it gets as bytes.

    It returns one value per text, or for a struct a dictionary of such values by field.
    """
    _limit_arrow_batch_size()
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def converted(values, kind: pa.DataType) -> pa.Array:
        if isinstance(values, dict):
            fields = [converted(values[field.name], field.type) for field in kind]
            return pa.StructArray.from_arrays(fields, fields=list(kind))
        return (
            values.cast(kind)
            if isinstance(values, pa.Array)
            else pa.array(values, kind)
        )

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *others = columns
        results = (
            function(texts[part].to_pylist(), *(other[part] for other in others))
            for part in text_slices(texts)
        )
        return pa.concat_arrays([converted(result, arrow_type) for result in results])

    apply.__name__ = function.__name__.strip("_")
    # The functions are pure, but unless told otherwise Spark repeats them in every later filter.
    return F.arrow_udf(apply, spark_type).asNondeterministic()(text_bytes(), *more)


def histogram(values: DataFrame, bins_of: Callable, size: int) -> np.ndarray:
    """How often ``bins_of`` gives each number below ``size`` over a whole one-column binary table.

    Each task counts into one array, so the shuffle and the result are bounded by ``size``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for part in text_slices(batch[0], max(SLICE_BYTES, size)):
                counts += np.bincount(
                    bins_of(batch[0][part].to_pylist()), minlength=size
                )
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"bin": seen, "count": counts[seen]})

    _limit_arrow_batch_size()
    totals = (
        values.mapInArrow(count, "bin long, count long")
        .groupBy("bin")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def without_spans(text: bytes, starts: Sequence[int], ends: Sequence[int]) -> bytes:
    """What remains of ``text`` outside sorted, disjoint byte ranges."""
    return b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
