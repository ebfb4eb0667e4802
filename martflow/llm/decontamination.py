"""Detect and remove benchmark contamination in training documents.

Texts are normalised to words of ASCII letters, digits and non-ASCII characters, with A to Z
lower-cased. A window is an n-gram of ``window`` words from a benchmark item, or the whole item if
it is shorter. Window hashes are broadcast, each document n-gram is looked up in them, and matches
are verified against the window text to rule out hash collisions. The corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.arrays import (
    HashSet,
    RollingHash,
    counts_to_offsets,
    expand_ranges,
    runs,
    merge_ranges,
)
from martflow.llm.frames import (
    unique_column_name,
    materialize,
    with_struct_fields,
    with_text,
)
from martflow.llm.texts import Texts, apply_text_udf, text_bytes, without_spans
from martflow.operators.ranking import add_running_total

WINDOW = 13
# A document is contaminated if at least this percentage of its words match the benchmark.
MIN_HIT_PERCENT = 5

# Item bytes per broadcast, exceeded by at most one item. Larger benchmarks take multiple passes.
MAX_BROADCAST_BYTES = 16 << 20

_NORMALISATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()

_MATCH_SCHEMA = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


class _BenchmarkIndex(NamedTuple):
    """Benchmark windows sorted by hash. Windows with hash ``keys[k]`` start at row ``first[k]``."""

    keys: np.ndarray
    occupied: np.ndarray
    lengths: list[int]
    first: np.ndarray
    windows: np.ndarray
    text: bytes
    item_ids: list[str]

    @classmethod
    def of(
        cls, item_ids: list[str], texts: list[bytes], window: int
    ) -> _BenchmarkIndex:
        items = Texts.of_bytes(
            [b" ".join(text.translate(_NORMALISATION_TABLE).split()) for text in texts]
        )
        starts, ends, hasher = _words(items)
        word_counts = items.counts(starts)
        lengths = np.clip(word_counts, 1, window)
        offsets = counts_to_offsets(word_counts)
        ngram_starts = expand_ranges(offsets[:-1], offsets[1:] - lengths + 1)
        item_idx = items.owners(starts)[ngram_starts]
        ngram_ends = ngram_starts + lengths[item_idx]
        hashes = hasher(ngram_starts, ngram_ends)
        order = np.argsort(hashes)
        hash_set = HashSet.of(hashes)
        key_offsets = np.append(
            np.searchsorted(hashes[order], hash_set.keys), len(order)
        )
        windows = np.column_stack(
            [starts[ngram_starts], ends[ngram_ends - 1], item_idx]
        ).astype(np.int32)[order]
        unique_lengths = np.unique(lengths[item_idx]).tolist()
        return cls(
            *hash_set,
            unique_lengths,
            key_offsets,
            windows,
            items.units.tobytes(),
            item_ids,
        )

    def items_with(self, slot: int, ngram: bytes) -> set[str]:
        """Return the IDs of items with a window in hash ``slot`` that exactly matches ``ngram``."""
        windows = self.windows[self.first[slot] : self.first[slot + 1]].tolist()
        return {
            self.item_ids[idx]
            for start, end, idx in windows
            if self.text[start:end] == ngram
        }


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, RollingHash]:
    """Return word start and end offsets in normalised texts, and a rolling hash over the words."""
    starts, ends = runs(texts.units > ord(" "))
    return starts, ends, RollingHash(RollingHash(texts.units)(starts, ends))


def _scan(
    texts: list[bytes], previous: list[dict | None], index: _BenchmarkIndex
) -> list[dict]:
    """Match each text against ``index`` and merge in the results of ``previous`` passes."""
    docs = Texts.of_bytes([text.translate(_NORMALISATION_TABLE) for text in texts])
    starts, ends, hasher = _words(docs)
    doc_idx = docs.owners(starts)
    normalised = docs.units.tobytes()
    match_cache = {}
    item_ids = [set(match["items"] if match else ()) for match in previous]
    spans = [
        [(s["start"], s["end"]) for s in match["spans"]] if match else []
        for match in previous
    ]
    for length in index.lengths:
        ngram_starts = np.flatnonzero(
            doc_idx[length - 1 :] == doc_idx[: max(len(doc_idx) - length + 1, 0)]
        )
        hits, slots = HashSet(index.keys, index.occupied).find(
            hasher(ngram_starts, ngram_starts + length)
        )
        ngram_starts = ngram_starts[hits]
        columns = [
            slots,
            doc_idx[ngram_starts],
            starts[ngram_starts],
            ends[ngram_starts + length - 1],
        ]
        for slot, row, start, end in np.column_stack(columns).tolist():
            ngram = b" ".join(normalised[start:end].split())
            if ngram not in match_cache:
                match_cache[ngram] = index.items_with(slot, ngram)
            if match_cache[ngram]:
                item_ids[row] |= match_cache[ngram]
                spans[row].append((start - docs.offsets[row], end - docs.offsets[row]))

    results = [
        {"n_words": n, "n_hit": 0, "items": [], "spans": []}
        for n in docs.counts(starts)
    ]
    for row in (row for row, doc_spans in enumerate(spans) if doc_spans):
        bounds = np.array(merge_ranges(*np.array(spans[row]).T))
        start_idx, end_idx = np.searchsorted(starts, bounds + docs.offsets[row])
        overlap = {
            "n_hit": (end_idx - start_idx).sum(),
            "spans": list(zip(*bounds.tolist())),
        }
        results[row] |= overlap | {"items": sorted(item_ids[row])}
    return results


def _shard_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """Yield deduplicated benchmark items in shards of at most ``max_bytes`` plus one item."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(item_id, text_bytes().alias("text")).distinct()
    item_bytes = F.length("text") + F.octet_length("item_id") + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= max_bytes:
        yield items
        return
    items = items.withColumn("all", F.lit(0))
    items = materialize(
        add_running_total(items, ["all"], ["item_id", "text"], item_bytes, "end")
    )
    for start in range(0, total_bytes, max_bytes):
        yield items.filter(F.col("end").between(start + 1, start + max_bytes))


def _find_matches(items: DataFrame, window: int, previous_matches: Column) -> Column:
    table = items.toArrow()
    index = _BenchmarkIndex.of(
        table["item_id"].to_pylist(), table["text"].to_pylist(), window
    )
    broadcast_index = items.sparkSession.sparkContext.broadcast(tuple(index))

    def match_benchmark(texts: list[bytes], previous: pa.Array) -> list[dict]:
        return _scan(
            texts, previous.to_pylist(), _BenchmarkIndex(*broadcast_index.value)
        )

    return apply_text_udf(match_benchmark, _MATCH_SCHEMA, previous_matches)


def _with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> tuple[DataFrame, str]:
    """Add a struct column of benchmark matches and return the DataFrame and the column name."""
    match_col = unique_column_name(docs, "findings")
    docs = docs.withColumn(match_col, F.lit(None).cast(f"struct<{_MATCH_SCHEMA}>"))
    for shard_idx, shard in enumerate(_shard_benchmark(benchmark, max_bytes)):
        docs = materialize(docs) if shard_idx else docs
        docs = docs.withColumn(
            match_col, _find_matches(shard, window, F.col(match_col))
        )
    return docs, match_col


def _is_contaminated(n_hit: Column, n_words: Column, min_hit_percent: int) -> Column:
    return (n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, sorted matching ``items``, byte ``spans`` and ``contaminated``.

    A word counts as a hit if it is inside any matching window. Rows are evaluated independently,
    so duplicates get the same result. Null and empty texts have no words and are not contaminated.
    Items without words match nothing, rows sharing an ``item_id`` count as one item, and a null ID
    is treated as an empty string.
    """
    docs, match_col = _with_benchmark_matches(
        docs, benchmark, window, max_broadcast_bytes
    )
    contaminated = _is_contaminated(F.col("n_hit"), F.col("n_words"), min_hit_percent)
    return (
        with_struct_fields(docs, F.col(match_col))
        .drop(match_col)
        .withColumn("contaminated", contaminated)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag, leaving the rest unchanged."""
    docs, match_col = _with_benchmark_matches(docs, benchmark, window)
    matches = F.col(match_col)
    return docs.filter(
        ~_is_contaminated(matches.n_hit, matches.n_words, min_hit_percent)
    ).drop(match_col)


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Remove matching benchmark spans from ``text``, preserving all rows and null texts."""

    def strip_spans(
        texts: list[bytes], starts: pa.Array, ends: pa.Array
    ) -> list[bytes]:
        return list(map(without_spans, texts, starts.to_pylist(), ends.to_pylist()))

    docs, match_col = _with_benchmark_matches(docs, benchmark, window)
    cleaned = apply_text_udf(
        strip_spans,
        "binary",
        F.col(match_col).spans["start"],
        F.col(match_col).spans["end"],
    )
    return with_text(docs, F.when(F.col("text").isNotNull(), cleaned)).drop(match_col)
