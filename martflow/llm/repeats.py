"""Removing later copies of long byte strings from a corpus, by longest previous factors.

The corpus's suffix array is built in independent buckets. Suffixes are dealt out by an anchor that
depends only on their first ``min_bytes``, so every match of that length lies within one bucket, and
neighbouring suffixes travel together as one piece of text. Each bucket is sorted, and a suffix
whose longest previous factor reaches ``min_bytes`` is a later copy. The result is exact: hashes
only choose buckets, and bytes are compared.

A first pass counts the anchors. A piece that would be alone in its bucket is never shuffled. A
crowded bucket is salted, and what its parts leave standing goes round again with longer anchors.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.arrays import (
    changes,
    counts_to_offsets,
    expand_ranges,
    runs,
    slice_by_size,
    merge_ranges,
)
from martflow.llm.frames import (
    has_unique_ids,
    unique_column_name,
    materialize,
    with_struct_fields,
    with_text,
)
from martflow.llm.suffix_arrays import (
    Pieces,
    split_by_minimizer,
    longest_previous_factors,
    build_suffix_array,
)
from martflow.llm.texts import (
    Texts,
    apply_text_udf,
    text_bytes,
    text_slices,
    without_spans,
)
from martflow.operators.joins import broadcast_if_small, skew_join, union_all

MIN_BYTES = 100

# Texts are worked on in overlapping fragments with this many suffixes, whatever their length.
FRAGMENT_SUFFIXES = 1 << 14
# A bucket with more than about this many pieces is salted.
PIECES_PER_BUCKET = 2_048

# The anchor's share of ``min_bytes`` in each round. From the last on, a bucket is one string.
_GRAM_FRACTIONS = (0.32, 0.8, 1.0)
_CUT_BYTES, _SORT_BYTES = 1 << 16, 1 << 16

_DOCUMENT_KEY = ["doc", "variant"]
_FRAGMENT_KEY = [*_DOCUMENT_KEY, "start"]
_FRAGMENT_SCHEMA = "doc long, variant long, start long, bytes binary"


def _extract_fragments(
    rows: pa.RecordBatch, texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Fragments for sorted ranges of ``texts``, which are the bytes of the fragments ``rows``."""
    owners = texts.owners(starts)
    data = texts.units.tobytes()
    excerpts = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return {
        "doc": rows["doc"].to_numpy()[owners],
        "variant": rows["variant"].to_numpy()[owners],
        "start": rows["start"].to_numpy()[owners] + starts - texts.offsets[owners],
        "bytes": pa.array(excerpts, pa.binary()),
    }


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows that are sorted by ``bucket`` into small batches that split no bucket."""
    rest = []
    for batch in batches:
        batch = pa.concat_batches([*rest, batch])
        cuts = changes(batch["bucket"].to_numpy())
        sizes = np.diff(
            counts_to_offsets(pc.binary_length(batch["bytes"]).to_numpy())[cuts]
        )
        for part in slice_by_size(sizes, _SORT_BYTES):
            yield batch[cuts[part.start] : cuts[part.stop]]
        rest = [batch[cuts[-1] :]]
    yield from rest


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while some := list(itertools.islice(batches, 32)):
        yield pa.concat_batches(some)


@dataclass(frozen=True)
class _Round:
    """One pass over fragments: tally their anchors, deal out their pieces, sort each bucket."""

    depth: int
    gram: int
    seed: int

    def tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each piece's anchor and weight, with its fragment and its rank in that."""
        for rows, _, pieces in self._cut(batches):
            doc, variant, start = (
                rows[name].to_numpy()[pieces.owners] for name in _FRAGMENT_KEY
            )
            columns = [
                pieces.anchors,
                pieces.weights,
                doc,
                variant,
                start,
                pieces.ranks,
            ]
            yield pa.record_batch(columns, ["anchor", "weight", *_FRAGMENT_KEY, "rank"])

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pieces, as fragments with an anchor, but for those marked in the ``alone`` bitmap."""
        for rows, texts, pieces in self._cut(batches):
            words = rows["alone"].flatten()
            bitmap = np.zeros((len(rows), pieces.ranks.max() // 64 + 1), np.int64)
            marked = pc.list_parent_indices(rows["alone"]).to_numpy()
            bitmap[marked, words.field("word").to_numpy()] = words.field(
                "bits"
            ).to_numpy()
            shared = (
                bitmap[pieces.owners, pieces.ranks // 64] >> pieces.ranks % 64 & 1 == 0
            )
            bounds = pieces.starts[shared], pieces.ends[shared] + self.depth - 1
            anchors = {"anchor": pieces.anchors[shared]}
            yield pa.record_batch(_extract_fragments(rows, texts, *bounds) | anchors)

    def sort(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Later copies, with their ``length``, and what stands in salted buckets, with bytes."""
        for rows in _rebatch_by_bucket(batches):
            rows = rows.sort_by([(name, "ascending") for name in _FRAGMENT_KEY])
            texts = Texts.of_bytes(rows["bytes"].to_pylist())
            starts = expand_ranges(texts.offsets[:-1], texts.offsets[1:] - self.depth)
            factors = longest_previous_factors(
                *build_suffix_array(texts.units, starts, self.depth)
            )
            copied = factors >= self.depth
            salted = rows["salted"].to_numpy(zero_copy_only=False)[texts.owners(starts)]
            for chosen, is_copy in ((copied, True), (salted & ~copied, False)):
                marks = np.zeros(len(texts.units), bool)
                marks[starts[chosen]] = True
                first, after = runs(marks)
                after = after + self.depth - 1
                found = _extract_fragments(
                    rows, texts, first, first if is_copy else after
                )
                yield pa.record_batch(found | {"length": (after - first) * is_copy})

    def _cut(self, batches) -> Iterator[tuple[pa.RecordBatch, Texts, Pieces]]:
        for batch in batches:
            for part in text_slices(batch["bytes"], _CUT_BYTES):
                texts = Texts.of_bytes(batch["bytes"][part].to_pylist())
                yield batch[part], texts, split_by_minimizer(
                    texts, self.depth, self.gram, self.seed
                )


def _map_in_arrow(rows: DataFrame, step, schema: str) -> DataFrame:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _coalesce_batches(step(batches))

    apply.__name__ = step.__name__
    return rows.mapInArrow(apply, schema)


def _run_dedup_pass(
    fragments: DataFrame, steps: _Round, bucket_pieces: int
) -> DataFrame:
    """The stored result of one round over ``fragments``."""
    place = [*_FRAGMENT_KEY, "rank"]
    schema = ", ".join(f"{name} long" for name in ("anchor", "weight", *place))
    anchors = materialize(
        _map_in_arrow(fragments, steps.tally, schema)
        .groupBy("anchor")
        .agg(
            F.sum("weight").alias("weight"),
            *(F.min(name).alias(name) for name in place),
        )
        .filter((F.col("weight") == 1) | (F.col("weight") > bucket_pieces))
        .withColumn("anchor", F.when(F.col("weight") > 1, F.col("anchor")))
    )
    alone = (
        anchors.filter("weight = 1")
        .groupBy(*_FRAGMENT_KEY, F.expr("rank DIV 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(rank % 64))) AS bits"))
        .groupBy(*_FRAGMENT_KEY)
        .agg(F.collect_list(F.struct("word", "bits")).alias("alone"))
    )
    salts = F.ceil(F.col("weight") / bucket_pieces).alias("salts")
    crowded = broadcast_if_small(
        materialize(anchors.filter("weight > 1").select("anchor", salts))
    )
    marked = fragments.join(alone.hint("shuffle_hash"), _FRAGMENT_KEY, "left")
    pieces = _map_in_arrow(marked, steps.deal, f"{_FRAGMENT_SCHEMA}, anchor long")
    salt = F.pmod(F.xxhash64(F.lit(steps.seed), *_FRAGMENT_KEY), "salts")
    buckets = (
        skew_join(pieces, crowded, "anchor", "left")
        .withColumns(
            {"bucket": F.xxhash64("anchor", salt), "salted": F.isnotnull("salts")}
        )
        .drop("anchor", "salts")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return materialize(
        _map_in_arrow(buckets, steps.sort, f"{_FRAGMENT_SCHEMA}, length long")
    )


def _with_duplicate_ranges(
    docs: DataFrame, min_bytes: int, bucket_pieces: int
) -> tuple[DataFrame, str]:
    """``docs`` with a column that lists the ranges of each text's later copies, and its name."""
    if min_bytes < 1 or bucket_pieces < 2:
        raise ValueError(
            "a match needs at least one byte, and a bucket at least two pieces"
        )
    sound = has_unique_ids(docs)
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    variant = F.lit(0).cast("long") if sound else F.xxhash64(text_bytes())
    texts = docs.select(
        doc.alias("doc"), variant.alias("variant"), text_bytes().alias("bytes")
    )
    texts = texts if sound else texts.distinct()
    starts = F.sequence(
        F.lit(0), F.length("bytes") - min_bytes, F.lit(FRAGMENT_SUFFIXES)
    )
    excerpt = F.substring(
        "bytes", F.col("start") + 1, FRAGMENT_SUFFIXES + min_bytes - 1
    )
    fragments = (
        texts.filter(F.length("bytes") >= min_bytes)
        .withColumn("start", F.explode(starts))
        .select(*_DOCUMENT_KEY, F.col("start").cast("long"), excerpt.alias("bytes"))
    )
    found = []
    shares = itertools.chain(_GRAM_FRACTIONS, itertools.repeat(1))
    for number, share in enumerate(shares):
        steps = _Round(min_bytes, max(1, round(share * min_bytes)), number)
        result = _run_dedup_pass(fragments, steps, bucket_pieces)
        found.append(result.filter("length > 0").drop("bytes"))
        fragments = result.filter("length = 0").drop("length")
        if fragments.isEmpty():
            break

    name = unique_column_name(docs, "copies")
    own, other = (unique_column_name(docs, key) for key in _DOCUMENT_KEY)
    listed = F.collect_list(
        F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    )
    keys = ["doc"] if sound else _DOCUMENT_KEY
    copies = union_all(found).repartition(*keys).groupBy(*keys).agg(listed.alias(name))
    copies = copies.withColumnsRenamed({"doc": own, "variant": other}).hint("merge")
    same = (
        doc == F.col(own) if sound else (doc == F.col(own)) & (variant == F.col(other))
    )
    return docs.join(copies, same, "left").drop(own, other), name


def _remove_ranges(copies: Column, whole_characters: bool) -> Column:
    """The maximal ``removed`` byte ranges of ``text`` and, if there are any, the ``kept`` bytes."""

    def cut(
        text: bytes, starts: pa.Scalar, ends: pa.Scalar
    ) -> tuple[list, bytes | None]:
        if not starts.is_valid:
            return [], None
        starts, ends = merge_ranges(starts.values.to_numpy(), ends.values.to_numpy())
        if whole_characters:
            borders = np.flatnonzero(
                np.frombuffer(text + b" ", np.uint8) & 0xC0 != 0x80
            )
            starts = borders[np.searchsorted(borders, starts)]
            ends = np.maximum(
                borders[np.searchsorted(borders, ends, "right") - 1], starts
            )
        starts, ends = starts.tolist(), ends.tolist()
        return list(zip(starts, ends)), without_spans(text, starts, ends)

    def without_copies(
        texts: list[bytes], starts: pa.Array, ends: pa.Array
    ) -> list[tuple]:
        return list(map(cut, texts, starts, ends))

    fields = "removed array<struct<start:long,end:long>>, kept binary"
    return apply_text_udf(without_copies, fields, copies["start"], copies["end"])


def with_repeats_removed(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_pieces: int = PIECES_PER_BUCKET
) -> DataFrame:
    """Add the maximal ``removed`` ranges of each text's UTF-8 bytes, and the ``kept`` bytes.

    A byte goes if it lies in a string of ``min_bytes`` that also starts earlier: under a smaller
    ``doc_id``, or earlier in the same text. Overlaps count, and matches never cross texts. Null
    and shorter texts lose nothing. Null ids come last, different texts of one id are ordered by
    their hash, and rows that agree in both are one document and get the same result.
    """
    docs, copies = _with_duplicate_ranges(docs, min_bytes, bucket_pieces)
    docs = with_struct_fields(
        docs, _remove_ranges(F.col(copies), whole_characters=False)
    ).drop(copies)
    return docs.withColumn("kept", F.coalesce("kept", text_bytes()))


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Every row, with the later copies cut out of its ``text``; a null text stays null.

    A character that a removed range covers only in part is kept, so the text stays valid.
    """
    docs, copies = _with_duplicate_ranges(docs, min_bytes, PIECES_PER_BUCKET)
    kept = _remove_ranges(F.col(copies), whole_characters=True)["kept"]
    return with_text(docs, F.coalesce(kept.cast("string"), "text")).drop(copies)
