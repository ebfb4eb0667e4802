"""Near-duplicate detection with SimHash, using a range join on fingerprint segment popcounts.

Each fingerprint is embedded as a point whose 32 coordinates are the popcounts of its two-bit
segments. Flipping a bit changes one coordinate by one, so the Manhattan distance between points is
a lower bound on the Hamming distance. Coordinates are assigned round-robin to bands. Points within
distance ``d`` differ in at most ``d`` bands, so they share a cell in at least one of the grids that
omit ``d`` bands. Only points in the same cell are compared: candidate pairs are pruned by the lower
bound, then verified by exact Hamming distance.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.arrays import slice_by_size
from martflow.llm.frames import has_unique_ids, unique_column_name, materialize
from martflow.llm.texts import apply_text_udf
from martflow.operators.joins import broadcast_if_small, skew_join
from martflow.operators.walks import components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
# Probability that two random two-bit segments have the same popcount.
_AGREEMENT = 3 / 8

# Target number of random points sharing a given point's cell; determines the grid resolution.
CELL_POINTS = 128
_MAX_BANDS_KEPT = 6
# Larger cells are split into blocks of this size, and each block pair is compared independently.
BLOCK_POINTS = 1_024

_SWEEP_POINTS = _SHINGLES_AT_ONCE = 1 << 16


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shifted = (
        itertools.islice(words, n, None) for n in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), itertools.repeat(SEED)
    )
    hash_bytes = np.fromiter(hashes, ">u8").view(np.uint8).reshape(-1, 8)
    bit_counts = sum(
        np.unpackbits(hash_bytes[start : start + _SHINGLES_AT_ONCE], axis=1).sum(
            0, np.uint32
        )
        for start in range(0, len(hash_bytes), _SHINGLES_AT_ONCE)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hash_bytes) // 2).tobytes(), signed=True
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text`` as the strict bitwise majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than one
    shingle is treated as a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def simhash(texts: list[bytes]) -> list[int]:
        return [_compute_simhash(text, shingle_words) for text in texts]

    return apply_text_udf(simhash, "long")


def embedded(bits: Column) -> Column:
    """Embed a fingerprint as a point by encoding each segment's popcount in unary: 00, 01 or 11.

    The Manhattan distance between two points equals the Hamming distance between their encodings.
    """
    low = bits.bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def build_grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return one bitmask per grid, selecting the bits of a point that form its cell key.

    Larger inputs use more and finer grids. This affects performance but not which pairs match.
    """
    for bands_per_grid in range(2, _MAX_BANDS_KEPT + 1):
        n_bands = max_distance + bands_per_grid
        if (
            n_points * _AGREEMENT ** (SEGMENTS * bands_per_grid / n_bands)
            <= CELL_POINTS
        ):
            break
    masks = (
        sum(
            3 << 2 * segment
            for segment in range(SEGMENTS)
            if segment % n_bands in grid_bands
        )
        for grid_bands in itertools.combinations(range(n_bands), bands_per_grid)
    )
    return sorted({int.from_bytes(mask.to_bytes(8), signed=True) for mask in masks})


def _group_by_cell(
    fingerprints: DataFrame, max_distance: int, block_points: int
) -> DataFrame:
    """Collect ``members`` and their ``points`` per cell or block pair, dropping singletons."""
    masks = F.lit(build_grid_masks(fingerprints.count(), max_distance)).cast(
        "array<long>"
    )
    cell_key = F.xxhash64(
        "mask", embedded(F.col("fingerprint")).bitwiseAND(F.col("mask"))
    )
    assignments = fingerprints.withColumn("mask", F.explode(masks))
    assignments = assignments.select("fingerprint", cell_key.alias("cell"))
    n_blocks = F.ceil(F.count("*") / block_points).alias("blocks")
    skewed_cells = materialize(
        assignments.groupBy("cell").agg(n_blocks).filter("blocks > 1")
    )
    return (
        skew_join(assignments, broadcast_if_small(skewed_cells), "cell", "left")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), coalesce(blocks, 1)) AS own",
            "explode(sequence(0L, coalesce(blocks, 1) - 1)) AS other",
        )
        .selectExpr(
            "fingerprint",
            "xxhash64(cell, least(own, other), greatest(own, other)) cell",
        )
        .repartition("cell")
        .groupBy("cell")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
        .select("members", F.transform("members", embedded).alias("points"))
    )


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each (left, right) pair in place, fully compressing paths."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _sweep_cells(
    sizes: np.ndarray, bits: np.ndarray, points: np.ndarray, max_distance: int
):
    """Return a spanning forest of the matches within each cell, as two fingerprint arrays.

    Points are sorted by coordinate sum, and each is compared only with later points whose sum
    exceeds its own by at most ``max_distance``.
    """
    keys = np.repeat(np.arange(len(sizes)), sizes) * (
        65 + max_distance
    ) + np.bitwise_count(points)
    order = np.lexsort((bits, keys))
    keys = keys[order]
    bits = bits[order]
    points = points[order]
    window_ends = np.searchsorted(keys, keys + max_distance, side="right")
    left = np.arange(len(keys))
    roots = np.arange(len(keys))
    for step in itertools.count(1):
        left = left[left + step < window_ends[left]]
        if not len(left):
            break
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + step]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + step]) <= max_distance
        ]
        _union_trees(roots, matches, matches + step)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return bits[non_roots].view(np.int64), bits[roots[non_roots]].view(np.int64)


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Return (``node``, ``next``) edges with the same connected components as the full match graph.

    ``fingerprints`` must be materialized and deduplicated. Each cell emits fewer edges than it has
    points, regardless of how many pairs match.
    """

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for chunk in slice_by_size(sizes, _SWEEP_POINTS):
                bits, points = (
                    c[chunk].flatten().to_numpy().view(np.uint64) for c in batch.columns
                )
                edges = _sweep_cells(sizes[chunk], bits, points, max_distance)
                yield pa.record_batch(list(edges), ["node", "next"])

    cells = _group_by_cell(
        fingerprints.select("fingerprint"), max_distance, block_points
    )
    return cells.mapInArrow(generate_edges, "node long, next long").distinct()


def _select_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``keeper``, the first row of its connected component."""
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "fingerprint")
    )
    deduplicated = materialize(
        fingerprints.groupBy("fingerprint").agg(first_row.alias("first"))
    )
    edges = materialize(find_spanning_edges(deduplicated, max_distance))
    nodes = edges.selectExpr("explode(array(node, next)) AS node").distinct()
    groups = components(nodes, edges).withColumnRenamed("node", "fingerprint")
    group_members = materialize(groups.join(deduplicated, "fingerprint"))
    representatives = group_members.groupBy("group").agg(F.min("first").alias("least"))
    assignments = skew_join(group_members, representatives, "group").select(
        "fingerprint", "least"
    )
    return deduplicated.join(assignments, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least", "first").alias("keeper")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the component's minimum id) per row.

    Fingerprints match if they differ in at most ``max_distance`` bits. Identical fingerprints are
    deduplicated before the join, and all texts without words match each other. Rows sharing an id
    are grouped independently by their own text. ``component_id`` is null only if every id in the
    component is null.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    return skew_join(
        fingerprints, _select_representatives(fingerprints, max_distance), "fingerprint"
    ).select("doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, from each ``near_duplicate_groups`` group.

    Null ids sort last. Ties are broken by smallest fingerprint, and remaining ties are deduplicated.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    representatives = _select_representatives(fingerprints, max_distance).filter(
        "fingerprint = keeper.fingerprint"
    )
    representatives = representatives.select("keeper.doc_id", "fingerprint")
    if has_unique_ids(fingerprints):
        duplicates = materialize(
            fingerprints.select("doc_id").join(representatives, "doc_id", "left_anti")
        )
        return docs.join(
            broadcast_if_small(duplicates),
            docs.doc_id == duplicates.doc_id,
            "left_anti",
        )
    fingerprint_col = unique_column_name(docs, "fingerprint")
    docs = docs.withColumn(fingerprint_col, fingerprint(shingle_words))
    join_condition = docs.doc_id.eqNullSafe(representatives.doc_id) & (
        docs[fingerprint_col] == representatives.fingerprint
    )
    return (
        docs.join(representatives, join_condition, "left_semi")
        .dropDuplicates([fingerprint_col])
        .drop(fingerprint_col)
    )
