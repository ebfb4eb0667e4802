"""Test SimHash near-duplicate grouping against an all-pairs fingerprint comparison."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from martflow.llm import jobs, simhash
from tests.helpers import assert_rows, read_table
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

ALL_BITS = 2**64 - 1


def _compute_expected_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def _find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: frozenset(component) for node, component in components.items()}


def _compute_expected_groups(
    fingerprints, max_distance: int = 4
) -> dict[int, frozenset]:
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    )
    return _find_connected_components(fingerprints, pairs)


def _compute_expected_result(rows) -> list[tuple]:
    fingerprints = [
        (doc_id, _compute_expected_fingerprint(text)) for doc_id, text in rows
    ]
    groups = _compute_expected_groups({bits for _, bits in fingerprints})
    min_id_by_group = {}
    for doc_id, bits in sorted(row for row in fingerprints if row[0] is not None):
        min_id_by_group.setdefault(groups[bits], doc_id)
    return [
        (doc_id, bits, min_id_by_group.get(groups[bits]))
        for doc_id, bits in fingerprints
    ]


def _make_clustered_fingerprints() -> list[int]:
    """Generate random walks with steps around the Hamming threshold, plus one dense cluster."""
    rng, fingerprints = random.Random(2), {0, ALL_BITS}
    for _ in range(40):
        bits = rng.getrandbits(64)
        for _ in range(15):
            fingerprints.add(
                bits := bits
                ^ sum(1 << n for n in rng.sample(range(64), rng.randint(2, 6)))
            )
    fingerprints |= {
        bits ^ sum(1 << 3 * n for n in rng.sample(range(20), 4)) for _ in range(300)
    }
    return [int.from_bytes(bits.to_bytes(8), signed=True) for bits in fingerprints]


@pytest.mark.parametrize(
    "distance, block_points", [(4, 1_024), (4, 8), (2, 30), (5, 1_024)]
)
def test_spanning_edges_yield_same_components_as_all_pairs(
    spark, distance, block_points
):
    fingerprints = _make_clustered_fingerprints()
    fingerprints_df = create_df(spark, zip(fingerprints), "fingerprint long")
    edges = simhash.find_spanning_edges(
        fingerprints_df, distance, block_points
    ).collect()
    assert _find_connected_components(fingerprints, edges) == _compute_expected_groups(
        fingerprints, distance
    )


def test_embedding_encodes_segment_popcounts(spark):
    fingerprints_df = create_df(spark, zip(_make_clustered_fingerprints()), "bits long")
    for bits, point in fingerprints_df.select(
        "bits", simhash.embedded(F.col("bits"))
    ).collect():
        popcounts = [(bits >> shift & 3).bit_count() for shift in range(0, 64, 2)]
        assert [point >> shift & 3 for shift in range(0, 64, 2)] == [
            2**n - 1 for n in popcounts
        ]


@pytest.mark.parametrize("n_points", [0, 10**7, 10**9, 10**11])
def test_nearby_points_share_a_grid_cell_at_every_dataset_size(n_points):
    masks = simhash.build_grid_masks(n_points, 4)
    rng = random.Random(n_points)
    for _ in range(2_000):
        changed_bits = sum(3 << 2 * segment for segment in rng.sample(range(32), 4))
        assert any(mask & changed_bits == 0 for mask in masks)


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    base_text = prose(1, 2_000)
    rows = [(n, f"{base_text} tail{n}") for n in range(20, 0, -1)] + [
        (30, base_text.title()),
        (None, base_text),
    ]
    rows += make_edge_case_rows(100)
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    expected = _compute_expected_result(rows)
    actual = simhash.near_duplicate_groups(docs).collect()
    assert_rows(
        [(doc_id, bits & ALL_BITS, min_id) for doc_id, bits, min_id in actual], expected
    )
    groups = _compute_expected_groups({bits for _, bits, _ in expected})
    deduplicated_rows = simhash.drop_near_duplicates(docs).collect()
    expected_ids = {groups[bits]: min_id for _, bits, min_id in expected}.values()
    assert_rows([row[:1] for row in deduplicated_rows], zip(expected_ids))
    assert set(deduplicated_rows) <= set(docs.collect())


def test_sample_matches_all_pairs_reference(spark, sample_dir):
    expected = _compute_expected_result(
        [row[:2] for row in read_table(sample_dir, "documents")]
    )
    expected = [(doc_id, f"{bits:016x}", min_id) for doc_id, bits, min_id in expected]
    assert_rows(jobs.near_duplicates(spark, sample_dir), expected)


def test_no_documents(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
