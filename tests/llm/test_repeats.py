"""Test repeated-passage removal against a brute-force scan of every window in the corpus."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martflow.llm import jobs, repeats
from martflow.llm.suffix_arrays import (
    split_by_minimizer,
    longest_previous_factors,
    build_suffix_array,
)
from martflow.llm.texts import Texts
from tests.helpers import assert_rows, read_table
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def _compute_expected_result(rows, length: int) -> list[tuple]:
    """Return the doc ID, removed byte ranges and remaining bytes for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ], kept_bytes
    return [(row[0], *results[row]) for row in rows]


def _assert_matches_reference(spark, rows, length: int, bucket_pieces: int) -> None:
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result_df = repeats.with_repeats_removed(docs, length, bucket_pieces)
    actual = [
        (r.doc_id, list(map(tuple, r.removed)), bytes(r.kept))
        for r in result_df.collect()
    ]
    assert result_df.columns == docs.columns
    assert_rows(actual, _compute_expected_result(rows, length))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"ab\x00\xff"), min_size=12, max_size=60),
    st.integers(1, 12),
)
def test_longest_previous_factors(values, depth):
    windows = [values[n : n + depth] for n in range(len(values) - depth + 1)]
    suffix_array, lcp = build_suffix_array(
        np.array(values, np.uint8), np.arange(len(windows)), depth
    )
    assert [windows[n] for n in suffix_array] == sorted(windows)
    assert longest_previous_factors(suffix_array, lcp).tolist() == [
        max(
            (len(os.path.commonprefix([window, earlier])) for earlier in windows[:n]),
            default=0,
        )
        for n, window in enumerate(windows)
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=12, max_size=50), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_duplicate_windows_share_an_anchor_with_total_weight_above_one(
    texts, ngram_size
):
    packed = Texts.of_bytes([text.encode() for text in texts])
    pieces = split_by_minimizer(packed, 12, ngram_size, 0)
    anchor_by_window = {}
    assert (pieces.ends - pieces.starts).sum() == sum(len(text) - 11 for text in texts)
    for anchor, start, end in zip(pieces.anchors, pieces.starts, pieces.ends):
        for window in (packed.units[n : n + 12].tobytes() for n in range(start, end)):
            if window in anchor_by_window:
                assert anchor_by_window[window] == anchor
                assert pieces.weights[pieces.anchors == anchor].sum() > 1
            anchor_by_window[window] = anchor


def test_handles_duplicates_shared_passages_periodic_text_and_edge_cases(spark):
    passage = prose(1, 70)
    line = prose(2, 12)
    long_text = prose(3, 6_000)
    shared_passages = enumerate([passage, line, line] * 30)
    rows = [
        (n, f"{prose(n, 30)} {middle} {prose(n + 500, 9)}")
        for n, middle in shared_passages
    ]
    rows += [(n, long_text) for n in (203, 201, 202)] + [
        (-5, long_text[9_000:21_000]),
        (None, passage),
    ]
    rows += [(300, "z" * 100), (301, "z" * 99), (302, "z" * 101), (303, "abc" * 20_000)]
    rows += [(310, "q" * 60), (311, "r" * 60), (312, "q" * 60 + "\n" + "r" * 60)]
    _assert_matches_reference(
        spark, rows + make_edge_case_rows(400), 100, bucket_pieces=20
    )


@pytest.mark.parametrize("length", [5, 14])
def test_finds_all_repeats_in_oversized_buckets(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("aé", k=rng.randint(0, 90)))) for n in range(80)]
    _assert_matches_reference(spark, rows, length, bucket_pieces=12)


def test_removal_preserves_valid_utf8(spark):
    passage = prose(1, 40)
    docs = create_documents_df(
        spark, [(1, f"é{passage}ä"), (2, f"x©{passage}öy"), (3, None)]
    )
    cleaned_df = repeats.remove_repeats(docs).select("doc_id", "text", "n_chars")
    assert_rows(
        cleaned_df,
        [(1, f"é{passage}ä", len(passage) + 2), (2, "x©öy", 4), (3, None, None)],
    )


def test_sample_matches_brute_force_scan(spark, sample_dir):
    rows = [row[:2] for row in read_table(sample_dir, "documents")]
    expected = []
    for doc_id, spans, kept_bytes in _compute_expected_result(rows, 100):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, len(kept_bytes) + n_removed, n_removed, len(spans), digest)
        )
    assert_rows(jobs.repeated_passages(spark, sample_dir), expected)


def test_no_documents(spark):
    assert repeats.with_repeats_removed(create_documents_df(spark, [])).isEmpty()
