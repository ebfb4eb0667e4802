"""Suffix arrays and longest previous factors per bucket, and minimizer-based suffix bucketing."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from martflow.llm.arrays import changes, mix64
from martflow.llm.texts import Texts

_POSITION_MASK = np.uint64((1 << 24) - 1)


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes.

    Returns the suffix array, as indexes into ``starts``, and the length of each entry's longest
    common prefix (LCP) with its predecessor. A quicksort on the first eight bytes leaves the input
    nearly sorted, which speeds up the merge sort on all ``depth`` bytes.
    """
    windows = sliding_window_view(data, depth)
    prefix_keys = np.ndarray(len(data), ">u8", np.pad(data, (0, 7)), strides=1)[starts]
    order = np.argsort(prefix_keys.astype(np.uint64))
    order = order[
        np.argsort(windows[starts[order]].view(f"V{depth}").ravel(), kind="stable")
    ]
    sorted_windows = windows[starts[order]]
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(sorted_windows[1:], sorted_windows[:-1], out=mismatches[1:, :-1])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return, for each position, the length of its longest match starting at an earlier position.

    That match is with the previous or next smaller position in suffix order (Crochemore and Ilie,
    2008). An entry is resolved once both are adjacent to it, or one is adjacent and its LCP is at
    least the LCP on the other side. Each vectorized pass checks all entries and removes the
    resolved ones, moving the rest closer to their previous and next smaller positions.
    """
    factors = np.zeros(len(suffix_array), np.int32)
    while len(suffix_array) > 1:
        previous_lcp = lcp
        next_lcp = np.append(lcp[1:], 0)
        ascending = suffix_array[:-1] < suffix_array[1:]
        previous_is_smaller = np.append(False, ascending)
        next_is_smaller = np.append(~ascending, False)
        resolved = previous_is_smaller & (next_is_smaller | (previous_lcp >= next_lcp))
        resolved |= next_is_smaller & (next_lcp >= previous_lcp)
        factors[suffix_array] = np.maximum(previous_lcp, next_lcp) * resolved
        unresolved = np.flatnonzero(~resolved)
        lcp = np.minimum.reduceat(
            lcp[: unresolved[-1] + 1], np.append(0, unresolved[:-1] + 1)
        )
        suffix_array = suffix_array[unresolved]
    return factors


class Pieces(NamedTuple):
    """Runs of consecutive suffixes sharing an anchor, at [``starts``, ``ends``) in the texts.

    ``owners`` holds each run's text index and ``ranks`` its index within that text. A run's weight
    is 1 if its anchor occurs once; otherwise it is at least 2 and scales with the run's length.
    """

    anchors: np.ndarray
    weights: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _extend_windows(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Combine sliding-window aggregates of size ``width`` into those of size ``target_width``."""
    while step := min(width, target_width - width):
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def split_by_minimizer(texts: Texts, depth: int, ngram_size: int, seed: int) -> Pieces:
    """Assign an anchor to each suffix of at least ``depth`` bytes and group the suffixes into runs.

    Every text must be at least ``depth`` bytes long. The anchor is a minimizer (Roberts et al.,
    2004): the minimum hash of any ``ngram_size``-byte window in the suffix's first ``depth`` bytes.
    Suffixes sharing that prefix have the same anchor, as do most adjacent suffixes in a text.
    """
    width = 8 if ngram_size >= 8 else 1
    words = np.ndarray(
        len(texts.units) - width + 1, f"<u{width}", texts.units, strides=1
    )
    seeded = words + np.uint64(seed)
    hashes = mix64(
        _extend_windows(
            seeded, width, ngram_size, lambda left, right: mix64(left) + right
        )
    )
    indexed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _extend_windows(indexed_hashes, 1, depth - ngram_size + 1, np.minimum)

    text_starts = texts.offsets[:-1]
    limits = texts.offsets[1:] - depth
    is_boundary = np.append(True, minimizers[1:] != minimizers[:-1])
    is_boundary[text_starts] = True
    starts = np.flatnonzero(is_boundary)
    starts = starts[starts < limits[texts.owners(starts)]]
    text_indices = texts.owners(starts)
    anchors = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)
    run_offsets = np.union1d(changes(anchors), changes(text_indices))
    occurrences = np.diff(run_offsets, append=len(starts))
    starts = starts[run_offsets]
    text_indices = text_indices[run_offsets]
    ends = np.minimum(np.append(starts[1:], limits[-1]), limits[text_indices])
    weights = np.minimum(occurrences, 2 + (ends - starts) // (depth - ngram_size + 1))
    ranks = np.arange(len(starts)) - np.searchsorted(starts, text_starts)[text_indices]
    return Pieces(anchors[run_offsets], weights, text_indices, ranks, starts, ends)
