"""Encode and decode token IDs with a canonical, length-limited Huffman code."""

from __future__ import annotations

import numpy as np

from martflow.llm.arrays import changes, counts_to_offsets

# The decoding table has up to 2**MAX_BITS entries; 18 keeps it small enough for the CPU cache.
MAX_BITS = 18
# A codeword must fit in a 32-bit read starting at its first byte.
_MAX_SUPPORTED_BITS = 25
_LENGTH_BITS = 5

# Number of IDs between checkpoints, the recorded bit offsets from which decoding can start.
CHECKPOINT_INTERVAL = 256


def compute_code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``, with 0 for IDs that never occur.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not max(len(used_ids) - 1, 1).bit_length() <= max_bits <= _MAX_SUPPORTED_BITS:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded with a limit of {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    weights = counts[:0]
    leaves_by_level = []
    for _ in range(max_bits):
        merged = np.concatenate([counts[used_ids], weights[:-1:2] + weights[1::2]])
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        leaves_by_level.append(order < len(used_ids))
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaves_by_level):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given lengths, with codewords ordered by length, then ID."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths.astype(np.uint8)
        self._bits = int(lengths.max(initial=1))
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        n_entries = 1 << (self._bits - lengths[ids].astype(np.int64))
        self._words = np.zeros(len(lengths), np.uint64)
        self._words[ids] = counts_to_offsets(n_entries)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._bits)
        self._table = np.repeat(
            (ids << _LENGTH_BITS | lengths[ids]).astype(np.uint32), n_entries
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode one or more IDs and return the MSB-first bitstream and its checkpoints."""
        lengths = self._lengths.take(ids)
        if not lengths.all():
            raise ValueError(f"id {ids[lengths.argmin()]} has no code word")
        offsets = counts_to_offsets(lengths)
        # Sum codewords starting in the same 32-bit word into 64 bits, overlapping the next word.
        aligned = self._words.take(ids)
        aligned >>= offsets[:-1].astype(np.uint8) & 31
        last_idx = np.append(changes(offsets[:-1] >> 5)[1:], len(ids)) - 1
        sums = np.diff(np.cumsum(aligned, out=aligned)[last_idx], prepend=np.uint64(0))
        words = np.append(sums >> np.uint64(32), np.uint64(0)).astype(np.uint32)
        words[1:] |= sums.astype(np.uint32)
        payload = words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8]
        return payload, offsets[:-1:CHECKPOINT_INTERVAL].copy()

    def decode(self, payload: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` IDs, starting at the first of the given consecutive ``checkpoints``.

        Decoding is vectorized across checkpoints, with one table lookup per ID.
        """
        lookahead = np.ndarray(
            len(payload), ">u4", payload + bytes(3), strides=1
        ).astype(np.uint32)
        positions = checkpoints.astype(np.int64)
        entries = np.empty((CHECKPOINT_INTERVAL, len(positions)), np.uint32)
        for row in entries[:count]:
            bits = lookahead.take(positions >> 3, mode="clip") << (
                positions.astype(np.uint32) & 7
            )
            self._table.take(bits >> (32 - self._bits), out=row, mode="clip")
            positions += row & ((1 << _LENGTH_BITS) - 1)
        return entries.T.ravel()[:count] >> _LENGTH_BITS
