"""Exact text statistics for the quality rules and the quality classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from martflow.llm.arrays import counts_to_offsets, runs
from martflow.llm.texts import DIGIT, CHAR_KINDS, OTHER, SPACE, UPPER, Texts

# Characters that indicate markup or spam.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
_SHORT_WORD_LENGTH = 3


def _numbered(values) -> np.ndarray:
    """Dictionary-encode ``values`` as dense integer ids."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _assign_word_ids(
    chars: np.ndarray, lengths: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Assign each word an id shared only by identical words in the same text."""
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(lengths) * chars.itemsize),
        pa.py_buffer(chars),
    ]
    vocab_ids = _numbered(
        pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
    )
    return _numbered(text_indices * len(lengths) + vocab_ids)


def _in_repeated_window(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of words in a repeated n-gram. N-grams spanning two texts never repeat."""
    ngram_ids = word_ids
    for step in range(1, REPEAT_WINDOW):
        ngram_ids = _numbered(ngram_ids[:-1] * len(word_ids) + word_ids[step:])
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    covered = np.zeros(len(word_ids), bool)
    covered[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return covered


def compute_text_counts(texts: list[bytes], characters: Texts) -> dict[str, np.ndarray]:
    """Count words, characters and lines per text. ``characters`` holds the same texts, decoded.

    Words are split on ASCII whitespace and lines on line feeds. Blank lines are ignored.
    """
    kinds = CHAR_KINDS.take(characters.units, mode="clip")
    starts, ends = runs(kinds != SPACE)
    text_indices = characters.owners(starts)
    lengths = ends - starts
    word_ids = _assign_word_ids(characters.units[kinds != SPACE], lengths, text_indices)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]

    def count_words(mask: np.ndarray) -> np.ndarray:
        return characters.counts(starts[mask])

    def count_chars(kind: int) -> np.ndarray:
        return characters.counts(np.flatnonzero(kinds == kind))

    return {
        "n_words": characters.counts(starts),
        "word_chars": np.bincount(text_indices, lengths, len(texts)).astype(np.int64),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts]
        ),
        "n_lines": np.array([len(lines) for lines in lines_per_text]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        "n_repeat_words": count_words(_in_repeated_window(word_ids)),
        "n_single_words": count_words(np.bincount(word_ids)[word_ids] == 1),
        "n_echo_words": count_words(np.diff(word_ids, prepend=-1) == 0),
        "n_short_words": count_words(lengths <= _SHORT_WORD_LENGTH),
        "n_upper": count_chars(UPPER),
        "n_digits": count_chars(DIGIT),
        "n_marks": count_chars(OTHER),
    }
