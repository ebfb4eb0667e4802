"""Deobfuscate leetspeak, spaced-out letters and repeated letters with a noisy-channel model.

The source is a character 4-gram model of words, fitted on the whole corpus. The channel may
substitute a look-alike for a letter, insert a separator or repeat a character. Each observed
character therefore has a few candidates, and the Viterbi algorithm finds the minimum-cost path
through the resulting lattice. Costs are integers in tenths of a nat, so a text's result does not
depend on the other texts in its batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from string import ascii_lowercase

import numpy as np
from pyspark.sql import DataFrame

from martflow.llm.arrays import counts_to_offsets, expand_ranges, runs, merge_ranges
from martflow.llm.texts import (
    CHAR_KINDS,
    LOWER,
    Texts,
    histogram,
    apply_text_udf,
    text_bytes,
)

# Common look-alike characters mapped to their candidate letters. An asterisk masks a vowel.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# Characters inserted to break up a word. The escapes are the soft hyphen and zero-width characters.
SEPARATORS = " .-_*~/\u00ad\u200b\u200c\u200d"

# Longer runs of digits and symbols are treated as numbers or dividers, not obfuscated letters.
MAX_LOOK_ALIKE_RUN = 4
# Maximum number of separators between the letters of a spaced-out word.
MAX_GAP = 3

_SWAP_COST = 25
_LITERAL_COST = 35
_INSERT_COST = 15
_REPEAT_COST = 10
# Penalty for keeping a character unchanged when its context suggests obfuscation.
_SUSPECT_COST = 90
# A double letter costing no more than this is normal spelling and gets no alternative candidate.
_ODD_DOUBLE_COST = 50

ORDER = 4
_BITS = 5
_ALPHABET = 1 << _BITS
_CONTEXT_MASK = _ALPHABET ** (ORDER - 1) - 1

# A lattice cell packs a code point with bit flags for its non-literal candidates.
_CODE_MASK = _DROPPED = (1 << 24) - 1
_SWAPPED = 1 << 24
_INSERTED = 1 << 25
_REPEATED = 1 << 26
_SUSPECT = 1 << 27

_CACHED_BYTES, _CACHE_ENTRIES = 256, 100_000

# Model symbols: 0 is a word boundary, 1 to 26 are a to z, and other letters share the last five.
_SYMBOLS = np.where(CHAR_KINDS >= LOWER, 27 + np.arange(len(CHAR_KINDS)) % 5, 0).astype(
    np.uint8
)
_SYMBOLS[ord("a") : ord("z") + 1] = np.arange(1, 27)

_LETTER, _LOOK_ALIKE, _SEPARATOR = 1, 2, 4
_CHAR_CLASSES = (_SYMBOLS > 0).astype(np.uint8) * _LETTER
_CHAR_CLASSES[[ord(character) for character in LOOK_ALIKES]] |= _LOOK_ALIKE
_CHAR_CLASSES[[ord(character) for character in SEPARATORS]] |= _SEPARATOR

# Bitmask of candidate letters for each ASCII character.
_CANDIDATE_LETTER_MASKS = np.array(
    [
        sum(
            1 << n
            for n, letter in enumerate(ascii_lowercase)
            if letter in LOOK_ALIKES.get(c, c)
        )
        for c in map(chr, range(128))
    ]
)


def _compute_ngram_ids(codes: np.ndarray) -> np.ndarray:
    """Return the ID of the n-gram ending at each position."""
    symbols = _SYMBOLS.take(codes, mode="clip").astype(np.int32)
    ngram_ids = symbols.copy()
    for lag in range(1, ORDER):
        ngram_ids[lag:] |= symbols[:-lag] << (lag * _BITS)
    return ngram_ids


def fit_character_costs(docs: DataFrame) -> bytes:
    """Fit a language model on ``docs`` and return the cost of each symbol given its context.

    Orders are combined with Witten-Bell interpolation, and contexts never extend into the previous
    word. An empty corpus gives uniform costs.
    """
    counts = histogram(
        docs.select(text_bytes()),
        lambda texts: _compute_ngram_ids(Texts.of_characters(texts, lower=True).units),
        _ALPHABET**ORDER,
    ).reshape((_ALPHABET,) * ORDER)
    counts[..., 0, 0] = 0
    probs = np.full(_ALPHABET, 1 / _ALPHABET)
    for order in range(1, ORDER + 1):
        freqs = counts.sum(axis=tuple(range(ORDER - order)))
        n_distinct = np.maximum((freqs > 0).sum(-1, keepdims=True), 1)
        interpolated = (freqs + n_distinct * probs) / (
            freqs.sum(-1, keepdims=True) + n_distinct
        )
        within_word = (np.indices(freqs.shape, np.uint8)[1:-1] > 0).all(axis=0)
        probs = np.where(within_word, interpolated, probs)
    probs[..., 0, 0] = 1
    return np.minimum(np.rint(-10 * np.log(probs)), 255).astype(np.uint8).tobytes()


def _flag_separators(cells: np.ndarray, codes: np.ndarray, classes: np.ndarray) -> None:
    """Flag separators that may have been inserted into a word.

    Spaces qualify only in a spaced-out word: three or more evenly spaced isolated characters,
    including a letter. Its gaps are flagged as suspect, except for a single space after the first
    character or before the last, since those may be one-letter words. Three consecutive identical
    characters in such a word are flagged as a possible repetition.
    """
    is_letter = classes & _LETTER > 0
    is_word_char = classes & (_LETTER | _LOOK_ALIKE) > 0
    is_separator = classes & _SEPARATOR > 0
    cells[
        is_separator
        & np.roll(is_word_char, 1)
        & np.roll(is_word_char, -1)
        & (codes != ord(" "))
    ] |= _INSERTED

    isolated = np.flatnonzero(
        is_word_char & ~np.roll(is_letter, 1) & ~np.roll(is_letter, -1)
    )
    starts, ends = isolated[:-1] + 1, isolated[1:]
    widths = ends - starts
    is_gap = (widths > 0) & (widths <= MAX_GAP)
    for offset in range(MAX_GAP):
        is_gap &= (offset >= widths) | is_separator.take(starts + offset, mode="clip")
    first_gaps, last_gaps = runs(is_gap[:-1] & is_gap[1:] & (widths[:-1] == widths[1:]))
    letters_before = counts_to_offsets(is_letter[isolated])
    has_letter = letters_before[last_gaps + 2] > letters_before[first_gaps]
    first_gaps = first_gaps[has_letter]
    last_gaps = last_gaps[has_letter]

    gaps = expand_ranges(first_gaps, last_gaps + 1)
    cells[expand_ranges(starts[gaps], ends[gaps])] |= _INSERTED
    matches_next = codes[isolated[:-1]] == codes[isolated[1:]]
    pairs = expand_ranges(first_gaps, last_gaps)
    triples = pairs[matches_next[pairs] & matches_next[pairs + 1]]
    cells[ends[np.append(triples, triples + 1)]] |= _REPEATED
    is_space = (widths == 1) & (codes[starts] == ord(" "))
    gaps = expand_ranges(
        first_gaps + is_space[first_gaps], last_gaps + 1 - is_space[last_gaps]
    )
    cells[expand_ranges(starts[gaps], ends[gaps])] |= _SUSPECT


def _flag_look_alikes(
    cells: np.ndarray, codes: np.ndarray, classes: np.ndarray
) -> None:
    """Flag short runs of look-alikes in words containing a letter, which excludes numbers.

    A run in the middle of a word marks all runs in that word as suspect, except a trailing ``!``.
    """
    is_look_alike = classes & _LOOK_ALIKE > 0
    in_word = (classes & _LETTER > 0) | (cells > _CODE_MASK)
    starts, ends = runs(is_look_alike)
    word_starts = runs(in_word | is_look_alike)[0]
    word_idx = np.searchsorted(word_starts, starts, side="right") - 1
    has_letter = np.bitwise_or.reduceat(classes, word_starts)[word_idx] & _LETTER > 0
    is_candidate = has_letter & (ends - starts <= MAX_LOOK_ALIKE_RUN)
    starts = starts[is_candidate]
    ends = ends[is_candidate]
    word_idx = word_idx[is_candidate]
    cells[expand_ranges(starts, ends)] |= _SWAPPED

    is_obfuscated = np.isin(word_idx, word_idx[in_word[starts - 1] & in_word[ends]])
    starts = starts[is_obfuscated]
    ends = ends[is_obfuscated]
    positions = expand_ranges(starts, ends)
    is_punctuation = np.repeat(~in_word[ends], ends - starts) & (
        codes[positions] == ord("!")
    )
    cells[positions[~is_punctuation]] |= _SUSPECT


def _flag_repeats(
    cells: np.ndarray, codes: np.ndarray, classes: np.ndarray, costs: bytes
) -> None:
    """Flag possible letter repetitions, including look-alikes but not normal double letters."""
    is_letter = classes & _LETTER > 0
    is_swapped = cells & _SWAPPED > 0
    matches_prev = codes == np.roll(codes, 1)
    near_swap = is_swapped | np.roll(is_swapped, 1)
    positions = np.flatnonzero(near_swap)
    masks, prev_masks = (
        _CANDIDATE_LETTER_MASKS.take(codes[positions - lag], mode="clip")
        for lag in (0, 1)
    )
    matches_prev[positions] = masks & prev_masks > 0
    starts, ends = runs(matches_prev & (is_letter | is_swapped))
    is_unlikely = (
        np.frombuffer(costs, np.uint8)[_compute_ngram_ids(codes)[starts]]
        > _ODD_DOUBLE_COST
    )
    is_elongated = is_unlikely | (ends - starts > 1) | near_swap[starts]
    cells[expand_ranges(starts[is_elongated], ends[is_elongated])] |= _REPEATED


def _build_lattice(codes: np.ndarray, costs: bytes) -> np.ndarray:
    """Flag each code point with the channel edits that may have produced it."""
    cells = codes.copy()
    classes = _CHAR_CLASSES.take(codes, mode="clip")
    _flag_separators(cells, codes, classes)
    _flag_look_alikes(cells, codes, classes)
    _flag_repeats(cells, codes, classes, costs)
    return cells


def _iter_candidates(cell: int) -> Iterator[tuple[int, int]]:
    """Yield each candidate code point for a cell, with its channel cost."""
    code = cell & _CODE_MASK
    yield code, _LITERAL_COST * bool(cell & _SWAPPED) + _SUSPECT_COST * bool(
        cell & _SUSPECT
    )
    if cell & _SWAPPED:
        yield from ((ord(letter), _SWAP_COST) for letter in LOOK_ALIKES[chr(code)])
    if cell & (_REPEATED | _INSERTED):
        yield _DROPPED, _REPEAT_COST if cell & _REPEATED else _INSERT_COST


def _viterbi(cells: bytes, costs: bytes) -> bytes:
    """Return the minimum-cost path through ``cells``. Each state is the next symbol's context."""
    paths = {0: (0, None)}
    for cell in np.frombuffer(cells, np.uint32).tolist():
        next_paths = {}
        for code, channel_cost in _iter_candidates(cell):
            symbol = _SYMBOLS.item(min(code, len(_SYMBOLS) - 1))
            for state, (cost, path) in paths.items():
                cost += channel_cost
                if code != _DROPPED:
                    ngram_id = state << _BITS | symbol
                    cost = cost + costs[ngram_id]
                    state = ngram_id & _CONTEXT_MASK if symbol else 0
                if state not in next_paths or cost < next_paths[state][0]:
                    next_paths[state] = cost, (code, path)
        paths = next_paths
    path = min(paths.values(), key=lambda candidate: candidate[0])[1]
    codes = []
    while path:
        code, path = path
        codes.append(code)
    return np.array(codes[::-1], np.uint32).tobytes()


def _find_ambiguous_spans(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lattice spans with multiple paths, padded with the context needed to decode them.

    All paths converge at an unambiguous word boundary or after three unambiguous letters.
    """

    def in_word(positions: np.ndarray) -> np.ndarray:
        return (cells[positions] > _CODE_MASK) | (
            _SYMBOLS.take(cells[positions], mode="clip") > 0
        )

    starts, ends = runs(cells > _CODE_MASK)
    last_idx = ends - 1
    for _ in range(ORDER - 1):
        starts = starts - in_word(starts - 1)
        last_idx = last_idx + in_word(last_idx)
    starts, last_idx = merge_ranges(starts, last_idx)
    return starts, last_idx + 1


def restore_texts(
    texts: Sequence[bytes], costs: bytes, cache: dict[bytes, bytes]
) -> Texts:
    """Return the most likely lower-case originals of ``texts``, as code points.

    Ambiguous spans are decoded independently. Short spans recur, so they are memoized in ``cache``.
    """

    def decode_span(span: bytes) -> bytes:
        result = _viterbi(span, costs)
        if len(cache) >= _CACHE_ENTRIES:
            cache.clear()
        if len(span) <= _CACHED_BYTES:
            cache[span] = result
        return result

    codes, offsets = Texts.of_characters(texts, lower=True)
    cells = _build_lattice(codes, costs)
    starts, ends = _find_ambiguous_spans(cells)
    packed, width = cells.tobytes(), cells.itemsize
    spans = [
        packed[a:b] for a, b in zip((starts * width).tolist(), (ends * width).tolist())
    ]
    results = b"".join([cache.get(span) or decode_span(span) for span in spans])
    ambiguous = expand_ranges(starts, ends)
    cells[ambiguous] = np.frombuffer(results, np.uint32)
    dropped = ambiguous[cells[ambiguous] == _DROPPED]
    return Texts(np.delete(cells, dropped), offsets - np.searchsorted(dropped, offsets))


def with_restored_text(docs: DataFrame, costs: bytes) -> DataFrame:
    """Add ``restored``: the lower-cased, deobfuscated ``text``, or an empty string for null."""
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(costs)
    cache = {}

    def restore_batch(texts: list[bytes]) -> list[str]:
        codes, offsets = restore_texts(texts, broadcast_costs.value, cache)
        batch_text = codes.astype("<u4").tobytes().decode("utf-32-le")
        return [batch_text[start : end - 1] for start, end in zip(offsets, offsets[1:])]

    return docs.withColumn("restored", apply_text_udf(restore_batch, "string"))
