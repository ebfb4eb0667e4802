"""Learn a lexicon of toxicity marker words from labelled texts using empirical Bayes.

Each word is modelled as either a marker, which is far more frequent in toxic texts, or benign. The
labels of the texts containing it give the likelihood ratio. Markers are rare but tend to share
stems, so a word's prior is the marker rate among the other words with its stem. A rare inflection
thus follows its stem, while a common benign word with the same prefix has enough data to override it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.arrays import HashSet, RollingHash, runs
from martflow.llm.frames import materialize
from martflow.llm.texts import CHAR_KINDS, LOWER, Texts, apply_text_udf

STEM_LENGTHS = (3, 4, 5, 6, 7)

# Model size limits: the number of top words and stems per lexicon, and the maximum word length.
MAX_TERMS = 20_000
MAX_WORD_LENGTH = 48

# Frequency lift in toxic texts for a marker, and for a benign word associated with a toxic topic.
_MARKER_LIFT, _TOPICAL_LIFT = 100.0, 2.5
# Fraction of benign words that are topical, and the base rate of toxic words or stems.
_TOPICAL_SHARE, _RARE = 0.1, 0.001
# Candidate marker rates among the words that share a toxic stem, with a uniform prior.
_FAMILY_MARKER_RATES = (0.1, 0.3, 0.6, 0.9)
# Markers tend to recur, so discount the stem's marker rate for words not seen in training.
_UNSEEN = 0.5
# Words and stems with a lower probability of being toxic do not need a lexicon entry.
_MIN_PROBABILITY = 0.05
_MAX_LOG_ODDS = 30.0


def find_word_bounds(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end code point offsets of each run of letters."""
    return runs(CHAR_KINDS.take(texts.units, mode="clip") >= LOWER)


class _TermTable(NamedTuple):
    """Lookup table of term hashes and their marker probabilities, in matching order."""

    hashes: HashSet
    chances: np.ndarray

    @classmethod
    def of(cls, term_probs: Mapping[str, float]) -> _TermTable:
        terms = Texts.of_characters([term.encode() for term in term_probs])
        hashes = RollingHash(terms.units)(terms.offsets[:-1], terms.offsets[1:] - 1)
        order = np.unique(hashes, return_index=True)[1]
        return cls(HashSet.of(hashes), np.array([*term_probs.values()], float)[order])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, slots = self.hashes.find(hashes)
        return found, self.chances[slots]


class Lexicon:
    """Marker probabilities for known ``words``, falling back to ``stems`` for unknown words."""

    def __init__(self, words: Mapping[str, float], stems: Mapping[str, float]):
        self.words, self.stems = words, stems
        self._words = _TermTable.of(words)
        self._stems = _TermTable.of(stems)
        self._stem_lengths = sorted({len(stem) for stem in stems})

    def evidence(self, texts: Texts) -> np.ndarray:
        """Return the weighted marker count and the word count of each lower-case text.

        A word's weight is its squared probability times the square root of its count. Squaring
        stops weak markers from adding up to a strong one; the root discounts repeats, which are
        less informative than distinct markers.
        """
        starts, ends = find_word_bounds(texts)
        hasher = RollingHash(texts.units)
        probs = np.zeros(len(starts))
        for length in self._stem_lengths:
            eligible = np.flatnonzero(ends - starts >= length)
            found, stem_probs = self._stems.find(
                hasher(starts[eligible], starts[eligible] + length)
            )
            probs[eligible[found]] = np.maximum(probs[eligible[found]], stem_probs)
        word_hashes = hasher(starts, ends)
        found, word_probs = self._words.find(word_hashes)
        probs[found] = word_probs

        marker_idx = np.flatnonzero(probs)
        text_idx = texts.owners(starts[marker_idx])
        n_words = texts.counts(starts)
        word_text_keys = word_hashes[marker_idx] + text_idx.astype(np.uint64)
        _, first_idx, counts = np.unique(
            word_text_keys, return_index=True, return_counts=True
        )
        weights = probs[marker_idx[first_idx]] ** 2 * np.sqrt(counts)
        return np.column_stack(
            [np.bincount(text_idx[first_idx], weights, len(n_words)), n_words]
        )


def _distinct_words(texts: list[bytes]) -> list[list[str]]:
    units, offsets = Texts.of_characters(texts)
    letters = np.where(CHAR_KINDS.take(units, mode="clip") >= LOWER, units, ord(" "))
    joined = letters.astype("<u4").tobytes().decode("utf-32-le")
    return [
        sorted(set(joined[start:end].split()))
        for start, end in zip(offsets, offsets[1:])
    ]


def _compute_word_odds(sample: DataFrame, folds: int) -> DataFrame:
    """Compute the document frequency and marker likelihood ratio per word and held-out fold."""
    fold_counts = (
        F.expr(
            f"struct(count_if(fold != {n} AND label = 1) toxic, count_if(fold != {n}) texts)"
        )
        for n in range(folds + 1)
    )
    counts = materialize(
        sample.select(
            "fold",
            "label",
            apply_text_udf(_distinct_words, "array<string>").alias("words"),
        )
        .select("fold", "label", F.explode("words").alias("word"))
        .filter(F.length("word") <= MAX_WORD_LENGTH)
        .groupBy("word")
        .agg(F.array(*fold_counts).alias("records"))
    )
    counts = counts.select("word", F.posexplode("records").alias("fold", "record"))
    counts = counts.select("word", "fold", "record.*").filter("texts > 0")
    toxic_rate = (
        counts.selectExpr("(sum(toxic) + 1) / (sum(texts) + 2)").first()[0] or 0.5
    )

    def log_likelihood(lift: float) -> Column:
        normalizer = 1 + toxic_rate * (lift - 1)
        return F.col("toxic") * math.log(lift) - F.col("texts") * math.log(normalizer)

    marker_log_lik = log_likelihood(_MARKER_LIFT)
    benign_terms = (
        prior * F.exp(F.least(log_lik - marker_log_lik, F.lit(_MAX_LOG_ODDS)))
        for prior, log_lik in [
            (1 - _TOPICAL_SHARE, log_likelihood(1)),
            (_TOPICAL_SHARE, log_likelihood(_TOPICAL_LIFT)),
        ]
    )
    return counts.withColumn(
        "odds", 1 / (sum(benign_terms) + math.exp(-_MAX_LOG_ODDS))
    ).drop("toxic")


def _estimate_marker_rate(log_odds: Sequence[Column]) -> Column:
    """Return the posterior mean marker rate from each candidate's log odds against ``_RARE``."""
    log_odds = [F.lit(0.0), *log_odds]
    weights = [F.exp(logit - F.greatest(*log_odds)) for logit in log_odds]
    return sum(
        w * rate for w, rate in zip(weights, (_RARE, *_FAMILY_MARKER_RATES))
    ) / sum(weights)


def fit_lexicons(
    sample: DataFrame, folds: int, max_terms: int = MAX_TERMS
) -> list[Lexicon]:
    """Fit one lexicon per held-out ``fold``, followed by one on the full ``sample``.

    ``sample`` needs a lower-case ``text``, a ``label`` and a ``fold`` below ``folds``. Each word is
    counted once per text. The lexicons are empty if the sample is empty or has only one class.
    """

    def mixture(rate: float) -> Column:
        return rate * F.col("odds") + (1 - rate)

    log_ratios = {
        f"vote_{n}": F.log(mixture(r) / mixture(_RARE))
        for n, r in enumerate(_FAMILY_MARKER_RATES)
    }
    prefixes = F.array_distinct(
        F.array(*(F.substring("word", 1, n) for n in STEM_LENGTHS))
    )
    words = (
        _compute_word_odds(sample, folds)
        .withColumns(log_ratios)
        .withColumn("stem", F.explode(prefixes))
    )

    log_prior = math.log(_RARE / len(_FAMILY_MARKER_RATES))
    limit = max_terms * (folds + 1)
    total_cols = {col: f"all_{col}" for col in log_ratios}
    best_log_odds = F.greatest(*total_cols.values())
    stems = materialize(
        words.filter(F.length("stem") >= min(STEM_LENGTHS))
        .groupBy("fold", "stem")
        .agg(
            *(
                F.round(F.sum(col) + log_prior, 6).alias(total)
                for col, total in total_cols.items()
            )
        )
        .filter(best_log_odds > math.log(_MIN_PROBABILITY))
        .orderBy(F.desc(best_log_odds), "stem", "fold")
        .limit(limit)
    )

    has_stem = best_log_odds.isNotNull()
    stem_prior = _estimate_marker_rate(
        [F.col(total) - F.col(col) for col, total in total_cols.items()]
    )
    known_words = (
        words.join(F.broadcast(stems), ["fold", "stem"], "left")
        .withColumn("prior", F.when(has_stem, stem_prior).otherwise(_RARE))
        .withColumn("chance", F.expr("prior * odds / (prior * odds + 1 - prior)"))
        .filter(has_stem | (F.col("chance") >= _MIN_PROBABILITY))
        .groupBy("fold", "word", "texts")
        .agg(F.max("chance").alias("chance"))
        .orderBy(F.desc("texts"), "word", "fold")
        .limit(limit)
        .drop("texts")
    )
    unseen_prob = _UNSEEN * _estimate_marker_rate(
        [F.col(total) for total in total_cols.values()]
    )

    def collect_folds(entries: DataFrame) -> list[dict[str, float]]:
        tables = [{} for _ in range(folds + 1)]
        for fold, term, prob in entries.collect():
            tables[fold][term] = round(prob, 3)
        return tables

    return list(
        map(
            Lexicon,
            collect_folds(known_words),
            collect_folds(stems.select("fold", "stem", unseen_prob)),
        )
    )
