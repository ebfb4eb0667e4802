"""Quality rules: two fixed count thresholds, then a calibrated n-gram logistic regression.

Word and character n-grams are hashed into one sparse vector per text. Training takes one pass:
shards are fitted in separate tasks and their coefficients are averaged (Mann et al., 2009).
Platt scaling on a holdout set converts margins to probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.arrays import (
    GOLDEN_RATIO_64,
    RollingHash,
    changes,
    mix64,
    counts_to_offsets,
    runs,
)
from martflow.llm.frames import materialize, with_struct_fields
from martflow.llm.text_statistics import compute_text_counts
from martflow.llm.texts import (
    CHAR_KINDS,
    SPACE,
    Texts,
    apply_text_udf,
    text_bytes,
    text_slices,
)
from martflow.llm.training import fit_logistic, sample_labelled_docs, sigmoid

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5

CHARACTER_GRAMS = (3, 4)
FEATURE_BITS = 18

ROWS_PER_CLASS = 5_000
# Approximate amount of text that one task fits at a time.
SHARD_BYTES = 2 << 20
_CALIBRATION_SHARE = 4
_STEPS, _PENALTY = 60, 1e-4

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class _SparseVectors(NamedTuple):
    """CSR-style sparse rows: flat ``features`` and ``values``, with ``sizes`` entries per row."""

    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            entries, counts_to_offsets(self.sizes)[:-1], dtype=np.float64
        )

    def margins(self, coefficients: np.ndarray) -> np.ndarray:
        return self.row_sums(coefficients.take(self.features) * self.values)


def _vectorize(texts: Texts) -> _SparseVectors:
    """Return L2-normalised square roots of hashed n-gram counts.

    Feature 0 is always set, so no vector is empty.
    """
    starts, ends = runs(CHAR_KINDS.take(texts.units, mode="clip") != SPACE)
    row_keys = np.arange(len(texts.offsets) - 1, dtype=np.uint32) << FEATURE_BITS
    shift = np.uint64(64 - FEATURE_BITS)

    def build_keys(
        hashes: np.ndarray, token_rows: np.ndarray, length: int
    ) -> np.ndarray:
        start_rows = token_rows[: len(hashes)]
        return ((hashes >> shift).astype(np.uint32) | start_rows)[
            start_rows == token_rows[length - 1 :]
        ]

    unigrams, token_rows = (
        RollingHash(texts.units)(starts, ends),
        row_keys[texts.owners(starts)],
    )
    bigrams = mix64(mix64(unigrams[:-1]) + unigrams[1:])
    keys = [
        row_keys,
        build_keys(unigrams, token_rows, 1),
        build_keys(bigrams, token_rows, 2),
    ]
    ngrams, token_rows = mix64(texts.units.astype(np.uint64)), np.repeat(
        row_keys, np.diff(texts.offsets)
    )
    for length in range(2, max(CHARACTER_GRAMS) + 1):
        ngrams = (ngrams[:-1] + texts.units[length - 1 :]) * np.uint64(GOLDEN_RATIO_64)
        if length in CHARACTER_GRAMS:
            keys.append(build_keys(ngrams, token_rows, length))
    keys = np.sort(np.concatenate(keys))
    run_starts = changes(keys)
    counts = np.diff(run_starts, append=len(keys)).astype(np.float32)
    keys = keys[run_starts]
    sizes = np.diff(np.searchsorted(keys, row_keys), append=len(keys))
    vectors = _SparseVectors(
        sizes, (keys & ((1 << FEATURE_BITS) - 1)).astype(np.intp), counts
    )
    totals = np.repeat(vectors.row_sums(counts).astype(np.float32), sizes)
    return vectors._replace(values=np.sqrt(counts / totals))


def _fit_shard(vectors: _SparseVectors, labels: np.ndarray) -> np.ndarray:
    """Fit class-balanced, L2-regularised logistic regression by accelerated gradient descent.

    Rows have unit norm, which bounds the curvature by 1/4 and allows a step size of 4.
    """
    weights = 0.5 / np.bincount(labels)[labels]
    coefficients = lookahead = np.zeros(1 << FEATURE_BITS, np.float32)
    for step in range(_STEPS):
        errors = weights * (sigmoid(vectors.margins(lookahead)) - labels)
        entries = np.repeat(errors, vectors.sizes) * vectors.values
        gradient = np.bincount(vectors.features, entries, len(lookahead)).astype(
            np.float32
        )
        updated = lookahead - 4 * (gradient + _PENALTY * lookahead)
        coefficients, lookahead = updated, updated + step / (step + 3) * (
            updated - coefficients
        )
    return coefficients


def _fit_averaged_shards(train_df: DataFrame) -> np.ndarray:
    """Fit each hash shard of ``train_df`` and average the coefficients, weighted by row count."""
    n_rows, n_bytes = train_df.agg(F.count("*"), F.sum(F.octet_length("text"))).first()

    def fit(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("text")
        texts = shard["text"].combine_chunks()
        parts = (
            _vectorize(Texts.of_characters(texts[s].to_pylist()))
            for s in text_slices(texts)
        )
        vectors = _SparseVectors(*map(np.concatenate, zip(*parts)))
        shard_coefs = _fit_shard(vectors, shard["label"].to_numpy()).astype(np.float64)
        nonzero = np.flatnonzero(shard_coefs)
        return pa.table(
            {"feature": nonzero, "share": shard_coefs[nonzero] * len(shard) / n_rows}
        )

    shard = F.pmod(F.hash("text"), F.lit((n_bytes or 0) // SHARD_BYTES + 1)).alias(
        "shard"
    )
    sharded = train_df.select(shard, text_bytes().alias("text"), "label").groupBy(
        "shard"
    )
    weighted_coefs = sharded.applyInArrow(fit, "feature long, share double")
    totals = weighted_coefs.groupBy("feature").sum("share").toArrow()
    coefficients = np.zeros(1 << FEATURE_BITS, np.float32)
    coefficients[totals[0].to_numpy()] = totals[1].to_numpy()
    return coefficients


@dataclass(frozen=True)
class NgramModel:
    """Logistic regression ``coefficients`` for hashed n-grams, with Platt scaling parameters."""

    coefficients: np.ndarray
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS
    ) -> NgramModel:
        """Fit on at most ``rows_per_class`` documents per ``label``, where 1 means good quality.

        A quarter of the sample is held out for calibration. Rows with a null id or label are
        ignored. Without labels every probability is 0.5, so only the fixed thresholds reject rows.
        """
        sample = materialize(sample_labelled_docs(docs, labels, rows_per_class))
        is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_SHARE)) == 0
        coefficients = _fit_averaged_shards(sample.filter(~is_holdout))
        broadcast_coefs = docs.sparkSession.sparkContext.broadcast(coefficients)

        def compute_margins(texts: list[bytes]) -> np.ndarray:
            return _vectorize(Texts.of_characters(texts)).margins(broadcast_coefs.value)

        holdout = (
            sample.filter(is_holdout)
            .select(apply_text_udf(compute_margins, "double"), "label", "weight")
            .toArrow()
        )
        slope, intercept = fit_logistic(
            *(column.to_numpy() for column in holdout.columns)
        ).round(6)
        return cls(coefficients, slope, intercept)


def with_quality_verdicts(
    docs: DataFrame,
    model: NgramModel,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, the ``probability`` of good quality, ``base_failed`` and ``kept``.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` the words in repeated word trigrams.
    A text fails the base rules if it has too few words (including null and empty texts) or too many
    repeated words. Other texts are kept if their probability is at least ``min_probability``.
    Each row's result depends only on its text.
    """
    broadcast_coefs = docs.sparkSession.sparkContext.broadcast(model.coefficients)
    slope, intercept = model.slope, model.intercept

    def score_quality(texts: list[bytes]) -> dict[str, np.ndarray]:
        packed = Texts.of_characters(texts)
        probability = sigmoid(
            slope * _vectorize(packed).margins(broadcast_coefs.value) + intercept
        )
        return compute_text_counts(texts, packed) | {"probability": probability}

    schema = ", ".join(
        [*(f"{name} long" for name in COUNT_COLUMNS), "probability double"]
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return with_struct_fields(docs, apply_text_udf(score_quality, schema)).withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("probability") >= min_probability),
        }
    )
