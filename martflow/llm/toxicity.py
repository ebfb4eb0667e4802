"""Toxicity scoring of deobfuscated text.

Scores use a lexicon of toxic words and stems learned from labels. A logistic regression maps the
count and density of a text's lexicon matches to a probability. It is fitted on out-of-fold matches,
so the probabilities stay calibrated on unseen texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.arrays import RollingHash, mix64
from martflow.llm.deobfuscation import (
    fit_character_costs,
    restore_texts,
    with_restored_text,
)
from martflow.llm.frames import materialize
from martflow.llm.lexicon import Lexicon, fit_lexicons, find_word_bounds
from martflow.llm.texts import Texts, apply_text_udf
from martflow.llm.training import fit_logistic, sample_labelled_docs, sigmoid

THRESHOLD = 0.7
ROWS_PER_CLASS = 5_000
FOLDS = 5

# Training texts are near duplicates if they share an LSH band of two MinHash values.
_SHINGLE_WORDS, _BANDS = 5, 8

# Match counts are normalized by this baseline plus this multiple of the matches expected by chance
# in a clean text of the same length. A few high-confidence matches therefore still count in a long
# text, while occasional low-confidence ones do not.
_TELLING_MARKERS, _CHANCE_MARGIN = 2.0, 10.0
# Match density is smoothed by adding this many words to the denominator, and capped at this value.
_EXTRA_WORDS, _ENOUGH_DENSITY = 100, 0.02


def _compute_minhash_bands(text: bytes) -> list[int]:
    characters = Texts.of_characters([text])
    word_hashes = RollingHash(characters.units)(*find_word_bounds(characters))
    starts = np.arange(max(len(word_hashes) - _SHINGLE_WORDS + 1, 1))
    shingles = RollingHash(word_hashes)(
        starts, np.minimum(starts + _SHINGLE_WORDS, len(word_hashes))
    )
    signature = np.array(
        [mix64(shingles + np.uint64(seed)).min() for seed in range(2 * _BANDS)]
    )
    return (signature[::2] + signature[1::2]).view(np.int64).tolist()


def _prepare_training_texts(sample: DataFrame, costs: bytes) -> DataFrame:
    """Deobfuscate a bounded ``sample``, drop near duplicates and assign each text a ``fold``.

    Duplicates of a toxic text would otherwise make all of its rare words look like toxic terms.
    """

    def compute_bands(texts: list[bytes]) -> list[list[int]]:
        return list(map(_compute_minhash_bands, texts))

    sample = with_restored_text(sample, costs).selectExpr(
        "restored AS text", "label", "weight"
    )
    hash_cols = {
        "key": F.xxhash64("text", "label"),
        "bands": apply_text_udf(compute_bands, "array<long>"),
    }
    sample = materialize(sample.distinct().withColumns(hash_cols))
    duplicates = (
        sample.select("key", "label", F.explode("bands").alias("band"))
        .withColumn("first", F.min("key").over(Window.partitionBy("label", "band")))
        .filter("key > first")
    )
    deduplicated = sample.join(
        F.broadcast(duplicates.select("key")), "key", "left_anti"
    )
    return deduplicated.withColumn("fold", F.pmod("key", F.lit(FOLDS))).drop("bands")


def _build_features(evidence: np.ndarray, chance_rate: float) -> np.ndarray:
    """Return each text's saturating match count and the square root of its match density."""
    n_matches, n_words = evidence.T
    saturation_scale = _TELLING_MARKERS + _CHANCE_MARGIN * chance_rate * n_words
    density = np.minimum(n_matches / (n_words + _EXTRA_WORDS), _ENOUGH_DENSITY)
    return np.column_stack([-np.expm1(-n_matches / saturation_scale), np.sqrt(density)])


@dataclass(frozen=True)
class ToxicityModel:
    """Character model ``costs``, a lexicon, its matches per clean word and logistic coefficients."""

    costs: bytes
    lexicon: Lexicon
    chance_rate: float
    link: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS
    ) -> ToxicityModel:
        """Fit the model on ``docs`` and a ``labels`` DataFrame with ``doc_id`` and ``label``.

        The character model is fitted on all texts. The lexicon and logistic regression use at most
        ``rows_per_class`` labelled texts per class, with near duplicates removed, and ignore rows
        with a null id or label. With no labels every score is 0.5; with a single class, scores are
        close to that class's label.
        """
        costs = fit_character_costs(docs)
        sample = _prepare_training_texts(
            sample_labelled_docs(docs, labels, rows_per_class), costs
        )
        *out_of_fold_lexicons, lexicon = fit_lexicons(sample, FOLDS)

        def compute_out_of_fold_evidence(texts: list[bytes], folds: pa.Array) -> list:
            counts = np.zeros((len(texts), 2))
            for fold, fold_lexicon in enumerate(out_of_fold_lexicons):
                indices = np.flatnonzero(folds.to_numpy() == fold)
                counts[indices] = fold_lexicon.evidence(
                    Texts.of_characters([texts[i] for i in indices])
                )
            return counts.tolist()

        evidence_col = apply_text_udf(
            compute_out_of_fold_evidence, "array<double>", F.col("fold")
        ).alias("evidence")
        rows = (
            sample.select("key", "label", "weight", evidence_col)
            .toArrow()
            .sort_by("key")
        )
        evidence = pc.list_flatten(rows["evidence"]).to_numpy().reshape(-1, 2)
        classes = rows["label"].to_numpy()
        weights = rows["weight"].to_numpy()
        n_false_matches, n_clean_words = evidence[classes == 0].sum(axis=0)
        chance_rate = float(n_false_matches / (n_clean_words + 1))
        coefficients = fit_logistic(
            _build_features(evidence, chance_rate), classes, weights
        )
        return cls(costs, lexicon, chance_rate, coefficients.round(6))

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that a row's ``text`` is toxic. No other column affects it."""
        costs = spark.sparkContext.broadcast(self.costs)
        cache = {}
        lexicon = self.lexicon
        chance_rate = self.chance_rate
        coefficients = self.link

        def toxicity(texts: list[bytes]) -> np.ndarray:
            features = _build_features(
                lexicon.evidence(restore_texts(texts, costs.value, cache)), chance_rate
            )
            return sigmoid(
                (features * coefficients[:-1]).sum(axis=1) + coefficients[-1]
            )

        return apply_text_udf(toxicity, "double")


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 when the score is at least ``threshold``.

    Null and empty texts score like any text without a toxic term. Duplicates get identical scores.
    """
    scored = docs.withColumn("score", model.score(docs.sparkSession))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.score(docs.sparkSession) < threshold)
