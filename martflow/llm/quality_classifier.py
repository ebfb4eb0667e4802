"""Score document quality with kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Normal equations
are aggregated per partition, so all labelled rows are fitted in one pass and only fixed-size
matrices leave the executors. Scores are calibrated by isotonic regression on out-of-fold predictions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.frames import materialize
from martflow.llm.text_statistics import compute_text_counts
from martflow.llm.texts import Texts, lists, apply_text_udf
from martflow.llm.training import deduplicate_labels

# The statistics are three log-scaled size features plus the square roots of these ratios.
RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_marks", "word_chars"),
    ("n_upper", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_repeat_words", "n_words"),
    ("n_single_words", "n_words"),
    ("n_echo_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)
N_STATISTICS = 3 + len(RATIO_FEATURES)

N_FEATURES = 256
RIDGE_PENALTY = 0.1
FOLDS = 3

# Floor on the standard deviation, so that scaling does not amplify near-constant statistics.
_MIN_SCALE = 0.05
# Ridge scores fall roughly between 0 and 1, and are binned in steps of 0.001 for calibration.
_SCORE_STEPS = 1_000


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, a feature array for the full ``text``; all zeros if it has no words."""

    def compute_statistics(texts: list[bytes]) -> pa.Array:
        counts = compute_text_counts(texts, Texts.of_characters(texts))

        def ratio(numerator: str, denominator: str) -> np.ndarray:
            return counts[numerator] / np.maximum(counts[denominator], 1)

        sizes = [
            counts["n_words"],
            ratio("word_chars", "n_words"),
            ratio("n_words", "n_lines"),
        ]
        columns = [
            *map(np.log1p, sizes),
            *(np.sqrt(ratio(*pair)) for pair in RATIO_FEATURES),
        ]
        return lists(
            np.full(len(texts), N_STATISTICS), np.column_stack(columns).ravel()
        )

    return docs.withColumn(
        "statistics", apply_text_udf(compute_statistics, "array<double>")
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose inner products approximate a Gaussian kernel on standardised statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, stddevs: np.ndarray, n_features: int, seed: int) -> FourierFeatures:
        """Sample random features for a kernel with bandwidth sqrt(number of statistics)."""
        rng = np.random.default_rng(seed)
        bandwidths = np.maximum(stddevs, _MIN_SCALE)[:, None] * np.sqrt(len(stddevs))
        frequencies = rng.standard_normal((len(stddevs), n_features)) / bandwidths
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        matrix = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        return np.cos(matrix @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


def _build_normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented Gram matrix ``[X.T @ X | X.T @ y]`` for each fold."""
    shape = FOLDS, len(features.phases), len(features.phases) + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            augmented = np.column_stack(
                [features(batch["statistics"]), batch["label"].to_numpy()]
            )
            for fold in range(FOLDS):
                fold_rows = augmented[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        if sums.any():
            matrix_rows = sums.reshape(-1, shape[2])
            yield pa.record_batch(
                {"line": np.arange(len(matrix_rows)), "sums": list(matrix_rows)}
            )

    totals = (
        train_df.mapInArrow(aggregate_partition, "line long, sums array<double>")
        .select("line", F.posexplode("sums"))
        .groupBy(F.col("line") * shape[2] + F.col("pos"))
        .sum("col")
        .toArrow()
    )
    sums = np.zeros(shape)
    sums.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return sums


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def fit_isotonic(scores, positives, counts) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression to label counts at sorted scores by pooling adjacent violators.

    Return knots at the minimum and maximum score of each pool, valued at its positive rate.
    """
    pools = []
    for score, n_pos, count in zip(scores, positives, counts):
        min_score = score
        while pools and pools[-1][2] * count >= n_pos * pools[-1][3]:
            min_score, _, prev_n_pos, prev_count = pools.pop()
            n_pos, count = n_pos + prev_n_pos, count + prev_count
        pools.append((min_score, score, n_pos, count))
    knots = {x: n_pos / count for *bounds, n_pos, count in pools for x in bounds} or {
        0: 0.5
    }
    return np.array(list(knots), float), np.array(list(knots.values()))


def _fit_calibration(
    train_df: DataFrame, features: FourierFeatures, fold_coefs: np.ndarray
):
    """Fit isotonic calibration knots to the out-of-fold scores of all rows."""

    @F.arrow_udf("double")
    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = (features(statistics) * fold_coefs[folds.to_numpy()]).sum(axis=1)
        return pa.array(np.rint(np.clip(scores, -1, 2) * _SCORE_STEPS) / _SCORE_STEPS)

    scored = train_df.select(
        score_out_of_fold("statistics", "fold").alias("score"), "label"
    )
    bins = (
        scored.groupBy("score")
        .agg(F.sum("label"), F.count("*"))
        .toArrow()
        .sort_by("score")
    )
    return fit_isotonic(*(column.to_pylist() for column in bins.columns))


@dataclass(frozen=True)
class KernelModel:
    """Kernel ridge model: a feature map, ridge ``coefficients`` and calibration ``knots``."""

    features: FourierFeatures
    coefficients: np.ndarray
    knots: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        labels: DataFrame,
        n_features: int = N_FEATURES,
        penalty: float = RIDGE_PENALTY,
        seed: int = 0,
    ) -> KernelModel:
        """Fit on the output of ``with_statistics`` (ideally materialized) and all ``labels``.

        Statistics are standardised over all documents. Rows with a null id or label are ignored,
        and duplicate rows count once per occurrence. Without labels every score is 0.5.
        """
        stddevs = (F.stddev_pop(F.col("statistics")[n]) for n in range(N_STATISTICS))
        stddevs = np.array([stddev or 0.0 for stddev in stats_df.agg(*stddevs).first()])
        features = FourierFeatures.draw(stddevs.round(6), n_features, seed)
        # Duplicates have identical statistics and hash to the same fold, which prevents leakage.
        fold = F.pmod(F.xxhash64("statistics"), F.lit(FOLDS)).alias("fold")
        labelled = stats_df.select("doc_id", "statistics").join(
            deduplicate_labels(labels), "doc_id"
        )
        train_df = materialize(labelled.select("statistics", "label", fold))
        fold_sums = _build_normal_equations(train_df, features)
        total = fold_sums.sum(axis=0)
        fold_coefs = np.array(
            [_solve_ridge(total - held_out, penalty) for held_out in fold_sums]
        )
        return cls(
            features,
            _solve_ridge(total, penalty),
            _fit_calibration(train_df, features, fold_coefs),
        )


def with_quality_scores(
    stats_df: DataFrame, model: KernelModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` to the output of ``with_statistics``.

    The score depends only on the text, so duplicates score the same, as do null and empty texts.
    """
    features = model.features
    coefficients = model.coefficients
    knots = model.knots

    @F.arrow_udf("double")
    def score_quality(statistics: pa.Array) -> pa.Array:
        return pa.array(np.interp(features(statistics) @ coefficients, *knots).round(6))

    scored = stats_df.withColumn(
        "score", score_quality.asNondeterministic()("statistics")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
