"""Classifier training utilities: holdout split, stratified sampling and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.frames import materialize

_NEWTON_STEPS = 50


def held_out() -> Column:
    """Return whether a row's ``doc_id`` hashes into the third of ids held out for testing."""
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    return bucket.eqNullSafe(1)


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Select ``doc_id`` and ``label_col``, aliased to ``label``, excluding held-out rows."""
    return labels.filter(~held_out()).select("doc_id", F.col(label_col).alias("label"))


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Only 0 and 1 are valid, and conflicts resolve to 1."""
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    return valid_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> DataFrame:
    """Return ``text``, ``label`` and ``weight`` for at most ``rows_per_class`` documents per class.

    Documents with the smallest id hashes are selected, and exact duplicates are removed. The
    weights average about 1 and restore the class proportions of the full labelled set.
    """
    matched_labels = materialize(
        deduplicate_labels(labels).join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_counts = {0: 0, 1: 0} | dict(
        matched_labels.groupBy("label").count().collect()
    )
    sample_counts = {
        label: min(count, rows_per_class) for label, count in class_counts.items()
    }
    sample_fraction = sum(sample_counts.values()) / max(sum(class_counts.values()), 1)
    negatives, positives = (
        matched_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows_per_class)
        .withColumn(
            "weight",
            F.lit(sample_fraction * class_counts[label] / max(sample_counts[label], 1)),
        )
        for label in (0, 1)
    )
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(negatives.union(positives)), "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.min("text").alias("text"))
        .select("text", "label", "weight")
        .distinct()
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression on a few dense features using Newton's method.

    Returns the coefficients followed by the intercept, or all zeros for empty input. Targets are
    smoothed away from 0 and 1, as in Platt scaling (1999), so the result is finite even if the
    classes are separable or one is missing.
    """
    design = np.column_stack([features, np.ones(len(labels))])
    n_positive = np.sum(labels == 1)
    n_negative = np.sum(labels == 0)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    l2_penalty = 0.01
    coefficients = np.zeros(design.shape[1])

    def compute_loss(params: np.ndarray) -> float:
        logits = design @ params
        log_loss = weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + l2_penalty * params @ params / 2

    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(design @ coefficients)
        gradient = (
            design.T @ (weights * (probabilities - targets)) + l2_penalty * coefficients
        )
        hessian = design.T * (weights * probabilities * (1 - probabilities)) @ design
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(gradient)), gradient)
        if step @ gradient < 1e-9:
            break
        while compute_loss(coefficients - step) > compute_loss(coefficients):
            step /= 2
        coefficients -= step
    return coefficients
