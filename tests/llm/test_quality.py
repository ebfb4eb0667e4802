"""Tests for the quality rules and kernel classifier: exact counts, held-out accuracy, edge cases."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martflow.llm import jobs, quality_classifier, quality_rules
from martflow.llm.frames import materialize
from martflow.llm.quality_classifier import (
    FourierFeatures,
    KernelModel,
    with_quality_scores,
)
from martflow.llm.quality_rules import COUNT_COLUMNS, NgramModel, with_quality_verdicts
from martflow.llm.text_statistics import compute_text_counts
from martflow.llm.texts import Texts
from martflow.llm.training import fit_logistic, sigmoid
from tests.helpers import read_table
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def _compute_expected_counts(text: str | None) -> tuple[int, ...]:
    word_pattern, text = re.compile("[^\x20\x09-\x0d]+"), text or ""
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _make_labelled_rows(doc_ids: range) -> list[tuple]:
    return [(i, (prose if i % 5 else junk)(i, 60 + i % 150)) for i in doc_ids]


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        create_documents_df(
            spark, _make_labelled_rows(range(700)) + make_edge_case_rows(1000)
        )
    )


@pytest.fixture(scope="module")
def labels(spark):
    edge_case_labels = [(None, 0), (600, None), (1, 1), (99_999, 0)]
    return create_df(
        spark,
        [(i, int(i % 5 > 0)) for i in range(500)] + edge_case_labels,
        LABELS_SCHEMA,
    )


@settings(deadline=None)
@given(st.lists(st.text("ab#é😀\u00a0 \n\t", max_size=40), min_size=1, max_size=6))
def test_counts_match_reference(texts):
    encoded = [text.encode() for text in texts]
    counts = compute_text_counts(encoded, Texts.of_characters(encoded))
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == list(
        map(_compute_expected_counts, texts)
    )


def test_verdicts_on_unseen_and_edge_case_rows(docs, labels, monkeypatch):
    monkeypatch.setattr(quality_rules, "SHARD_BYTES", 100_000)
    rows = with_quality_verdicts(
        docs, NgramModel.fit(docs, labels, rows_per_class=300)
    ).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == _compute_expected_counts(
            row.text
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        is_junk = row.doc_id in range(0, 700, 5)
        assert row.kept == (not row.base_failed and not is_junk) and row.result == "own"


def test_logistic_fit_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = (rng.random(len(margins)) < sigmoid(2 * margins - 1)).astype(int)
    assert fit_logistic(margins, labels, np.ones(len(labels))) == pytest.approx(
        [2, -1], abs=0.1
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 4))
    features = FourierFeatures.draw(np.ones(4), 8_000, seed=1)(
        pa.array(points.tolist())
    )
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 4))
    assert np.abs(features @ features.T - kernel).max() < 0.05


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(0, 4)] * 2).filter(any), min_size=1, max_size=9)
)
def test_isotonic_fit_matches_the_max_min_formula(bins):
    positives = [p for p, _ in bins]
    counts = list(map(sum, bins))
    n = len(bins)

    def positive_rate(a: int, b: int) -> float:
        return sum(positives[a : b + 1]) / sum(counts[a : b + 1])

    expected = [
        max(min(positive_rate(a, b) for b in range(i, n)) for a in range(i + 1))
        for i in range(n)
    ]
    knots = quality_classifier.fit_isotonic(range(n), positives, counts)
    assert np.interp(range(n), *knots) == pytest.approx(expected)


def test_kernel_model_matches_closed_form_fit_and_generalizes_to_unseen_rows(
    docs, labels
):
    stats_df = materialize(quality_classifier.with_statistics(docs))
    model = KernelModel.fit(stats_df, labels)
    rows = with_quality_scores(stats_df, model).collect()
    train_rows = [row for row in rows if row.doc_id in range(500)]
    features = model.features(pa.array([row.statistics for row in train_rows]))
    gram = features.T @ features + quality_classifier.RIDGE_PENALTY * np.eye(
        features.shape[1]
    )
    expected_coefficients = np.linalg.solve(
        gram, features.T @ [row.doc_id % 5 > 0 for row in train_rows]
    )
    assert model.coefficients == pytest.approx(expected_coefficients, abs=1e-8)
    assert all(
        r.predicted == (r.doc_id % 5 > 0) for r in rows if r.doc_id in range(500, 700)
    )
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if not row.text}) == 1


def test_models_fit_on_empty_data_return_neutral_scores(spark):
    empty_docs = create_documents_df(spark, [])
    empty_labels = create_df(spark, [], LABELS_SCHEMA)
    single_doc = create_documents_df(spark, [(1, prose(1, 80))])
    with_statistics = quality_classifier.with_statistics
    ngram_model = NgramModel.fit(empty_docs, empty_labels)
    kernel_model = KernelModel.fit(with_statistics(empty_docs), empty_labels)
    assert with_quality_verdicts(empty_docs, ngram_model).isEmpty()
    assert with_quality_scores(with_statistics(empty_docs), kernel_model).isEmpty()
    assert with_quality_verdicts(single_doc, ngram_model).select(
        "probability", "kept"
    ).first() == (0.5, True)
    assert (
        with_quality_scores(with_statistics(single_doc), kernel_model).first().score
        == 0.5
    )


def test_held_out_accuracy_on_the_sample(spark, sample_dir):
    labels = {row.doc_id: row.quality for row in read_table(sample_dir, "labels")}
    scores_df = jobs.quality_scores(spark, sample_dir)
    joined_df = scores_df.join(jobs.quality_verdicts(spark, sample_dir), "doc_id")
    rows = [row for row in joined_df.collect() if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in rows]) > 0.97
    assert (
        np.mean([row.kept == labels[row.doc_id] for row in rows if not row.base_failed])
        > 0.97
    )
