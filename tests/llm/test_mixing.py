"""Test source mixing against exact targets and a reference that sorts each source by random draw."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest

from martflow.llm import mixing
from martflow.llm.mixing import MixPlan, cycling_weights, fixed_weights
from tests.helpers import assert_rows, get_final_plan
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

BUDGETS = (0.2, 1.0, 2.5, 4.0)


def _make_rows() -> list[tuple]:
    rng = random.Random(5)
    source_names = ["hot", "b", "Z", "é", "\uffee", "😀", ""]
    sources = rng.choices(source_names, [50, 20, 9, 3, 2, 1, 1], k=3000)
    rows = [(i, "w " * rng.randint(1, 200), source) for i, source in enumerate(sources)]
    return [
        *rows,
        *((*row, None) for row in make_edge_case_rows(5000)),
        (6000, "", "wordless"),
    ]


def _compute_expected_targets(source_sizes: Counter, budget: float) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    remaining, targets = Fraction(budget) * source_sizes.total(), {}
    while True:
        allocations = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            remaining -= targets[source]
            del weights[source]


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(create_documents_df(spark, _make_rows()))


@pytest.fixture(scope="module")
def mix(docs):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mixing, "_BUCKET_BITS", 4)
        return MixPlan.plan(docs, cycling_weights((1, 2, 3)), BUDGETS)


@pytest.mark.parametrize("budget", BUDGETS)
def test_threshold_sampling_matches_sort_based_reference(mix, budget):
    source_sizes = Counter()
    for _, text, source in _make_rows():
        source_sizes[source] += len((text or "").encode().split())
    decisions = mix.decisions(budget).collect()
    draws = mix.sizes.orderBy("draw").collect()
    assert len(decisions) == len(_make_rows())
    for source, target in _compute_expected_targets(source_sizes, budget).items():
        source_rows = [row for row in decisions if row.source == source]
        assert {row.source_size for row in source_rows} == {source_sizes[source]}
        assert source_rows[0].target == pytest.approx(float(target), rel=1e-12)
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3
            for row in source_rows
        )
        size_by_draw, cumulative_sizes = Counter(), [0]
        for row in draws:
            size_by_draw[row.draw] += row.size * (row.source == source)
        for size in [*size_by_draw.values()] * 3:
            cumulative_sizes.append(cumulative_sizes[-1] + size)
        abs_error = abs(sum(row.taken for row in source_rows) - target)
        assert (
            abs_error <= min(abs(n_words - target) for n_words in cumulative_sizes) + 1
        )


def test_smaller_budget_selects_subset_of_larger_budget(mix, docs):
    samples = [
        Counter(mix.apply(docs, budget).select("doc_id").collect())
        for budget in BUDGETS
    ]
    assert all(smaller < larger for smaller, larger in zip(samples, samples[1:]))


def test_apply_replicates_rows_unchanged_without_sorting(mix, docs):
    mixed_df = mix.apply(docs)
    expected = [
        (row.doc_id,) for row in mix.decisions().collect() for _ in range(row.copies)
    ]
    assert_rows(mixed_df.select("doc_id"), expected)
    assert mixed_df.columns == docs.columns and set(mixed_df.collect()) <= set(
        docs.collect()
    )
    assert "Sort" not in get_final_plan(mixed_df)
    with pytest.raises(ValueError, match="planned for"):
        mix.apply(docs, 0.5)


def test_fixed_weights_exclude_unlisted_sources(spark):
    docs = create_documents_df(
        spark, [(i, "a b", ["x", "y", None][i % 3]) for i in range(30)]
    )
    mixed_df = MixPlan.plan(docs, fixed_weights({"x": 2, None: 1})).apply(docs)
    assert_rows(mixed_df.groupBy("source").count(), [("x", 20), (None, 10)])


def test_no_documents(spark):
    empty_docs = create_documents_df(spark, [])
    mix = MixPlan.plan(empty_docs, cycling_weights((1, 2, 3)))
    assert mix.decisions().isEmpty() and mix.apply(empty_docs).isEmpty()
