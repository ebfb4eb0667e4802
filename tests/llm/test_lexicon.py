"""Tests for fitting lexicons on labelled text. All words are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from martflow.llm.lexicon import Lexicon, fit_lexicons
from martflow.llm.texts import Texts
from tests.llm.corpus import create_df, prose

SAMPLE_SCHEMA = "text string, label int, fold int"
WORD_VARIANTS = [
    f"zorg{ending}" for ending in "a e i o u ly er ing ish ed s ness".split()
]


@pytest.fixture(scope="module")
def sample(spark):
    rows = [(f"{prose(n, 40).lower()} zorgon", 0, n % 2) for n in range(300)]
    rows += [
        (f"{prose(-n, 40).lower()} zorgon {WORD_VARIANTS[n % 12]}", 1, 0)
        for n in range(1, 25)
    ]
    rows += [(f"{prose(-n, 40).lower()} quux {'y' * 500}", 1, 1) for n in range(30, 42)]
    return create_df(spark, [*rows, (None, 1, 0), ("", 0, 1)], SAMPLE_SCHEMA)


@pytest.fixture(scope="module")
def lexicons(sample):
    return fit_lexicons(sample, folds=2)


def test_rare_words_back_off_to_stem_and_common_words_use_own_counts(lexicons):
    lexicon = lexicons[-1]
    assert {word for word, prob in lexicon.words.items() if prob > 0.5} == {
        *WORD_VARIANTS,
        "quux",
    }
    assert lexicon.words["zorgon"] == 0 and lexicon.stems["zorg"] > 0.4


def test_lexicon_excludes_its_held_out_fold(lexicons):
    without_fold_0, without_fold_1, _ = lexicons
    assert "quux" in without_fold_0.words and "zorg" not in without_fold_0.stems
    assert "quux" not in without_fold_1.words and "zorg" in without_fold_1.stems


def test_max_terms_limits_lexicon_size(sample):
    lexicons = fit_lexicons(sample, folds=2, max_terms=1)
    assert (
        sum(len(lexicon.words) for lexicon in lexicons)
        == sum(len(lexicon.stems) for lexicon in lexicons)
        == 3
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_sample_yields_empty_lexicon(sample, label):
    lexicon = fit_lexicons(sample.filter(f"label = {label}"), folds=2)[-1]
    assert not lexicon.words and not lexicon.stems


def test_evidence_matches_per_word_reference():
    word_probs = {"an": 0.9, "anbe": 0.0, "é": 0.3}
    stem_probs = {"anb": 0.2, "anbe": 0.4, "doer": 0.5}
    texts = [prose(n, 30 * n).lower() for n in range(40)] + ["an an an an", "12 !"]
    actual = Lexicon(word_probs, stem_probs).evidence(
        Texts.of_characters([text.encode() for text in texts])
    )
    for text, (score, n_words) in zip(texts, actual, strict=True):
        counts = Counter(re.findall(r"[^\W\d]+", text))
        expected_score = 0
        for word, count in counts.items():
            stem_prob = max(
                [
                    0,
                    *(
                        prob
                        for stem, prob in stem_probs.items()
                        if word.startswith(stem)
                    ),
                ]
            )
            expected_score += word_probs.get(word, stem_prob) ** 2 * math.sqrt(count)
        assert (score, n_words) == (pytest.approx(expected_score), counts.total())
