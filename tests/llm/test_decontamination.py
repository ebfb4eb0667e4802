"""Test benchmark contamination detection against a direct word-by-word comparison."""

from __future__ import annotations

import re

import pytest

from martflow.llm import decontamination, jobs, jobs_sql
from tests.helpers import assert_matches_sql, assert_rows, get_final_plan
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"

QUESTION = prose(1, 30)
BENCHMARK = [
    (9, QUESTION),
    (10, QUESTION[40:] + " more"),
    (11, "Two, WORDS"),
    (12, "..."),
]
BENCHMARK += [
    (13, None),
    (None, "日本語"),
    (11, "a a a"),
    (9, QUESTION),
    (14, prose(2, 13)),
]


def _words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def _compute_expected_result(doc_id: int | None, text: str | None) -> tuple:
    words = _words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (i, _words(text)) for i, text in BENCHMARK if _words(text)
    ):
        n = min(13, len(item_words))
        ngrams = {tuple(item_words[k : k + n]) for k in range(len(item_words) - n + 1)}
        for start in (
            k for k in range(len(words)) if tuple(words[k : k + n]) in ngrams
        ):
            hit_positions.update(range(start, start + n))
            item_ids.add("" if item_id is None else str(item_id))
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def _make_rows() -> list[tuple]:
    ngram_12, ngram_13 = (" ".join(_words(QUESTION)[3 : 3 + n]) for n in (12, 13))
    texts = [
        QUESTION,
        "--\n".join(QUESTION.split()),
        ngram_12,
        ngram_13,
        "ends with two",
        "words",
    ]
    texts += [f"{prose(n, n)} {ngram_13}" for n in (247, 248, 50_000)]
    return [*enumerate(texts), *make_edge_case_rows(100)]


@pytest.mark.parametrize("max_bytes", [decontamination.MAX_BROADCAST_BYTES, 150])
def test_hits_match_reference_with_single_or_multiple_broadcasts(spark, max_bytes):
    docs = with_conflicting_columns(create_documents_df(spark, _make_rows()))
    benchmark_df = with_conflicting_columns(
        create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    result_df = decontamination.with_contamination(
        docs, benchmark_df, max_broadcast_bytes=max_bytes
    )
    result_df = result_df.select("doc_id", "n_words", "n_hit", "items", "contaminated")
    assert_rows(result_df, [_compute_expected_result(*row) for row in _make_rows()])


def test_clean_rows_stay_unchanged_and_are_not_shuffled(spark):
    docs = with_conflicting_columns(create_documents_df(spark, _make_rows()))
    clean_df = decontamination.drop_contaminated(
        docs, create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    assert_rows(
        clean_df,
        [row for row in docs.collect() if not _compute_expected_result(*row[:2])[-1]],
    )
    assert "Exchange" not in get_final_plan(clean_df)


def test_removes_benchmark_spans(spark):
    docs = create_documents_df(
        spark, [(1, f"É first. {QUESTION.rstrip('.,')}! Two words? Last"), (2, None)]
    )
    cleaned_df = decontamination.remove_benchmark_spans(
        docs, create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    assert_rows(
        cleaned_df.select("text", "n_chars"), [("É first. ! ? Last", 17), (None, None)]
    )


def test_hash_collision_is_not_a_hit(spark):
    # A Thue-Morse sequence and its complement have the same polynomial hash modulo 2**64.
    item_text, colliding_text = (
        "".join(ab[n.bit_count() % 2] for n in range(2048)) for ab in ("ab", "ba")
    )
    index = decontamination._BenchmarkIndex.of(
        ["1", "2"], [item_text.encode(), colliding_text.encode()], 13
    )
    assert len(index.keys) == 1
    docs = create_documents_df(spark, [(1, item_text), (2, colliding_text)])
    result_df = decontamination.with_contamination(
        docs, create_df(spark, [(1, item_text)], BENCHMARK_SCHEMA)
    )
    assert_rows(result_df.select("doc_id", "n_hit"), [(1, 1), (2, 0)])


def test_empty_tables(spark):
    docs = create_documents_df(spark, [(1, QUESTION)])
    assert_rows(
        decontamination.drop_contaminated(docs, create_df(spark, [], BENCHMARK_SCHEMA)),
        docs,
    )
    empty_docs = create_documents_df(spark, [])
    assert decontamination.with_contamination(
        empty_docs, create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    ).isEmpty()


def test_sample_matches_sql(spark, sample_dir):
    result_df = jobs.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, jobs_sql.BENCHMARK_OVERLAP)
    assert not result_df.filter("contaminated").isEmpty()
