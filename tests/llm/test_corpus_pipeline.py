"""End-to-end pipeline tests on a synthetic corpus with toxic, duplicate and contaminated rows."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from martflow.llm.token_files import read_tokens
from martflow.sources.warehouse import Warehouse
from tests.helpers import assert_rows, stop_at_write
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

TOXIC_DOC_IDS = range(0, 240, 6)
COPIES, LEAK = (301, 302), 303


def _write(spark, folder, rows, labels, benchmark_rows) -> str:
    with_conflicting_columns(create_documents_df(spark, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("corpus")


@pytest.fixture(scope="module")
def stages(spark, folder) -> list[list]:
    """Return the input rows and each stage's output from a run interrupted twice and resumed."""
    target_dir = f"{folder}/out"
    original_text = prose(300, 3_000)
    question = prose(999, 40)
    rows = [
        (n, prose(n, 70) + " idiot loser" * (n in TOXIC_DOC_IDS), "aabc"[n % 4])
        for n in range(240)
    ]
    rows += [
        (300, original_text, "a"),
        (301, original_text, "b"),
        (302, f"{original_text} more", "c"),
    ]
    rows += [(LEAK, f"{prose(303, 50)} {question}", "a")]
    rows += [(304, f"{prose(304, 70)} 1d10t l053r", "a")]
    labels = [(n, int(n in TOXIC_DOC_IDS)) for n in range(200)]
    data_dir = _write(
        spark, folder, rows + make_edge_case_rows(400), labels, [(1, question)]
    )
    for table in ("decontamination", "token_output"):
        with stop_at_write(table, 1):
            corpus_pipeline.run_pipeline(spark, data_dir, target_dir)
    corpus_pipeline.run_pipeline(spark, data_dir, target_dir)
    tables = [
        Warehouse(spark, target_dir).table(name) for name, _ in corpus_pipeline.STAGES
    ]
    assert [table.version() for table in tables] == [0] * 5
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    return [input_df.collect(), *(table.read().collect() for table in tables)]


def _get_dropped_ids(before: list, after: list) -> list:
    assert Counter(after) <= Counter(before)
    return [(row.doc_id,) for row in (Counter(before) - Counter(after)).elements()]


def test_each_filter_drops_exactly_the_expected_rows(stages):
    assert_rows(_get_dropped_ids(*stages[0:2]), zip([*TOXIC_DOC_IDS, 304]))
    blank_and_duplicate_ids = [401, 402, None, 450]
    assert_rows(
        _get_dropped_ids(*stages[1:3]), zip([*COPIES, *blank_and_duplicate_ids])
    )
    assert_rows(_get_dropped_ids(*stages[2:4]), [(LEAK,)])


def test_every_mixed_row_is_written(stages):
    clean_rows, mixed_rows, written_rows = stages[3:]
    assert set(mixed_rows) <= set(clean_rows) and max(Counter(mixed_rows).values()) == 3
    assert mixed_rows[0].__fields__ == stages[0][0].__fields__
    assert_rows([row[:1] for row in written_rows], [row[:1] for row in mixed_rows])


def test_token_files_are_written_under_target_dir(spark, folder, stages):
    (token_dir,) = {row.folder for row in stages[-1]}
    assert token_dir.startswith(f"{folder}/out/tokens/")
    assert_rows(
        read_tokens(spark, token_dir).drop("ids"), [row[:3] for row in stages[-1]]
    )


def test_cli_reports_completed_run_without_rerunning(folder, stages, capsys):
    corpus_pipeline.main(["--data", str(folder), "--target", f"{folder}/out"])
    table_names = ["documents", *dict(corpus_pipeline.STAGES)]
    count_lines = [
        f"{name}: {len(rows)} rows" for name, rows in zip(table_names, stages)
    ]
    assert capsys.readouterr().out.splitlines() == [
        *count_lines,
        f"token files: {stages[-1][0].folder}",
    ]


def test_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run_pipeline(spark, _write(spark, tmp_path, [], [], []))
    assert (
        result_df.columns[:4] == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
