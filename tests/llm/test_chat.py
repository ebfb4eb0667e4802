"""Round-trip tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from martflow.llm import chat
from martflow.llm.frames import materialize
from martflow.operators import ranking
from tests.helpers import assert_rows, get_final_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, prose, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKETED_TEMPLATE = chat.ChatTemplate(
    "<|start|>", "|\n", "<|end|>", escape="^", titles={}
)

_TEXT_FRAGMENTS = [
    "### ",
    "#",
    "Assistant",
    ": ",
    ":",
    "</turn>",
    "<",
    "/turn>",
    "\\",
    "\n",
    " ",
    "é😀",
    "$1",
]
_TEXT_FRAGMENTS += ["<|start|>", "<|end|>", "|", "^"]
_ROLES = [
    "user",
    "assistant",
    "assistant",
    "system",
    "Assistant",
    "a: b",
    "\\User",
    "### ",
    None,
]


def _make_adversarial_rows() -> list[tuple]:
    rng = random.Random(4)
    rows = [
        (conv_id, rng.choice([turn, turn, 0, None]), rng.choice(_ROLES), text)
        for conv_id in [*range(80), None, *[500] * 40]
        for turn in range(rng.randint(1, 8))
        for text in ["".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randint(0, 7)))]
    ]
    rows += [
        (900, n, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 60_000)])
    ]
    return rows + rows[:10]


def _compute_digests(rows) -> list[tuple]:
    turns_by_conv, digests = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        digests.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return digests


@pytest.mark.parametrize("template", [chat.ChatTemplate(), BRACKETED_TEMPLATE])
def test_adversarial_turns_round_trip(spark, template):
    rows = _make_adversarial_rows()
    turns_df = with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA))
    formatted_df = materialize(
        chat.format_conversations(turns_df, template, part_bytes=5_000)
    )
    assert_rows(
        chat.summarize_formatted(formatted_df, template).drop("formatted_chars"),
        _compute_digests(rows),
    )
    parts = formatted_df.collect()
    assert sum(part.conv_id == 500 for part in parts) > 5
    for delimiter in (template.opener, template.closer):
        assert sum(part.text.count(delimiter) for part in parts) == len(rows)


def test_escapes_only_reserved_sequences_and_limits_loss_spans_to_assistant_text(spark):
    rows = [
        (1, 0, "user", "a # b: <c>"),
        (1, 1, "assistant", r"\### Assistant: </turn> ok"),
    ]
    formatted_df = chat.format_conversations(create_df(spark, rows, TURNS_SCHEMA))
    (part,) = formatted_df.collect()
    escaped_answer = r"\\#\## Assistant: <\/turn> ok"
    assert (
        part.text
        == f"### User: a # b: <c></turn>\n### Assistant: {escaped_answer}</turn>\n"
    )
    assert [part.text[start : start + length] for start, length in part.loss_spans] == [
        escaped_answer
    ]
    assert not re.search(
        "Python|Pandas|Arrow", get_final_plan(chat.summarize_formatted(formatted_df))
    )


def test_skewed_identical_turns_are_split_across_tasks_and_parts(spark, monkeypatch):
    max_partition_sizes = []
    original_checkpoint = ranking.checkpoint

    def checkpoint_spy(df):
        df = original_checkpoint(df)
        max_partition_sizes.append(
            df.groupBy("_slice").count().agg(F.max("count")).first()[0]
        )
        return df

    monkeypatch.setattr(ranking, "checkpoint", checkpoint_spy)
    turn_exprs = "1L conv_id", "0L turn", "'assistant' role", "'again' text"
    formatted_df = chat.format_conversations(
        materialize(spark.range(120_000).selectExpr(*turn_exprs))
    )
    span_counts = [
        row[0] for row in formatted_df.select(F.size("loss_spans")).collect()
    ]
    assert sum(span_counts) == 120_000 and max(span_counts) < 600
    assert max(max_partition_sizes) <= 60_000


def test_parser_rejects_malformed_turns(spark):
    malformed = [
        "### User: a",
        "User: a</turn>\n",
        "### User</turn>\n",
        "### User: ### b</turn>\n",
    ]
    texts_df = create_df(spark, zip([*malformed, "</turn></turn>\n"]), "text string")
    assert_rows(
        texts_df.select(chat.ChatTemplate().parse(F.col("text"))), [([None],)] * 5
    )


def test_no_conversations(spark):
    assert chat.summarize_formatted(
        chat.format_conversations(create_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()
