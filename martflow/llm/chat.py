"""Render conversations as training text, with round-trip validation of every turn.

The grammar is ``(opener role separator text closer line-feed)*``, where neither role nor text
contains an opener or a closer, and the escape character makes the next character literal. Each
turn is rendered, parsed and compared with its source, with escaping increased until the two
match. Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.frames import materialize
from martflow.operators.joins import broadcast_if_small, skew_join
from martflow.operators.ranking import add_running_total

# Larger conversations are split at turn boundaries into parts of about this size, one row each.
PART_BYTES = 1 << 17
# Fixed overhead added to each turn's size, which also caps the number of turns per part.
_TURN_BYTES = 256

ROLE_TITLES = {"system": "System", "user": "User", "assistant": "Assistant"}

_TURN_SORT_KEYS = ("unnumbered", "turn", "role", "text")


def _lookup_or_default(
    value: Column, mapping: Mapping[str, str], default: Column
) -> Column:
    return F.coalesce(
        *(F.when(value == key, mapped) for key, mapped in mapping.items()), default
    )


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format's delimiters, escape character and role display names (``titles``)."""

    opener: str = "### "
    separator: str = ": "
    closer: str = "</turn>"
    escape: str = "\\"
    titles: Mapping[str, str] = field(default_factory=ROLE_TITLES.copy)

    def __post_init__(self):
        delimiters = self.opener, self.separator, self.closer
        if len(self.escape) != 1 or any(
            len(d) < 2 or self.escape in d for d in delimiters
        ):
            raise ValueError(
                "control strings need two or more characters, none of them the escape"
            )

    def unescaped(self, text: Column) -> Column:
        """Replace each escape sequence in ``text`` with its literal character."""
        literal = F.regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")
        return F.when(text.contains(self.escape), literal).otherwise(text)

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into ``(role, text)`` structs, with null for malformed turns."""
        return F.transform(self._pieces(rendered), self._turn)

    def render(self, turn: Column) -> Column:
        """Render one turn with the minimum escaping needed to round-trip."""

        def round_trips(rendered: Column) -> Column:
            return self.parse(rendered).eqNullSafe(F.array(turn))

        reserved = self.escape, self.closer, self.opener, self.separator
        candidates = (
            self._rendered(turn, reserved[:n]) for n in range(len(reserved) + 1)
        )
        valid = (
            F.get(F.filter(F.array(candidate), round_trips), 0)
            for candidate in candidates
        )
        return F.coalesce(
            *valid, F.raise_error("the template's control strings overlap")
        )

    def loss_spans(self, rendered: Column, role: str) -> Column:
        """Return ``role``'s text spans as zero-based ``start`` and ``length`` in code points."""

        def accumulate_spans(acc: Column, segment: Column) -> Column:
            header_len = F.instr(segment, self.separator) + len(self.separator) - 1
            start = acc["at"] + header_len
            length = F.length(segment) - header_len
            span = F.struct(start.alias("start"), length.alias("length"))
            is_target = self._role(segment) == role
            spans = F.when(is_target, F.array_append(acc["spans"], span)).otherwise(
                acc["spans"]
            )
            next_offset = start + length + len(self.closer) + 1
            return F.struct(next_offset.alias("at"), spans.alias("spans"))

        empty_spans = F.array().cast("array<struct<start:int,length:int>>")
        initial = F.struct(F.lit(0).alias("at"), empty_spans.alias("spans"))
        return F.aggregate(self._pieces(rendered), initial, accumulate_spans)["spans"]

    def _rendered(self, turn: Column, to_escape: tuple[str, ...]) -> Column:
        role, text = turn["role"], turn["text"]
        for token in to_escape:
            escaped = F.lit(token[0] + self.escape + token[1:])
            role = F.replace(role, F.lit(token), escaped)
            text = (
                text
                if token == self.separator
                else F.replace(text, F.lit(token), escaped)
            )
        escaped_titles = {
            title: self.escape + title for title in self.titles.values() if to_escape
        }
        title = _lookup_or_default(
            turn["role"], escaped_titles | dict(self.titles), role
        )
        delimiters = map(F.lit, (self.opener, self.separator, f"{self.closer}\n"))
        return F.concat(
            next(delimiters), title, next(delimiters), text, next(delimiters)
        )

    def _pieces(self, rendered: Column) -> Column:
        """Split on turn terminators, marking any unterminated trailing text as malformed."""
        terminator = f"{self.closer}\n"
        trimmed = F.left(rendered, F.length(rendered) - len(terminator))
        malformed = F.concat(rendered, F.lit(self.closer))
        body = F.when(rendered.endswith(terminator), trimmed).otherwise(malformed)
        return F.split(body, re.escape(terminator))

    def _role(self, segment: Column) -> Column:
        title = F.substr(
            F.substring_index(segment, self.separator, 1), F.lit(len(self.opener) + 1)
        )
        role_by_title = {title: role for role, title in self.titles.items()}
        return _lookup_or_default(title, role_by_title, self.unescaped(title))

    def _turn(self, segment: Column) -> Column:
        separator_pos = F.instr(segment, self.separator)
        malformed = F.substr(segment, F.lit(2)).contains(
            self.opener
        ) | segment.contains(self.closer)
        text = self.unescaped(F.substr(segment, separator_pos + len(self.separator)))
        turn = F.struct(self._role(segment).alias("role"), text.alias("text"))
        return F.when(
            segment.startswith(self.opener) & (separator_pos > 0) & ~malformed, turn
        )


def _split_conversations(conversations: DataFrame, part_bytes: int) -> DataFrame:
    """Split conversations by size into one row per ``part``, each with its ordered ``turns``."""
    text_cols = {
        name: F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))
        for name in ("role", "text")
    }
    turns_df = conversations.select("conv_id", "turn", "role", "text").withColumns(
        text_cols
    )
    turns_df = turns_df.withColumn("unnumbered", F.isnull("turn"))
    size = F.octet_length("role").cast("long") + F.octet_length("text") + _TURN_BYTES
    sizes = turns_df.groupBy("conv_id").agg(F.sum(size).alias("size"))
    long_ids = broadcast_if_small(
        materialize(sizes.filter(F.col("size") > part_bytes).drop("size"))
    )

    def aggregate_turns(df: DataFrame, part: Column, is_whole: bool) -> DataFrame:
        sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_SORT_KEYS)))
        turns = F.transform(
            sorted_turns, lambda turn: turn.dropFields("unnumbered", "turn")
        )
        grouped = df.groupBy("conv_id", part.cast("long").alias("part"))
        return grouped.agg(turns.alias("turns")).withColumn("is_whole", F.lit(is_whole))

    if long_ids.isEmpty():
        return aggregate_turns(turns_df, F.lit(0), True)
    short_df, long_df = (
        skew_join(turns_df, long_ids, "conv_id", how, null_safe=True)
        for how in ("anti", "semi")
    )
    # A materialized row ID lets identical turns spread across tasks and is stable across retries.
    long_df = materialize(long_df.withColumn("row", F.monotonically_increasing_id()))
    long_df = add_running_total(
        long_df, ["conv_id"], [*_TURN_SORT_KEYS, "row"], size, "end"
    )
    part = F.floor((F.col("end") - size) / part_bytes)
    return aggregate_turns(short_df, F.lit(0), True).unionByName(
        aggregate_turns(long_df, part, False)
    )


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    The result has ``conv_id``, ``part``, ``is_whole``, the rendered ``text`` and ``loss_spans``.
    Each conversation produces one row unless it exceeds ``part_bytes``, in which case it is split
    so that no task holds all of it. Concatenating its parts in ascending order gives the full
    text. Every part gets an additional round-trip check.

    Null roles and texts become empty strings. Rows are ordered by turn (nulls last), then role and
    text. Duplicate rows are kept as repeated turns, and rows with a null ``conv_id`` form one
    conversation.
    """
    text = F.array_join(F.transform("turns", lambda turn: template.render(turn)), "")
    parts = _split_conversations(conversations, part_bytes).withColumn("text", text)
    is_valid = template.parse(F.col("text")).eqNullSafe(F.col("turns"))
    validated = F.when(is_valid, F.col("text")).otherwise(
        F.raise_error("a part does not read back")
    )
    spans = template.loss_spans(F.col("text"), loss_role).alias("loss_spans")
    return parts.select("conv_id", "part", "is_whole", validated.alias("text"), spans)


def summarize_formatted(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from the rendered text and loss mask.

    ``turns_sha256`` hashes each parsed turn's role and text, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. Digests cannot be
    merged across parts, so unlike formatting, this requires each conversation to fit in one value.
    """
    text, newline = F.col("text"), F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
    )
    targets = F.transform(
        "loss_spans", lambda span: text.substr(span["start"] + 1, span["length"])
    )
    parts = formatted.withColumn("turns", template.parse(text)).select(
        "conv_id",
        "part",
        "is_whole",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("lines"),
        F.array_join(F.transform(targets, lambda x: template.unescaped(x)), "").alias(
            "loss"
        ),
        F.length(text).cast("long").alias("formatted_chars"),
    )

    def concat_parts(name: str) -> Column:
        sorted_parts = F.sort_array(F.collect_list(F.struct("part", name)))
        return F.array_join(sorted_parts[name], "").alias(name)

    sums = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    multipart = parts.filter("NOT is_whole").groupBy("conv_id")
    multipart = multipart.agg(concat_parts("lines"), concat_parts("loss"), *sums)
    return multipart.unionByName(
        parts.filter("is_whole").select(*multipart.columns)
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
