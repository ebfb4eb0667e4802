"""Synthetic documents for the corpus tests: clean prose, low-quality text and edge-case rows."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = (
    "an be ci do er fa go hu in jo ka le mi no or pe ra si tu ve wa st th é ñ".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two words",
    "İstanbul ẞ ΣΑΣ 😀 日本語 e\u0301 a\u00a0b\u2003c \x00 \x1c d\x85e",
    "a " * 300,
    "x" * 700,
    "line one\nline one\n\n \nline one\r\nline one",
    "it's <|endoftext|> 12 #*$%&|<> \\",
]

# Column names that the operators use for output or intermediate results.
CONFLICTING_COLUMNS = """score predicted result findings fingerprint rule copy copies doc variant size draw
    label weight ids row content kept removed items spans n_words statistics host path verdict
    reputation part end budget target start bytes count group _right_doc_id""".split()


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = word.capitalize() if not words or words[-1][-2] == "." else word
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1])[0])
    return "".join(words).strip()


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or pipe-separated like a menu."""
    words = prose(seed, n_words).split()
    styles = ["!! ".join(words).upper(), "$$$ ".join(words), " | ".join(words)]
    return styles[seed % len(styles)]


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema).coalesce(3)


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (i, text, None, *(source or [None]), len(text or ""))
        for i, text, *source in rows
    ]
    return create_df(spark, full_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names the operators also use, and one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit("own") for name in [*CONFLICTING_COLUMNS, "odd.name here"]}
    )


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(-1, 60_000)], first_id))
    duplicate_row = (first_id + 50, prose(9002, 80))
    duplicate_id = first_id + 51
    rows += [
        duplicate_row,
        duplicate_row,
        (duplicate_id, prose(9003, 70)),
        (duplicate_id, prose(9004, 60)),
    ]
    return [*rows, (None, prose(9005, 90)), (None, None)]
