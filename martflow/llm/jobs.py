"""Jobs that run the corpus operators on a directory of tables with production parameters.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import (
    decontamination,
    quality_classifier,
    quality_rules,
    repeats,
    simhash,
    token_files,
    toxicity,
    url_filter,
)
from martflow.llm.frames import read_table, materialize
from martflow.llm.mixing import MixPlan, cycling_weights
from martflow.llm.tokenization import Vocabulary
from martflow.llm.training import held_out, training_labels
from martflow.llm.url_filter import ALLOW, BLOCK, UrlRule
from martflow.operators.joins import skew_join
from martflow.session import new_scratch_path

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

SOURCE_WEIGHTS = (1, 2, 3)

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return training_labels(read_table(spark, data_dir, "labels"), label_col)


def _build_score_report(scored: DataFrame) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score deobfuscated documents for toxicity, excluding held-out labels from training."""
    docs = _read_texts(spark, data_dir)
    model = toxicity.ToxicityModel.fit(
        docs, _read_training_labels(spark, data_dir, "toxic")
    )
    return _build_score_report(toxicity.with_toxicity(docs, model))


def label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each page's ``url`` and a ``bad`` flag (toxic or low quality; null if unknown).

    Pages are joined to labels on the document ID at the end of the URL path.
    """
    doc_id = F.regexp_extract(url_filter.url_path(), r"/(\d+)(/|\.html?)?$", 1)
    page_docs = pages.select("url", doc_id.try_cast("long").alias("doc_id"))
    is_bad = F.greatest(F.col("toxic") == 1, F.col("quality") == 0)
    labels_by_doc = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    return skew_join(
        page_docs, labels_by_doc.agg(F.max(is_bad).alias("bad")), "doc_id", "left"
    ).drop("doc_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to host reputation."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    page_labels = label_pages(pages, read_table(spark, data_dir, "labels"))
    verdicts = url_filter.with_url_verdicts(
        pages, url_filter.host_reputation(page_labels), URL_RULES
    )
    return verdicts.drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return MixPlan.plan(docs, cycling_weights(SOURCE_WEIGHTS)).decisions()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts and its quality filter result."""
    docs = _read_texts(spark, data_dir)
    model = quality_rules.NgramModel.fit(
        docs, _read_training_labels(spark, data_dir, "quality")
    )
    verdicts = quality_rules.with_quality_verdicts(docs, model)
    return verdicts.select(
        "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed", "kept", "probability"
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files and read back each document's location and checksum.

    ``output_dir`` defaults to a new shared scratch path and is returned in the ``folder`` column.
    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = output_dir or new_scratch_path(spark)
    token_files.write_tokens(
        docs, Vocabulary.load(vocab_path, END_ID, by_word=True), output_dir
    )
    audit_cols = {"ids_crc32": F.crc32("ids"), "folder": F.lit(output_dir)}
    return (
        token_files.read_tokens(spark, output_dir).withColumns(audit_cols).drop("ids")
    )


def token_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all documents as Huffman-coded token IDs and read back per-document metadata."""
    return export_tokens(_read_texts(spark, data_dir), output_dir).drop("folder")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality from text statistics, excluding held-out labels from training."""
    features = materialize(
        quality_classifier.with_statistics(_read_texts(spark, data_dir)).drop("text")
    )
    model = quality_classifier.KernelModel.fit(
        features, _read_training_labels(spark, data_dir, "quality")
    )
    return _build_score_report(quality_classifier.with_quality_scores(features, model))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum ID in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, and hash the deduplicated text."""
    deduplicated = repeats.with_repeats_removed(_read_texts(spark, data_dir))
    n_removed = F.expr(
        "aggregate(removed, 0L, (sum, span) -> sum + span.end - span.start)"
    )
    return deduplicated.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and the items they match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.with_contamination(
        _read_texts(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
