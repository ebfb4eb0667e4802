"""Pipeline that turns raw documents into a cleaned, mixed and tokenised training corpus.

Each stage takes the Spark session, the previous stage's output and the source table directory.
Every stage except the last preserves the input columns. See each operator for how it handles
nulls, ties and duplicate rows.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martflow.llm import decontamination, jobs, simhash, toxicity
from martflow.llm.frames import read_table, releasing_shuffles
from martflow.llm.mixing import MixPlan, cycling_weights
from martflow.llm.training import training_labels
from martflow.session import build_session
from martflow.sources.warehouse import Warehouse


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose restored text scores below the toxicity threshold; null texts pass."""
    labels_df = training_labels(read_table(spark, sf_dir, "labels"), "toxic")
    return toxicity.drop_toxic(docs, toxicity.ToxicityModel.fit(docs, labels_df))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages; empty texts pass."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Null counts as a source."""
    return MixPlan.plan(docs, cycling_weights(jobs.SOURCE_WEIGHTS)).apply(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, as token ids and return a listing of the output.

    ``folder`` must not exist yet, and defaults to a path in the shared folder.
    """
    return jobs.export_tokens(docs, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage is checkpointed under ``target`` (by default a new path in the shared folder) and
    read back for the next stage. Rerunning with the same ``target`` resumes after the last
    completed stage. Token files go to a folder under ``target``, whose path is in the result.
    """
    warehouse = Warehouse(spark, target)
    docs = read_table(spark, sf_dir, "documents")
    # Use a unique folder per attempt, since an interrupted run may have left partial output.
    export_stage = partial(
        write_tokens, folder=f"{warehouse.root}/tokens/{uuid.uuid4().hex}"
    )
    for name, stage in dict(STAGES, token_output=export_stage).items():
        table = warehouse.table(name)
        if not table.exists():
            stage_df = stage(spark, docs, sf_dir)
            with releasing_shuffles(spark):
                table.replace(stage_df)
        docs = table.read()
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, then print each stage's row count and the token folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--target", required=True, help="folder for the stages and the token files"
    )
    args = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    output_df = run_pipeline(spark, args.data, args.target)
    warehouse = Warehouse(spark, args.target)
    print(f"documents: {read_table(spark, args.data, 'documents').count()} rows")
    for name, _ in STAGES:
        print(f"{name}: {warehouse.read(name).count()} rows")
    for row in output_df.take(1):
        print(f"token files: {row.folder}")


if __name__ == "__main__":
    main()
