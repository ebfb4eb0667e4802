"""Tests that string data in Python worker memory stays bounded regardless of partition size."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martflow.functions import per_value
from martflow.plans import artifacts, changes
from martflow.sources.artifact_folder import read_artifacts, write_artifacts

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def no_bound_yet(spark):
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    yield
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)


def test_reading_artifacts_sets_arrow_batch_limit(spark, tmp_path):
    new_session = spark.newSession()
    write_artifacts(new_session, str(tmp_path), "shop", {"nodes": {}}, {"nodes": {}})
    assert read_artifacts(new_session, str(tmp_path)).count() == 1
    assert new_session.conf.get(ARROW_BATCH_BYTES_KEY, None) == str(
        per_value._BATCH_BYTES
    )


def test_scalar_udf_preserves_user_batch_limit_and_row_alignment_across_slices(spark):
    spark.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    text_expr = "IF(id % 7 = 0, NULL, repeat('é', int(id % 20 * 10000))) AS text"
    df = spark.range(60, numPartitions=1).selectExpr(text_expr)
    lengths = df.select(
        per_value.apply_scalar_udf(len, "text", "int"), F.length("text")
    ).collect()
    assert len(lengths) == 60 and all(
        actual == expected for actual, expected in lengths
    )
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"
