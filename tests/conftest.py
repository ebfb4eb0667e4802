"""Fixtures for the Spark session and the source datasets used in end-to-end job tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from martflow.session import build_session
from tests import odd_tables
from tests.helpers import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="made-up,sf0.01",
        help="comma-separated table sets to test jobs on: made-up, empty or a TEST_DATA_DIR folder",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
    }
    return build_session("martflow-tests", "local[*]", conf)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path of the smallest sample dataset with enough rows to train the ML models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("made-up"), **odd_tables.generate_all_tables()
    )


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    if request.param == "made-up":
        return request.getfixturevalue("made_up_dir")
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)
