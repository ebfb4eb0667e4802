"""Tests for checkpoint and scratch directory resolution."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from martflow.session import new_scratch_path, get_checkpoint_folder


def _make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark)
    assert new_scratch_path(spark) != new_scratch_path(spark)


def test_cluster_session_uses_configured_checkpoint_dir(monkeypatch):
    monkeypatch.setattr("martflow.session.qualified", lambda _, path: path)
    session = _make_mock_session("yarn", "hdfs:///shared")
    get_checkpoint_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_session_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(_make_mock_session("yarn", None))


def test_local_session_falls_back_to_default_checkpoint_dir():
    session = _make_mock_session("local[2]", None)
    get_checkpoint_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()
