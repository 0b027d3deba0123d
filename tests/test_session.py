"""Tests for shared directory resolution and session settings."""

from unittest.mock import Mock

import pytest

from meterworks.session import materialize, session_settings, get_shared_dir


def make_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_dir_uses_configured_checkpoint_dir():
    assert get_shared_dir(make_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert get_shared_dir(make_session("local[2]")).startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session("yarn"))


def test_settings_are_restored_after_an_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    original_settings = {key: spark.conf.get(key) for key in overrides}
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert {key: spark.conf.get(key) for key in overrides} == original_settings


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(8):
        df = materialize(df.join(df, "id"))
    assert (
        df._jdf.queryExecution().analyzed().stats().sizeInBytes() < 2**63
        and df.count() == 3
    )
