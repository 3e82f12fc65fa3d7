"""Tests for Spark session configuration and the shared checkpoint directory."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from aerolake import session


def test_configure_preserves_existing_settings_except_time_zone(spark):
    existing_session = spark.newSession()
    existing_session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    existing_session.conf.set("spark.sql.shuffle.partitions", "17")
    session.configure(existing_session)
    assert existing_session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert existing_session.conf.get("spark.sql.shuffle.partitions") == "17"


def test_materialize_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(session.CHECKPOINT_SETTING)
    assert (
        session.materialize(spark.range(3)).count() == 3
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir in path
        for path in session.materialize_iteration(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_folder(cluster_session)
