"""Tests for scratch storage, session config, and restricting deletion to paths created by the current run."""

from __future__ import annotations

import pytest

from tests.compare import assert_rows_equal
from tickmere import storage
from tickmere.session import create_isolated_session, apply_performance_defaults


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized_df = storage.materialize(session.range(3))
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(storage, "is_local", lambda _: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda _self, _key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_scratch_folder(spark, "test")


def test_only_paths_created_by_current_run_can_be_removed(spark, tmp_path):
    (tmp_path / "given").mkdir()
    tracked_path = storage.create_unique_folder(spark, str(tmp_path), "made-")
    for untracked_path in (
        str(tmp_path),
        f"{tmp_path}/given",
        f"{tracked_path}/../given",
    ):
        assert not storage.remove_tracked_path(spark, untracked_path)
    with pytest.raises(ValueError, match="not made in this run"):
        storage.track_subfolder(str(tmp_path), "given")
    assert storage.remove_tracked_path(spark, tracked_path)
    assert [path.name for path in tmp_path.iterdir()] == ["given"]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    assert storage.create_text(spark, str(tmp_path), "a.json", "fïrst")
    assert not storage.create_text(spark, str(tmp_path), "a.json", "second")
    assert storage.read_text(spark, f"{tmp_path}/a.json") == "fïrst"
    assert not list(tmp_path.glob("*draft*"))


def test_isolated_session_config_overrides_defaults_and_does_not_leak(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    isolated_session = apply_performance_defaults(
        create_isolated_session(spark, {config_key: "7m"})
    )
    assert isolated_session.conf.get(config_key) == "7m" != spark.conf.get(config_key)
    assert isolated_session.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )
