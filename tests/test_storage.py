"""Tests for the storage location and cleanup of intermediate tables."""

from dataclasses import replace
from pathlib import Path

import pytest
from tests.rows import stored, token, values
from tokenwharf.session import overridden, create_isolated_session
from tokenwharf.sources import storage
from tokenwharf.sources.storage import (
    ScratchSpace,
    materialize,
    get_shared_folder,
    working_tables,
)


def get_storage_dir(df):
    return Path(df.inputFiles()[0].removeprefix("file:")).parent


def test_intermediate_tables_use_configured_checkpoint_dir(spark, tmp_path):
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {storage.CHECKPOINT_SETTING: str(tmp_path)}):
            assert get_storage_dir(materialize(spark.range(3))).is_relative_to(tmp_path)


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        get_shared_folder(spark)


def test_working_tables_deletes_only_tables_created_in_its_context(spark):
    existing_df = materialize(spark.range(1))
    with working_tables(spark):
        storage_dir = get_storage_dir(materialize(spark.range(2)))
        assert storage_dir.exists()
    assert not storage_dir.exists()
    assert (existing_df.count(), materialize(spark.range(3)).count()) == (1, 3)


def test_scratch_space_deletes_only_its_own_tables(spark):
    external_df = materialize(spark.range(2))
    with ScratchSpace(spark, "test") as scratch:
        scratch_df = scratch.supersede(external_df, external_df)
        storage_dir = get_storage_dir(scratch_df)
        assert scratch.supersede(scratch_df, scratch_df).count() == 2
        assert not storage_dir.exists()
    assert external_df.count() == 2


def test_isolated_session_inherits_config_without_leaking_overrides(spark):
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "12345"}):
        isolated_session = create_isolated_session(
            spark, {"spark.sql.shuffle.partitions": "3"}
        )
    assert isolated_session.conf.get("spark.sql.files.maxPartitionBytes") == "12345"
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (spark, isolated_session)
    ] == ["8", "3"]
