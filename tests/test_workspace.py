"""Tests for scratch storage of materialized intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from taxonloom import workspace


def test_temporary_scratch_uses_shared_folder_and_cleans_up_on_exit(spark):
    shared_dir = Path(spark.conf.get(workspace.SHARED_FOLDER_SETTING))
    outer_df = workspace.materialize(spark.range(3))
    with workspace.temporary_scratch(spark):
        scratch_file = Path(
            urlparse(workspace.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(shared_dir)
    assert not scratch_file.exists()
    assert outer_df.count() == 3


def test_cluster_requires_shared_folder_setting():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
