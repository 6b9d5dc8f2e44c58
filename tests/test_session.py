"""Tests for checkpoint and temporary storage locations."""

from types import SimpleNamespace

import pytest

from tablelearn.session import (
    SHARED_FOLDER_KEY,
    checkpoint,
    new_temp_path,
    scratch_folder,
    get_shared_folder,
)
from tablelearn.sources import files


def test_checkpoints_and_temp_paths_use_shared_folder(spark):
    folder = get_shared_folder(spark)
    assert checkpoint(spark.range(3)).count() == 3
    assert folder in spark.sparkContext.getCheckpointDir()
    first = new_temp_path(spark, "test")
    second = new_temp_path(spark, "test")
    assert first.startswith(folder) and first != second


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_config(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_KEY):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_folder_is_deleted_on_success_and_kept_on_failure(spark):
    with scratch_folder(spark, "test") as folder:
        files.write_json(spark, f"{folder}/file.json", 1)
    assert not files.exists(spark, folder)
    with pytest.raises(InterruptedError), scratch_folder(spark, "test") as folder:
        raise InterruptedError
    assert files.exists(spark, folder)
