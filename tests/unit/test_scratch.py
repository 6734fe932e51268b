from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from almoner.concurrency import run_concurrently
from almoner.files import TemporaryFolder
from almoner.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
    get_checkpoint_folder,
)


def get_storage_path(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_materialize_writes_to_session_checkpoint_folder(spark):
    path = get_storage_path(materialize(spark.range(3)))
    assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_path] = run_concurrently(
            spark, lambda: get_storage_path(materialize(spark.range(3)))
        )
        assert scoped_path.exists()
    assert not scoped_path.exists() and outer_df.count() == 3


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, str(tmp_path))


def test_metrics_include_filtered_out_rows(spark):
    filtered_df, metrics = materialize_with_metrics(
        spark.range(10), "id > 6", total="sum(id)"
    )
    assert (filtered_df.count(), metrics) == (3, {"total": 45})


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
