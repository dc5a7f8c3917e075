from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clickweir import storage
from clickweir.workspace import Workspace, shared_folder


def make_stub_session(master: str, **conf: str) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        shared_folder(
            make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session(master))


def test_shared_folder_defaults_to_local_filesystem_in_local_mode():
    assert shared_folder(make_stub_session("local[4]")).startswith("file:")


@pytest.mark.parametrize(
    "names", [[], ["only"], ["_hidden", "a b, c", "date=2026-05-04", "é%20"]]
)
def test_list_children_returns_exact_names(spark, tmp_path, names):
    for name in names:
        (tmp_path / name).mkdir()

    assert storage.list_children(spark, str(tmp_path)) == names


def test_store_measured_returns_dataframe_and_metrics(spark):
    stored_df, metrics = Workspace(spark, "test").store_measured(
        spark.range(5), total=F.sum("id")
    )

    assert metrics == {"total": 10}
    assert stored_df.count() == 5


def test_workspace_releases_only_its_own_tables(spark):
    own_workspace = Workspace(spark, "mine")
    other_workspace = Workspace(spark, "theirs")
    stored_dfs = [
        own_workspace.store(spark.range(1)),
        other_workspace.store(spark.range(1)),
    ]

    for stored_df in stored_dfs:
        own_workspace.release(stored_df)

    assert [
        len(storage.list_children(spark, workspace.root))
        for workspace in (own_workspace, other_workspace)
    ] == [0, 1]
