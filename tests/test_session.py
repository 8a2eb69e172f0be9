"""Shared-folder resolution and the marker helpers used for commits."""

from ledgerlens.session import create_marker, list_names, path_exists, results_root, shared_dir


def test_shared_folder_comes_from_the_session(spark):
    path = shared_dir(spark)
    assert path == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None
    assert results_root(spark) == spark.conf.get("ledgerlens.results.dir").rstrip("/")


def test_markers_are_created_once_and_listed(spark, tmp_path):
    folder = str(tmp_path / "commits")
    assert list_names(spark, folder) == []
    assert create_marker(spark, folder + "/00000002-a")
    assert create_marker(spark, folder + "/00000001-b")
    assert not create_marker(spark, folder + "/00000001-b")
    assert list_names(spark, folder) == ["00000001-b", "00000002-a"]
    assert path_exists(spark, folder + "/00000001-b")
    assert not path_exists(spark, folder + "/missing")
