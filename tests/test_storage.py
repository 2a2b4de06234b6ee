"""Work folders come from the session's checkpoint setting."""

from __future__ import annotations

from touchline.storage import local_path, new_run_dir, read_latest, shared_dir, table_path, write_version


def test_run_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    root = shared_dir(spark)
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second and first.startswith(root + "/job-") and second.startswith(root + "/job-")


def test_paths():
    assert table_path("/data/", "fixtures") == "/data/fixtures.parquet"
    assert local_path("file:///tmp/x") == "/tmp/x" and local_path("file:/tmp/x") == "/tmp/x" and local_path("/tmp/x") == "/tmp/x"


def test_an_empty_version_keeps_the_one_before(spark, tmp_path):
    path = str(tmp_path / "names")
    for names in (["a", "b"], ["c"], []):
        write_version(spark.createDataFrame([(n,) for n in names], "name string"), path)
    assert [r["name"] for r in read_latest(spark, path).collect()] == ["c"]
