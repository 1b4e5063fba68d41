"""Shared-folder helpers built on public Spark APIs."""

from __future__ import annotations

import os

from sentiflow.session import (_relative, children_with_marker, list_names, path_exists, run_dir,
                               shared_dir, write_marker)


def test_relative_paths_across_uri_forms():
    assert _relative("file:/tmp/a/b", "file:///tmp/a/b/v=1/x.parquet") == "v=1/x.parquet"
    assert _relative("/tmp/a/b", "file:///tmp/a/b/v=1/x.parquet") == "v=1/x.parquet"
    assert _relative("hdfs://nn:8020/data/t", "hdfs://nn:8020/data/t/step=5/state/p.parquet") == \
        "step=5/state/p.parquet"


def test_markers_and_listing(spark, scratch):
    root = os.path.join(scratch, "state")
    assert not path_exists(spark, root)
    assert list_names(spark, root) == []
    spark.range(3).write.parquet(f"{root}/v=1/table")
    spark.range(3).write.parquet(f"{root}/v=2/table")
    write_marker(spark, f"{root}/v=1/committed")
    assert path_exists(spark, root)
    assert list_names(spark, root) == ["v=1", "v=2"]
    assert children_with_marker(spark, root, "committed") == ["v=1"]
    assert spark.read.parquet(f"{root}/v=1/table").count() == 3


def test_run_folders_live_in_the_shared_folder(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark))
