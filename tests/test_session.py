"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from wellspring.session import checkpoint_root, work_dir


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    assert a.startswith(root) and b.startswith(root)
