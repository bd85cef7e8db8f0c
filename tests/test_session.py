"""Where jobs that write tables put their output."""

from __future__ import annotations

from roadtally.session import new_work_dir, shared_root


def test_work_folders_live_under_the_checkpoint_dir(spark):
    root = shared_root(spark)
    assert root == (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).rstrip("/")
    first, second = new_work_dir(spark, "silver"), new_work_dir(spark, "silver")
    assert first.startswith(root + "/silver-") and second.startswith(root + "/silver-")
    assert first != second
