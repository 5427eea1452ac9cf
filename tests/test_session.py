"""Scratch folders come from the session's checkpoint setting."""

from __future__ import annotations

from stovetop.session import checkpoint_root, scratch_path


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir")
    assert configured.rstrip("/").split("/")[-1] in root
    first, second = scratch_path(spark, "report"), scratch_path(spark, "report")
    assert first.startswith(root.rstrip("/")) and first != second
