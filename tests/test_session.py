"""Session helpers: the shared checkpoint folder and fresh scratch paths."""

from __future__ import annotations

from spendlens.session import SESSION_DEFAULTS, checkpoint_dir, scratch_path, table_path


def test_checkpoint_folder_comes_from_the_session(spark):
    folder = checkpoint_dir(spark)
    assert folder == spark.conf.get("spark.checkpoint.dir")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_scratch_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(checkpoint_dir(spark).rstrip("/"))


def test_table_paths_and_defaults():
    assert table_path("/data", "txns") == "/data/txns.parquet"
    assert table_path("hdfs://nn/data/", "txns") == "hdfs://nn/data/txns.parquet"
    assert SESSION_DEFAULTS["spark.sql.adaptive.enabled"] == "true"
