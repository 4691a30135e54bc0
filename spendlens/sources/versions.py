"""Outputs that are replaced as a whole: numbered versions, of which readers use the last complete one.

Each write goes to a new folder ``<root>/version=<n>`` and is marked once it is complete. So readers
see the earlier output until the new one is ready, and a write that fails changes nothing for them.
Earlier versions stay until somebody deletes them, so queries that still read them can finish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.session import checkpoint_dir
from spendlens.sources.files import create_marker, numbered_folders, path_exists
from spendlens.sources.sinks import write_lines

PUBLISHED = "_PUBLISHED"


def _version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version}"


def next_folder(spark: SparkSession, root: str) -> str:
    """The folder for a new version under ``root``; nothing is created."""
    return _version_path(root, max(numbered_folders(spark, root, "version"), default=0) + 1)


def mark_published(spark: SparkSession, folder: str) -> None:
    """Put the complete version in ``folder`` in use."""
    create_marker(spark, f"{folder}/{PUBLISHED}")


def published_folder(spark: SparkSession, root: str) -> str | None:
    """The folder of the version in use under ``root``, or None before the first one."""
    for version in reversed(numbered_folders(spark, root, "version")):
        if path_exists(spark, f"{_version_path(root, version)}/{PUBLISHED}"):
            return _version_path(root, version)
    return None


def publish_table(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the new version of the table under ``root``; returns the table read back."""
    spark = df.sparkSession
    folder = next_folder(spark, root)
    df.write.parquet(f"{folder}/table")
    mark_published(spark, folder)
    return read_published(spark, root)


def publish_lines(lines: DataFrame, root: str) -> DataFrame:
    """Write a ``line`` column, in order, as the new version of the text under ``root``; returns the lines."""
    spark = lines.sparkSession
    checkpoint_dir(spark)
    lines = lines.checkpoint()
    folder = next_folder(spark, root)
    write_lines(lines, f"{folder}/lines")
    mark_published(spark, folder)
    return lines


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The table last published under ``root``."""
    folder = published_folder(spark, root)
    if folder is None:
        raise FileNotFoundError(f"nothing is published under {root}")
    return spark.read.parquet(f"{folder}/table")
